"""End-to-end analyses and the named queries built on them.

``count_analysis.CountAnalysis`` and ``abundance_analysis.AbundanceAnalysis`` compose the
operators; each stage is a lazily built DataFrame, and the stages that run Python model
kernels or feed many consumers are written once to the shared work folder.
"""
