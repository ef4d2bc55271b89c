"""Scalar building blocks: text cleaning and distribution functions.

``columns`` holds Spark Column expressions (they run inside whole-stage codegen);
``numeric`` holds NumPy versions used inside Arrow-batched model kernels.
"""
