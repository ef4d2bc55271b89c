"""Streaming is not used.

Both analyses read finite inputs once. A new library changes every size factor, dispersion
trend and variance trend, and so every result, so there is no incremental form: the analyses
are batch jobs over whole tables.
"""
