"""Readers: sample sheets, per-library counts, abundances, bootstraps and the annotation.

Every reader cleans its input the same way (surrounding blanks removed, empty text as NULL,
exact copies once) and rejects ambiguous keys instead of guessing, so every later operator
can rely on one row per key.
"""
