"""Operators for preparing language-model training text on Spark.

Each module holds one operator on a table of documents: token counts, a quality classifier,
fingerprints, near-duplicate search, language-model scoring, benchmark decontamination,
substring and line deduplication, mixing of sources and sharding. ``queries`` applies them to a
folder of tables.
"""
