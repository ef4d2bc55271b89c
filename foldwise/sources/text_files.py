"""Readers for the text files a sequencing study produces, shaped like the study tables.

- a sample sheet: a whitespace-separated text table with a header line;
- HTSeq-style count files: two tab-separated columns, feature id and count, no header;
- kallisto-style result directories: ``abundance.tsv`` (``target_id length eff_length
  est_counts tpm``) and, for the replicates, ``bs_abundance_<k>.tsv`` files of the same layout;
- a transcript-to-gene annotation: a tab-separated table with a header line.

Each reader returns the columns of the corresponding study table (``count_lines``,
``abundances``, ``bootstrap_abundances`` ...), so the analyses run on text input unchanged.
Files are read by Spark in parallel; the file a row came from is taken from the scan's
``_metadata.file_path`` and written relative to the folder the caller names, which is how
sample sheets refer to their files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ABUNDANCE_FILE = "abundance.tsv"
BOOTSTRAP_FILES = "bs_abundance_*.tsv"
ABUNDANCE_SCHEMA = "target_id string, length bigint, eff_length double, est_counts double, tpm double"
COUNT_SCHEMA = "feature_id string, raw_count bigint"

_SCHEME = r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?"


def _path_part(path: str) -> str:
    """A path or URI without scheme, authority and trailing slash."""
    return re.sub(_SCHEME, "", path).rstrip("/")


def _relative(file_path: Column, base: str) -> Column:
    """``file_path`` relative to the folder ``base`` (unchanged when it lies elsewhere)."""
    prefix = _path_part(base) + "/"
    p = F.regexp_replace(file_path, _SCHEME, "")
    return F.when(p.startswith(prefix), p.substr(len(prefix) + 1, 1 << 30)).otherwise(p)


def _parent(path: Column) -> Column:
    return F.regexp_replace(path, "/[^/]*$", "")


def read_sample_sheet(spark: SparkSession, path: str) -> DataFrame:
    """A sample sheet: header line of column names, then one line per sample; fields are
    separated by runs of blanks or tabs. Every column is text; blank lines are skipped."""
    lines = spark.read.text(path).select(F.trim(F.col("value")).alias("line")).filter(F.col("line") != "")
    header_line = lines.first()
    if header_line is None:
        raise ValueError(f"sample sheet {path!r} is empty")
    header = re.split(r"[ \t]+", header_line["line"])
    fields = F.split(F.col("line"), r"[ \t]+")
    rows = lines.filter(F.col("line") != F.lit(header_line["line"]))
    return rows.select(*[F.element_at(fields, i + 1).alias(name) for i, name in enumerate(header)])


def read_count_files(spark: SparkSession, folder: str, pattern: str | None = None) -> DataFrame:
    """Every count file under ``folder`` as ``file_name, feature_id, raw_count``.

    ``file_name`` is the file's path relative to ``folder``, as a sample sheet names it. A
    count that is not a whole number reads as NULL (the audit reports it). ``pattern``
    restricts the files read by name (a glob such as ``*.counts``).
    """
    reader = spark.read.option("sep", "\t").option("recursiveFileLookup", "true").option("mode", "PERMISSIVE")
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    df = reader.schema(COUNT_SCHEMA).csv(folder)
    return df.select(_relative(F.col("_metadata.file_path"), folder).alias("file_name"), "feature_id", "raw_count")


def _quant_files(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    return (
        spark.read.option("sep", "\t").option("header", "true").option("recursiveFileLookup", "true")
        .option("pathGlobFilter", pattern).schema(ABUNDANCE_SCHEMA).csv(folder)
        .withColumn("_file", _relative(F.col("_metadata.file_path"), folder))
    )


def read_abundance_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``abundance.tsv`` under ``folder`` as the ``abundances`` table; ``sample_dir`` is
    the file's directory relative to ``folder``."""
    df = _quant_files(spark, folder, ABUNDANCE_FILE)
    return df.select(_parent(F.col("_file")).alias("sample_dir"), "target_id", "length", "eff_length", "est_counts",
                     "tpm")


def read_bootstrap_dirs(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``bs_abundance_<k>.tsv`` under ``folder`` as the ``bootstrap_abundances`` table;
    ``bootstrap_id`` is ``k`` from the file name."""
    df = _quant_files(spark, folder, BOOTSTRAP_FILES)
    rep = F.regexp_extract(F.col("_file"), r"bs_abundance_([0-9]+)\.tsv$", 1).cast("int")
    return df.select(_parent(F.col("_file")).alias("sample_dir"), rep.alias("bootstrap_id"), "target_id",
                     "est_counts", "tpm")


def read_annotation(spark: SparkSession, path: str) -> DataFrame:
    """A tab-separated transcript-to-gene table with a header line (all columns text)."""
    return spark.read.option("sep", "\t").option("header", "true").option("inferSchema", "false").csv(path)
