"""Access to the input tables of a study folder (one Parquet file or folder per table)."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

COUNT_SHEET = "count_sheet"
COUNT_LINES = "count_lines"
ABUNDANCE_SHEET = "abundance_sheet"
ABUNDANCES = "abundances"
BOOTSTRAPS = "bootstrap_abundances"
ANNOTATION = "transcript_annotation"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``data_dir`` (``<name>.parquet`` or a ``<name>`` folder).

    ``data_dir`` may be a local folder or a URI (``hdfs://``, ``s3a://`` ...); for a URI the
    two layouts are tried in turn through Spark, since the local file system cannot see it.
    """
    base = data_dir.rstrip("/")
    path, folder = f"{base}/{name}.parquet", f"{base}/{name}"
    if "://" not in base:
        if not os.path.exists(path) and os.path.exists(folder):
            path = folder
        return spark.read.parquet(path)
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return spark.read.parquet(folder)
