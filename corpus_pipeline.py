"""From raw documents to training shards, in five stages.

Each stage takes ``(spark, docs, data_dir)`` and returns documents with the columns they came with;
the last one adds the shard. ``data_dir`` holds the tables ``labels`` and ``benchmark``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from foldwise.llm.decontamination import benchmark_hits
from foldwise.llm.mixing import mix
from foldwise.llm.near_duplicates import near_duplicate_groups
from foldwise.llm.quality import fit_classifier, quality_score
from foldwise.llm.queries import QUALITY_CUT, mixing_weights
from foldwise.llm.sharding import with_shard
from foldwise.session import materialize
from foldwise.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that the quality classifier, fitted on the labelled ones, rejects."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = fit_classifier(docs, labels)
    return docs.filter(quality_score(docs, model) >= QUALITY_CUT)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each group of near-duplicates."""
    groups = near_duplicate_groups(docs)
    others = groups.filter("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drops the documents that hold a passage of the benchmark."""
    hits = benchmark_hits(docs, read_table(spark, data_dir, "benchmark")).select("doc_id")
    return docs.join(hits, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Takes every source's documents as often as its weight asks, up to twice."""
    return mix(docs, mixing_weights(docs))


def divide_into_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Adds ``shard``, from 0 to 15; the shards have nearly equal bytes."""
    return with_shard(docs)


STAGES = [
    ("quality", keep_good_text),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_passages),
    ("mixing", mix_sources),
    ("sharding", divide_into_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of ``data_dir``; each stage's result is written and read again."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, data_dir), name)
    return STAGES[-1][1](spark, docs, data_dir)
