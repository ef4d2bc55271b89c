"""The text-preparation queries over a folder of tables, one function per query.

Each takes ``(spark, data_dir)``, applies its operator to the whole ``documents`` table with the
parameters used in production and returns a digest of the result per document.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from foldwise.llm import (
    decontamination, fingerprints, line_duplicates, mixing, passage_duplicates, quality, sharding,
    token_counts)
from foldwise.llm.centroid_clusters import cluster_vectors
from foldwise.llm.near_duplicates import near_duplicate_groups
from foldwise.llm.simhash import similar_documents
from foldwise.llm.vector_codes import fit_codebooks, vector_code
from foldwise.session import materialize
from foldwise.sources.tables import read_table

TOKEN_LIMIT = 1024
QUALITY_CUT = 0.7


def token_budget(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Tokens of every document and whether it exceeds the context length.

    ``vocabulary`` is a byte-level BPE file; by default ``byte_bpe_50k.json`` in ``TOKENIZER_DIR``.
    """
    docs = read_table(spark, data_dir, "documents")
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    counts = docs.select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        token_counts.count_tokens(docs, path, TOKEN_LIMIT).alias("t"))
    return counts.select("doc_id", "n_bytes", "t.n_tokens", (F.col("t.n_tokens") > TOKEN_LIMIT).alias("over_limit"),
                         "t.fits_chars")


def held_out(id: str, folds: int):
    """Whether a row is kept out of training: remainder 2 of the CRC-32 of its id as text."""
    return F.crc32(F.col(id).cast("string")) % folds == 2


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each document is good text, learned from a part of the labelled ones."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, data_dir, "labels").select("doc_id", "quality")
    model = quality.fit_classifier(docs, labels.filter(~held_out("doc_id", 4)))
    scored = docs.select("doc_id", held_out("doc_id", 4).alias("held_out"),
                         quality.quality_score(docs, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= QUALITY_CUT).cast("int"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of the benchmark, and which items it repeats."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    hits = decontamination.benchmark_hits(docs, read_table(spark, data_dir, "benchmark"))
    sizes = docs.select("doc_id", F.size(decontamination.words(F.col("text"), lower=False)).cast("long").alias("n_words"))
    found = hits.select("doc_id", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    return sizes.join(found, "doc_id", "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the lines it shares with many others, as counts and a digest."""
    docs = read_table(spark, data_dir, "documents")
    kept = line_duplicates.without_repeated_lines(docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the 50-word passages that an earlier document holds."""
    docs = read_table(spark, data_dir, "documents")
    kept = passage_duplicates.without_repeated_passages(docs)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and the place within it of every document, for 16 shards of nearly equal bytes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    narrow = sharding.with_shard(docs).select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"), "shard")
    return sharding.with_slot(narrow).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def mixing_weights(docs: DataFrame) -> DataFrame:
    """Weights 3, 1, 2, repeating over the sources in code point order, null last."""
    order = W.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(order) % 3
    return docs.groupBy("source").agg(F.lit(1).alias("one")).select(
        "source", F.when(place == 1, 3).when(place == 2, 1).otherwise(2).alias("weight"))


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mixture of one and a half times the corpus takes."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    plan = mixing.plan_mix(docs, mixing_weights(docs))
    units = docs.select("doc_id", mixing.unit_of().alias("unit"))
    return units.join(plan, "unit").select(
        "doc_id", "size", "source_size", "target", (F.size("shards") * F.col("size")).cast("long").alias("taken"), "shards")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates of every document, by five-word shingles at 80 per cent."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"))


def edit_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it, with their likeness."""
    return fingerprints.compare_with_edits(read_table(spark, data_dir, "documents"))


def similar_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document and its group of documents with nearly equal ones."""
    return similar_documents(read_table(spark, data_dir, "documents"))


def _digest(numbers) -> str:
    return hashlib.sha256(",".join(map(str, numbers)).encode()).hexdigest()


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster of every embedding among 16, and how closely the clusters fit."""
    vectors = read_table(spark, data_dir, "embeddings")
    found = cluster_vectors(vectors, F.sha2(F.concat(F.lit("1:"), F.col("vec_id").cast("string")), 256))
    digests = spark.createDataFrame(
        [(k, _digest(c)) for k, c in enumerate(found.centroids.tolist())], "cluster int, centroid_sha256 string")
    sums = found.assigned.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia"))
    sums = sums.withColumn("inertia", F.sum("cluster_inertia").over(W.partitionBy()))  # a row per cluster
    return found.assigned.join(F.broadcast(sums.join(digests, "cluster")), "cluster").select(
        F.col("id").alias("vec_id"), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A code of 16 bytes for every embedding, and how much of the vectors it loses."""
    vectors = read_table(spark, data_dir, "embeddings")
    books = fit_codebooks(vectors)
    coded = materialize(vectors.select("vec_id", "label", vector_code("embedding", books).alias("c")).filter(
        "c is not null").select("vec_id", "label", "c.*"), "vector-codes")
    sums = coded.groupBy(F.col("label").alias("same")).agg(F.sum("error").alias("label_error"))
    return coded.join(sums, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id", "code", "error", "label_error",
        F.lit(_digest(x for b in books for x in b.entries.ravel().tolist())).alias("codebooks_sha256"))
