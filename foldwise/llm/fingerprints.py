"""Document fingerprints from chains of content words behind common words (SpotSigs).

Common words are spread through running text but rare in menus, tables and boilerplate. Each one is
a spot: it and the next content words form a signature, and a text's fingerprint is the set of its
signatures. Likeness is the Jaccard similarity of the sets. As sets of very different length cannot
be alike, a search compares fingerprints only within and between neighbouring classes of length.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from foldwise.llm.words import hashed, mix, slices
from foldwise.session import ship_package

# The commonest function words of English, French, Spanish and German.
COMMON_WORDS = (
    "the of and to in a that is for on was with "
    "de la le et les des en un que une du pour "
    "el los y se del las por con no su para es "
    "der die und den von zu das mit sich auf ist im"
).split()
CHAIN = 2
RARE_SPOTS = 32
ROWS_PER_RANGE = 5_000
MOST_RANGES = 4_096
_U = np.uint64


def _common() -> np.ndarray:
    raw = " ".join(sorted(set(COMMON_WORDS))).encode()
    return np.sort(hashed(np.frombuffer(raw, np.uint8), np.array([0, len(raw)]), lower=True, marks=True).hashes)


def signature_sets(texts: list[str]) -> list[np.ndarray]:
    """The sorted 32-bit signatures of each text.

    One word in ``RARE_SPOTS``, picked by its hash, is a spot too, so text without common words has
    signatures. A text with words but no complete chain has one signature of all its words, and a
    text without words has none.
    """
    common, out = _common(), []
    for low, high, data, bounds in slices(pa.array(texts, pa.large_string())):
        words = hashed(data, bounds, lower=True, marks=True)
        h, first = words.hashes, words.first
        text = np.repeat(np.arange(high - low), np.diff(first))
        usual = common[np.minimum(np.searchsorted(common, h), len(common) - 1)] == h
        content = np.flatnonzero(~usual)
        spots = np.flatnonzero(usual | (h % _U(RARE_SPOTS) == 0))
        place = np.searchsorted(content, spots, side="right")
        inside = place + CHAIN <= len(content)
        spots, place = spots[inside], place[inside]
        inside = text[content[place + CHAIN - 1]] == text[spots] if len(spots) else np.empty(0, bool)
        spots, place = spots[inside], place[inside]
        signs = h[spots]
        for k in range(CHAIN):
            signs = mix(signs + h[content[place + k]])
        ends = np.searchsorted(text[spots], np.arange(high - low + 1))
        short = (signs >> _U(32)).astype("<u4")
        for k in range(high - low):
            own = np.unique(short[ends[k]:ends[k + 1]])
            if not len(own) and first[k + 1] > first[k]:
                seed = _U(0)
                for x in h[first[k]:first[k + 1]]:
                    seed = mix(np.array([seed ^ x], _U))[0]
                own = np.array([int(seed) >> 32], "<u4")
            out.append(own)
    return out


def as_text(signatures: np.ndarray) -> str:
    """A fingerprint as a string: its sorted signatures, four bytes each, in base 64."""
    return base64.b64encode(signatures.astype("<u4").tobytes()).decode()


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """Jaccard similarity of two fingerprints; 1 for two empty ones."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return shared / (len(a) + len(b) - shared)


def in_id_order(docs: DataFrame, id: str, text: str) -> DataFrame:
    """Rows (doc, text, extra) such that each partition can be read in order of id with its successor.

    Ids are divided into ranges; every range ends with an ``extra`` copy of the row that follows it
    (the first row of the table after the last range). Texts are shuffled once.
    """
    own = docs.select(F.col(id).cast("long").alias("doc"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("doc is not null")
    ranges = min(MOST_RANGES, 1 + own.count() // ROWS_PER_RANGE)
    cuts = own.approxQuantile("doc", [k / ranges for k in range(1, ranges)], 0.2 / ranges) if ranges > 1 else []
    cuts = F.array(*[F.lit(int(c)) for c in sorted(set(cuts))]).cast("array<bigint>")
    part = F.size(F.filter(cuts, lambda c: c <= F.col("doc")))
    firsts = own.groupBy(part.alias("part")).agg(F.min("doc").alias("first"))
    everything = W.partitionBy()
    before = F.coalesce(F.lag("part").over(W.orderBy("part")), F.max("part").over(everything))
    firsts = firsts.select("first", before.alias("before"))  # at most MOST_RANGES rows
    placed = own.withColumn("part", part).join(F.broadcast(firsts), F.col("doc") == F.col("first"), "left")
    rows = F.array(F.struct(F.col("part").alias("part"), F.lit(False).alias("extra")))
    rows = F.when(F.col("before").isNull(), rows).otherwise(
        F.concat(rows, F.array(F.struct(F.col("before").alias("part"), F.lit(True).alias("extra")))))
    return placed.select("doc", "text", F.explode(rows).alias("r")).select("doc", "text", "r.*").repartition(
        ranges, "part").sortWithinPartitions("part", "extra", "doc", "text").select("doc", "text", "extra")


def _with_successor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = ["doc", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    held: list[tuple] = []
    for batch in batches:
        rows = held + list(zip(*(batch.column(k).to_pylist() for k in range(3))))
        held = rows[-1:]
        out: list[list] = [[] for _ in names]
        for low in range(0, len(rows) - 1, 500):
            some = rows[low:low + 501]
            prints = signature_sets([r[1] for r in some])
            edited = [a[1][:len(a[1]) - len(a[1]) // 4] + b[1][:len(a[1]) // 4] for a, b in zip(some, some[1:])]
            changed = signature_sets(edited)
            for k, new in enumerate(edited):
                doc, text, extra = some[k]
                if not extra:
                    for column, value in zip(out, (
                            doc, len(text), hashlib.sha256(new.encode("utf-8", "surrogatepass")).hexdigest(), as_text(prints[k]),
                            as_text(changed[k]), likeness(prints[k], changed[k]), likeness(prints[k], prints[k + 1]))):
                        column.append(value)
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(out, types)], names=names)


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edit replaces the last quarter of a text's characters by the first as many of the next
    document in order of id (after the last comes the first). Null texts count as empty; rows with a
    null id are left out. ``near_edited`` and ``near_next`` are the likeness of the text's
    fingerprint to that of the edited copy and of the next document.
    """
    ship_package(docs.sparkSession)
    return in_id_order(docs, id, text).mapInArrow(
        _with_successor, "doc long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double").withColumnRenamed("doc", id)


def fingerprint(docs: DataFrame, text: str = "text"):
    """An array column with the signatures of each text; null texts have none."""
    ship_package(docs.sparkSession)

    @F.pandas_udf("array<long>")
    def signed(texts):
        import pandas as pd

        return pd.Series([s.astype(np.int64) for s in signature_sets([t or "" for t in texts])])

    return signed(docs[text])


def similar_fingerprints(prints: DataFrame, minimum: float = 0.8, id: str = "doc_id", column: str = "fingerprint") -> DataFrame:
    """Pairs (a, b, likeness), a < b, of rows whose signature sets have Jaccard ``minimum`` or more.

    Rows are partitioned by class of set length, wide enough that alike sets are in the same or the
    next class. Within a class, two alike sets share one of the first ``(1 - minimum) * length + 1``
    signatures in sorted order, so only those are joined. Meant for tables without large groups of
    copies; equal fingerprints are best reduced to one row first.
    """
    size = F.size(column)
    level = F.floor(F.log(size.cast("double")) / math.log(1 / minimum)).cast("int")
    sets = prints.filter(size > 0).select(F.col(id).alias("doc"), F.array_sort(column).alias("signs"), size.alias("size"), level.alias("level"))
    prefix = F.slice("signs", 1, (F.col("size") - F.ceil(F.col("size") * minimum - 1e-9) + 1).cast("int"))
    marks = sets.select("doc", "size", "level", F.explode(prefix).alias("sign"))
    left = marks.select(F.col("doc").alias("a"), F.col("size").alias("na"), F.explode(F.array("level", F.col("level") + 1)).alias("level"), "sign")
    pairs = left.join(marks, ["level", "sign"]).filter(
        (F.col("a") != F.col("doc")) & (F.least("na", "size") >= minimum * F.greatest("na", "size") - 1e-9))
    pairs = pairs.select(F.least("a", "doc").alias("a"), F.greatest("a", "doc").alias("b")).distinct()
    full = sets.select("doc", "signs")
    both = pairs.join(full.toDF("a", "signs_a"), "a").join(full.toDF("b", "signs_b"), "b")
    shared = F.size(F.array_intersect("signs_a", "signs_b"))
    return both.withColumn("likeness", shared / (F.size("signs_a") + F.size("signs_b") - shared)).filter(
        F.col("likeness") >= minimum - 1e-9).select("a", "b", "likeness")
