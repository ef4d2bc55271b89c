"""Near-duplicates by SimHash fingerprints, found through multi-index hashing.

A fingerprint has 64 bits, each the majority vote of the hashes of a text's word shingles. Texts that
differ little have fingerprints that differ in few bits. To find all fingerprints within a distance,
the bits are cut into segments with a hash table each. Two fingerprints within the distance are very
close in at least one segment, so it is enough to look up every value in a small Hamming ball around
each segment and to verify the whole distance of what is found there.

Copies share a fingerprint and are searched once. In a first pass only equal segments meet, and every
fingerprint is linked to the least one near it. The second pass looks up the balls, and keeps one link
for each pair of groups that the first has left apart, so a dense group doesn't emit all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.session import materialize, ship_package

BITS = 64
SEED = 42
SHINGLES_AT_ONCE = 1 << 16
SUMMED_BYTES = 255


def fingerprint(text: bytes, n: int) -> int:
    """The fingerprint of a UTF-8 text by its ``n``-word shingles, repeats included.

    Fewer words than ``n`` are one shingle; without words the fingerprint is zero.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = min(n, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts, ends = np.append(0, ends[:-n]), ends[n - 1:] - 1
    digest = xxhash.xxh64_intdigest
    ones = np.zeros(BITS, np.int64)
    for low in range(0, len(starts), SHINGLES_AT_ONCE):
        part = slice(low, low + SHINGLES_AT_ONCE)
        hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[part].tolist(), ends[part].tolist())], np.uint64)
        # Eight one-byte counters are added up in one 64-bit number, for as many rows as a byte can count.
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8), bitorder="little").view(np.uint64).reshape(-1, BITS // 8)
        sums = np.add.reduceat(bits, np.arange(0, len(bits), SUMMED_BYTES), axis=0)
        ones += sums.view(np.uint8).reshape(-1, BITS).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(starts), bitorder="little").tobytes(), "little")


def _fingerprints(n: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.large_binary())
            found = np.fromiter((fingerprint(t.as_py() or b"", n) for t in texts), np.uint64, len(texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], names=["doc", "print"])

    return run


def _segments(count: int) -> list[tuple[int, int]]:
    """Lowest bit and width of each segment."""
    cuts = [BITS * k // count for k in range(count + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _ball(width: int, radius: int) -> list[int]:
    """All patterns of up to ``radius`` set bits among ``width``."""
    return [sum(1 << b for b in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]


def _keys(prints: DataFrame, balls: list[list[int]]) -> DataFrame:
    """A row (segment, key) for every value in the ball around each segment of each fingerprint."""
    looked_up = F.array(*[F.struct(
        F.lit(s).alias("segment"),
        F.transform(F.array(*map(F.lit, ball)), lambda flip: F.expr(f"shiftrightunsigned(print, {low}) & {(1 << width) - 1}L").bitwiseXOR(flip)).alias("keys"))
        for s, ((low, width), ball) in enumerate(zip(_segments(len(balls)), balls)) if ball])
    return prints.select("*", F.explode(looked_up).alias("x")).select(
        *prints.columns, F.col("x.segment").alias("segment"), F.explode("x.keys").alias("key"))


def near_fingerprints(prints: DataFrame, distance: int = 4, segments: int = 3) -> DataFrame:
    """(doc, component) for each fingerprint in a group of several, the component being its least one.

    ``prints`` has distinct signed 64-bit numbers in the column ``print``. Two are linked when at most
    ``distance`` bits differ; no link between groups is missed. More segments mean fewer look-ups with
    more rows behind each: 3 suit up to some hundred million fingerprints, 2 more than that.
    """
    # If every segment exceeded its radius, more than `distance` bits would differ in all.
    least, more = divmod(distance, segments)
    radii = [least if s <= more else least - 1 for s in range(segments)]
    balls = [_ball(width, r) if r >= 0 else [] for (_low, width), r in zip(_segments(segments), radii)]
    table = materialize(_keys(prints, [[0]] * segments), "fingerprint-segments")

    def close(a: str, b: str) -> Column:
        return F.bit_count(F.col(a).bitwiseXOR(F.col(b))) <= distance

    other = table.withColumnRenamed("print", "other")
    least_near = table.join(other, ["segment", "key"]).filter((F.col("other") < F.col("print")) & close("print", "other"))
    links = materialize(least_near.groupBy(F.col("print").alias("a")).agg(F.min("other").alias("b")), "fingerprint-links")
    groups = materialize(connected_components(links), "fingerprint-groups")

    def grouped(x: DataFrame) -> DataFrame:
        named = x.join(groups.withColumnRenamed("doc", "print"), "print", "left")
        return named.withColumn("component", F.coalesce("component", "print"))

    asked = _keys(grouped(prints), balls)
    other = grouped(table).withColumnsRenamed({"print": "other", "component": "own"})
    apart = asked.join(other, ["segment", "key"]).filter((F.col("component") != F.col("own")) & close("print", "other"))
    more = materialize(apart.select(F.greatest("component", "own").alias("a"), F.least("component", "own").alias("b")).distinct(),
                       "group-links")
    return groups if more.isEmpty() else connected_components(links.unionByName(more))


def similar_documents(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 4, distance: int = 4,
                      segments: int = 3) -> DataFrame:
    """``id``, ``fingerprint`` (16 hexadecimal digits) and ``component_id`` for every row of ``docs``.

    Words are separated by ASCII white space, A-Z lower-cased. Documents are linked when their
    fingerprints differ in at most ``distance`` bits; the component is the smallest id reachable by
    links. Null, empty and blank texts have the fingerprint zero and are linked like any other. ``id``
    is an integer column; rows that share an id keep a fingerprint each, and a row with a null id gets
    the component of its fingerprint (null if no document with an id is near).
    """
    ship_package(docs.sparkSession)
    rows = materialize(docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text")).mapInArrow(
        _fingerprints(n), "doc long, print long"), "fingerprints")
    firsts = materialize(rows.groupBy("print").agg(F.min("doc").alias("first")), "distinct-fingerprints")
    groups = near_fingerprints(firsts.select("print"), distance, segments).withColumnRenamed("doc", "print")
    named = materialize(firsts.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print")), "named-fingerprints")
    least = named.groupBy("component").agg(F.min("first").alias("component_id"))
    known = named.join(least, "component").select("print", "component_id")
    return rows.join(known, "print").select(
        F.col("doc").alias(id), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
