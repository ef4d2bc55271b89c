"""Finding benchmark passages in documents by winnowing, with DataFrame functions only.

A text's fingerprints are the smallest hashes of five-word runs in every window of six such runs.
Two texts that share ten consecutive words share at least one window, hence its smallest hash, so
joining fingerprints finds every document with a shared passage. The hits are then extended: the
ten-word windows of those documents alone are compared with the benchmark's, word for word.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize

SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
RUN = 5


def words(text: Column, lower: bool = True) -> Column:
    """Runs of ASCII letters, digits and non-ASCII characters, A-Z lower-cased; none for null."""
    text = F.coalesce(text, F.lit(""))
    return F.array_remove(F.split(F.translate(text, UPPER, LOWER) if lower else text, SEPARATORS), "")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` worked out once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _ahead(values: Column, step: int, join) -> Column:
    """Each element joined with the one ``step`` places on, as far as there is one."""
    most = F.greatest(F.size(values) - step, F.lit(0))
    return F.transform(F.slice(values, 1, most), lambda v, i: join(v, F.get(values, i + step)))


def fingerprints(text: Column, span: int) -> Column:
    """The winnowed fingerprints of a text: it shares one with any text sharing ``span`` words.

    ``span`` is at least five; texts with fewer words have none.
    """
    hashes = F.transform(F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), ""),
                         lambda w: F.xxhash64(F.lower(w)))

    def smallest(runs: Column, width: int) -> Column:
        """Minimum over ``width`` neighbours, by doubling."""
        if width == 1:
            return runs
        half = width // 2
        return _let(smallest(runs, half), lambda low: _ahead(low, half, F.least)) if width % 2 == 0 else _let(
            smallest(runs, width - 1), lambda low: F.transform(
                F.slice(low, 1, F.greatest(F.size(low) - 1, F.lit(0))), lambda v, i: F.least(v, F.get(low, i + 1))))

    def runs(h: Column) -> Column:
        pairs = _ahead(h, 1, F.xxhash64)
        return _let(pairs, lambda p: _let(_ahead(p, 2, F.xxhash64), lambda q: F.transform(
            F.slice(q, 1, F.greatest(F.size(h) - 4, F.lit(0))), lambda v, i: F.xxhash64(v, F.get(h, i + 4)))))

    return F.array_distinct(_let(_let(hashes, runs), lambda r: smallest(r, span - RUN + 1)))


def _windows(text: Column, length: int) -> Column:
    """Structs of position and content hashes for every run of ``length`` words."""
    def at(ws: Column) -> Column:
        starts = F.when(F.size(ws) >= length, F.sequence(F.lit(1), F.size(ws) - length + 1))
        return F.transform(starts, lambda i: F.struct(
            i.alias("start"), F.xxhash64(F.slice(ws, i, length)).alias("h1"),
            F.hash(F.slice(ws, i, length)).alias("h2")))

    return _let(words(text), at)


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, id: str = "doc_id", text: str = "text",
                   item: str = "item_id", item_text: str = "text", span: int = 10) -> DataFrame:
    """Documents holding a passage of the benchmark: ``id``, ``spans``, ``items`` and ``n_hit``.

    A passage is any run of ``span`` words of an item, or the whole item if it has fewer words.
    ``spans`` lists the covered word ranges (first word from 1, one past the last), ``items`` the
    ids of the items found, as strings in order, and ``n_hit`` counts the covered words. Items and
    documents without words, and rows with a null id, take no part.
    """
    items = benchmark.select(F.col(item).cast("string").alias("item"), F.col(item_text).alias("text")).filter(
        "item is not null and text is not null").withColumn("size", F.least(F.size(words(F.col("text"))), F.lit(span)))
    items = materialize(items.filter("size > 0"), "benchmark-items")
    lengths = sorted(r["size"] for r in items.select("size").distinct().collect())  # at most ``span`` values
    own = docs.select(F.col(id).alias("doc"), F.col(text).alias("text")).filter("doc is not null and text is not null")
    found = None
    for length in lengths:
        passages = items.filter(F.col("size") == length)
        if length >= RUN:
            def marks(column, n=length):
                return fingerprints(F.col(column), n)
        else:
            def marks(column, n=length):
                return F.array_distinct(F.transform(_windows(F.col(column), n), lambda w: w["h1"]))
        # Written first, so that its size is known when the join is planned.
        known = materialize(passages.select(F.explode(marks("text")).alias("mark")).distinct(), "benchmark-marks")
        suspects = own.select("doc", F.explode(marks("text")).alias("mark")).join(known, "mark", "left_semi")
        suspects = materialize(suspects.select("doc").distinct(), "suspects")
        windows = (
            passages.select("item", F.explode(_windows(F.col("text"), length)).alias("w"))
            .groupBy("w.h1", "w.h2").agg(F.collect_set("item").alias("items"))
        )
        windows = materialize(windows, "benchmark-windows")
        hits = (
            own.join(suspects, "doc", "left_semi")
            .select("doc", F.explode(_windows(F.col("text"), length)).alias("w"))
            .select("doc", "w.*").join(windows, ["h1", "h2"])
            .select("doc", F.struct("start", (F.col("start") + length).alias("end")).alias("span"), "items")
        )
        found = hits if found is None else found.unionByName(hits)
    if found is None:
        found = own.limit(0).select("doc", F.struct(F.lit(0).alias("start"), F.lit(0).alias("end")).alias("span"),
                                    F.array(F.lit("")).alias("items"))
    spans = F.array_sort(F.collect_set("span"))
    return (
        found.groupBy("doc").agg(spans.alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items"))
        .select(F.col("doc").alias(id), "spans", "items", F.aggregate(
            "spans", F.struct(F.lit(0).alias("n"), F.lit(0).alias("until")),
            lambda s, x: F.struct((s["n"] + F.greatest(x["end"] - F.greatest(x["start"], s["until"]), F.lit(0))).alias("n"),
                                  F.greatest(x["end"], s["until"]).alias("until")),
            lambda s: s["n"].cast("long")).alias("n_hit"))
    )
