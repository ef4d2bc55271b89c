"""Documents whose sets of word n-grams overlap: links of Jaccard similarity and their components.

The n-grams of a text are hashed into groups, and the number in each group makes the text a point.
Two texts share at most the sum of the smaller coordinates of their points, which settles most
pairs without reading them again; the rest are compared n-gram by n-gram.

Pairs to look at come from the smallest hashes of the sets: texts that agree in all smallest hashes
of some band meet in its bucket. (A tree over the points prunes nothing here: texts of equal length
differ less from each other, per coordinate, than a link allows.) A bucket's texts are first
compared with one of them, so a large group of copies costs as many comparisons as it has members;
only texts left outside that group are compared with all others of the bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.components import connected_components
from foldwise.llm.words import hashed, mix, runs, slices
from foldwise.session import materialize, ship_package

GROUPS = 128
BANDS = 40
ROWS = 5
MEMBERS_PER_TASK = 2_000
ID_SLOTS = 1 << 20
_U = np.uint64


def _ngrams(data: np.ndarray, bounds: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct n-gram hashes of each text, in order of text, and the text of each.

    A text with fewer than ``n`` words, but some, has its whole sequence as its only n-gram.
    """
    words = hashed(data, bounds, lower=True)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(words.first))
    grams = runs(words.hashes, n)
    inside = text[:len(grams)] == text[n - 1:]
    grams, owner = grams[inside], text[:len(inside)][inside]
    sizes = np.diff(words.first)
    few = np.flatnonzero((sizes > 0) & (sizes < n))
    if len(few):
        whole = np.array([runs(words.hashes[words.first[t]:words.first[t + 1]], int(sizes[t]), 3)[0] for t in few], _U)
        grams, owner = np.concatenate([grams, whole]), np.concatenate([owner, few])
    _, first = np.unique(mix(grams + owner.astype(_U) * _U(0x9E3779B97F4A7C15)), return_index=True)
    first = first[np.argsort(owner[first], kind="stable")]
    return grams[first], owner[first]


def _profile(n: int):
    factors = [np.uint32(int(x) >> 32 | 1) for x in runs(np.arange(BANDS * ROWS, dtype=_U), 1, 11)]

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low, high, data, bounds in slices(batch.column(1)):
                grams, owner = _ngrams(data, bounds, n)
                sizes = np.bincount(owner, minlength=high - low)
                some = np.flatnonzero(sizes)
                if not len(some):
                    continue
                begin = np.searchsorted(owner, some)
                key = mix(np.add.reduceat(mix(grams), begin))
                groups = (grams & _U(GROUPS - 1)).astype(np.int64)
                points = np.bincount(owner * GROUPS + groups, minlength=(high - low) * GROUPS).reshape(-1, GROUPS)[some]
                short = (grams >> _U(32)).astype(np.uint32)
                bands = np.empty((len(some), BANDS), _U)
                for band in range(BANDS):
                    total = np.full(len(some), band, _U)
                    for f in factors[band * ROWS:(band + 1) * ROWS]:
                        total = mix(total + np.minimum.reduceat(short * f, begin).astype(_U))
                    bands[:, band] = total
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(low, high - low).take(pa.array(some)), pa.array(sizes[some]),
                     pa.array(key.view(np.int64)),
                     pa.ListArray.from_arrays(np.arange(0, points.size + 1, GROUPS, dtype=np.int32), points.astype(np.int32).ravel()),
                     pa.ListArray.from_arrays(np.arange(0, bands.size + 1, BANDS, dtype=np.int32), bands.view(np.int64).ravel())],
                    names=["doc", "size", "key", "point", "bands"])

    return profile


def _compare(n: int, percent: int):
    """Links between each group's leader, whose row comes first, and its other rows."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        leader, own = None, np.empty(0, _U)
        for batch in batches:
            leaders, docs = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            found = []
            for low, high, data, bounds in slices(batch.column(2)):
                grams, owner = _ngrams(data, bounds, n)
                ends = np.searchsorted(owner, np.arange(high - low + 1))
                for k in range(high - low):
                    mine = grams[ends[k]:ends[k + 1]]
                    a, b = leaders[low + k], docs[low + k]
                    if a == b:
                        leader, own = a, np.sort(mine)
                    elif a == leader and len(own) and len(mine):
                        at = np.minimum(np.searchsorted(own, mine), len(own) - 1)
                        shared = int((own[at] == mine).sum())
                        if 100 * shared >= percent * (len(own) + len(mine) - shared):
                            found.append((a, b))
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[0] for x in found], pa.int64()), pa.array([x[1] for x in found], pa.int64())], names=["a", "b"])

    return compare


def _may_link(x: str, y: str, percent: int) -> Column:
    """Whether the points of two texts leave room for a link; columns are ``size_x``, ``point_x`` and so on."""
    least, most = F.least(f"size_{x}", f"size_{y}"), F.greatest(f"size_{x}", f"size_{y}")
    shared = F.aggregate(F.zip_with(f"point_{x}", f"point_{y}", lambda p, q: F.least(p, q)), F.lit(0), lambda s, v: s + v)
    return (100 * least >= percent * most) & ((100 + percent) * shared >= percent * (least + most))


def _side(points: DataFrame, name: str) -> DataFrame:
    return points.select(F.col("doc").alias(name), F.col("size").alias(f"size_{name}"), F.col("point").alias(f"point_{name}"))


def _linked(pairs: DataFrame, points: DataFrame, docs: DataFrame, n: int, percent: int) -> DataFrame:
    """Those of the distinct ``pairs`` (a, b) that are links."""
    possible = pairs.join(_side(points, "a"), "a").join(_side(points, "b"), "b").filter(_may_link("a", "b", percent))
    possible = materialize(possible.select("a", "b"), "possible-pairs")
    # A leader with very many members is sent to several tasks, each with a part of them.
    parts = possible.groupBy("a").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).cast("int").alias("parts"))
    members = possible.join(parts, "a").select("a", "b", F.pmod(F.xxhash64("b"), "parts").cast("int").alias("part"))
    leaders = parts.select("a", F.col("a").alias("b"), F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part"))
    # Most texts are in no pair. They are left out before the shuffle by hash slots of the ids that are
    # needed: at most ID_SLOTS rows, whatever the number of pairs.
    slot = F.pmod(F.xxhash64("doc"), F.lit(ID_SLOTS))
    slots = possible.select(F.explode(F.array("a", "b")).alias("doc")).select(slot.alias("slot")).distinct()
    docs = docs.withColumn("slot", slot).join(F.broadcast(slots), "slot", "left_semi")
    texts = members.unionByName(leaders).join(docs, F.col("b") == F.col("doc")).select("a", "b", "part", "text")
    ordered = texts.repartition("a", "part").sortWithinPartitions("a", "part", F.col("a") != F.col("b"))
    return materialize(ordered.select("a", "b", "text").mapInArrow(_compare(n, percent), "a long, b long"), "links")


def near_duplicate_groups(docs: DataFrame, id: str = "doc_id", text: str = "text", n: int = 5,
                          percent: int = 80) -> DataFrame:
    """``id``, ``n_shingles`` (distinct n-grams) and ``component_id`` for every row of ``docs``.

    Two documents are linked when at least ``percent`` per cent of their joint n-grams are common to
    both; the component is the smallest id reachable by links. Words are separated by ASCII white
    space, A-Z lower-cased. Null and empty texts have no n-grams and no links. ``id`` is an integer
    column; rows sharing an id count as one document, and a null id takes no part (null component).
    A pair exactly at 80 per cent is overlooked with a chance of about one in ten million.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    known = own.filter("doc is not null and text is not null")
    profiles = materialize(known.mapInArrow(
        _profile(n), "doc long, size long, key long, point array<int>, bands array<long>"), "ngram-profiles")
    equal = materialize(profiles.groupBy("size", "key").agg(F.min("doc").alias("first")), "equal-sets")
    firsts = profiles.join(equal.select(F.col("first").alias("doc")).distinct(), "doc", "left_semi").dropDuplicates(["doc"])
    firsts = materialize(firsts.select("doc", "size", "point", "bands"), "distinct-sets")
    met = firsts.select("doc", F.explode("bands").alias("band"))
    buckets = met.groupBy("band").agg(F.min("doc").alias("leader"), F.count("*").alias("members")).filter("members > 1")
    parts = F.ceil(F.col("members") / MEMBERS_PER_TASK).cast("int").alias("parts")
    met = materialize(met.join(buckets.select("band", "leader", parts), "band"), "buckets")
    stars = met.filter("doc != leader").select(F.col("leader").alias("a"), F.col("doc").alias("b")).distinct()
    links = _linked(stars, firsts, known, n, percent)
    groups = materialize(connected_components(links), "components")
    # What a bucket's leader did not bring together is compared with everything else in the bucket.
    named = met.join(groups, "doc", "left").withColumn("component", F.coalesce("component", "doc"))
    heads = groups.select(F.col("doc").alias("leader"), F.col("component").alias("main"))
    named = materialize(named.join(heads, "leader", "left").withColumn("main", F.coalesce("main", "leader")), "named-buckets")
    # A crowded bucket is dealt out in parts, and every text that is compared with it visits all of them.
    visits = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("part")
    apart = named.filter("component != main").select("band", visits, F.col("doc").alias("x"), F.col("component").alias("cx"))
    others = named.join(apart.select("band").distinct(), "band", "left_semi").filter("doc != leader").select(
        "band", F.pmod(F.xxhash64("doc"), "parts").cast("int").alias("part"), F.col("doc").alias("y"), F.col("component").alias("cy"))
    rest = apart.join(_side(firsts, "x"), "x").join(others.join(_side(firsts, "y"), "y"), ["band", "part"]).filter(
        (F.col("cx") != F.col("cy")) & _may_link("x", "y", percent)
    ).select(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).distinct()
    more = _linked(rest, firsts, known, n, percent)
    if not more.isEmpty():
        groups = connected_components(links.unionByName(more))
    sets = equal.join(groups, F.col("first") == F.col("doc"), "left").select(
        "size", "key", F.coalesce("component", "first").alias("component"))
    found = profiles.select("doc", "size", "key").distinct().join(sets, ["size", "key"]).groupBy("doc").agg(
        F.max("size").alias("n_shingles"), F.min("component").alias("component_id"))
    return own.select("doc").join(found, "doc", "left").select(
        F.col("doc").alias(id), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
        F.coalesce("component_id", "doc").alias("component_id"))
