"""Mixing sources to target weights, with DataFrame functions only.

Each source is cut by a hash into blocks of about equal size, whose order is thereby random. The
words a source is due fix how many blocks it gives: whole passes over the source, then blocks from
the start, then single documents from the block in which the target falls. A splitting tree deals
these quotas out: the output shards are halved again and again, and each half receives a
multivariate hypergeometric part of every source's blocks, as if all blocks had been shuffled and
dealt. The shards then take disjoint runs of blocks and shuffle their own rows.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from foldwise.session import materialize

BLOCK_WORDS = 1 << 16
BLOCK_ROWS = 1 << 14
GROUPED_BLOCKS = 1 << 10


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def word_targets(sources: DataFrame, share: float, passes: int) -> DataFrame:
    """Adds ``target`` to rows of (source, weight, words).

    The sources share ``share`` times all words by weight; none gets more than ``passes`` times its
    own words, and what it cannot take is shared again by weight among the others.
    """
    most = F.col("words") * passes
    filling = W.orderBy(F.expr(f"words * {passes} / weight"), "source")
    before = filling.rowsBetween(W.unboundedPreceding, -1)
    whole = W.partitionBy()
    level = (F.sum("words").over(whole) * share - F.coalesce(F.sum(most).over(before), F.lit(0))) / (
        F.sum("weight").over(filling.rowsBetween(0, W.unboundedFollowing)))
    ranked = sources.withColumn("level", level)
    # In order of the level at which they fill up, the first source that doesn't sets the level of the rest.
    reached = F.min(F.when(F.col("level") * F.col("weight") <= most, F.struct(F.expr(f"words * {passes} / weight"), "source", "level"))).over(whole)
    return ranked.withColumn("reached", reached).withColumn(
        "target", F.least(most.cast("double"), F.coalesce(F.col("reached.level") * F.col("weight"), most.cast("double")))
    ).drop("level", "reached")


def _hypergeometric(total: Column, marked: Column, drawn: Column, chance: Column) -> Column:
    """How many of ``drawn`` items out of ``total`` are among the ``marked`` ones, by inversion.

    The range summed reaches ten standard deviations to either side of the mean.
    """
    mean = drawn * marked / F.greatest(total, F.lit(1))
    reach = F.ceil(10 * F.sqrt(mean * (1 - marked / F.greatest(total, F.lit(1)))) + 10)
    low = F.greatest(F.lit(0), drawn - (total - marked), F.floor(mean - reach)).cast("long")
    high = F.greatest(low, F.least(marked, drawn, F.ceil(mean + reach)).cast("long"))

    def chain(state, k):
        """The weight of k from that of k - 1."""
        factor = (marked - k + 1).cast("double") * (drawn - k + 1) / (k * (total - marked - drawn + k))
        return F.when(k == low, F.lit(1e-200)).otherwise(state * factor)

    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"))

    def add(s, k):
        return F.transform(F.array(chain(s["w"], k)), lambda w: F.struct(w.alias("w"), (s["sum"] + w).alias("sum")))[0]

    weight = F.aggregate(F.sequence(low, high), zero, add)["sum"] * chance
    found = F.aggregate(
        F.sequence(low, high), F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("sum"), low.alias("k")),
        lambda s, k: F.transform(F.array(chain(s["w"], k)), lambda w: F.struct(
            w.alias("w"), (s["sum"] + w).alias("sum"), F.when(s["sum"] < weight, k).otherwise(s["k"]).alias("k")))[0])
    return found["k"]


def deal_blocks(quotas: DataFrame, shards: int, seed: int) -> DataFrame:
    """Rows (source, shard, blocks) that deal each source's ``blocks`` among the shards.

    ``shards`` is a power of two. Every shard gets an equal number of blocks up to rounding, and its
    sources are those of a random draw.
    """
    node = quotas.agg(F.array_sort(F.collect_list(F.struct("source", "blocks"))).alias("parts")).select(
        F.lit(0).alias("shard"), "parts")
    for level in range(int(math.log2(shards))):
        total = F.aggregate("parts", F.lit(0).cast("long"), lambda n, p: n + p["blocks"])
        node = node.withColumn("total", total).withColumn(
            "half", F.floor(F.col("total") / 2 + F.pmod(F.xxhash64(F.lit(seed), F.lit(level), "shard"), F.lit(2)) * (F.col("total") % 2) / 2).cast("long"))

        salt = F.xxhash64(F.lit(seed), F.lit(level), "shard")

        def draw(state, p):
            chance = (F.pmod(F.xxhash64("salt", p["source"]), F.lit(1 << 30)) + 0.5) / (1 << 30)
            taken = _hypergeometric(state["total"], p["blocks"], state["half"], chance)
            return F.transform(F.array(taken), lambda k: F.struct(
                (state["total"] - p["blocks"]).alias("total"), (state["half"] - k).alias("half"),
                F.concat(state["left"], F.array(k)).alias("left")))[0]

        left = F.aggregate("parts", F.struct("total", "half", F.array().cast("array<bigint>").alias("left")), draw)["left"]
        node = materialize(node.withColumn("salt", salt).withColumn("left", left), "splitting-tree").select(F.explode(F.array(
            F.struct((F.col("shard") * 2).alias("shard"), F.transform("parts", lambda p, i: F.struct(
                p["source"].alias("source"), F.get("left", i).alias("blocks"))).alias("parts")),
            F.struct((F.col("shard") * 2 + 1).alias("shard"), F.transform("parts", lambda p, i: F.struct(
                p["source"].alias("source"), (p["blocks"] - F.get("left", i)).alias("blocks"))).alias("parts")),
        )).alias("n")).select("n.*")
    return node.select("shard", F.explode("parts").alias("p")).select("p.source", "shard", "p.blocks")


def plan_mix(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
             share: float = 1.5, passes: int = 2, shards: int = 16, seed: int = 1) -> DataFrame:
    """Which output shards each document goes to: (unit, source, size, target, shards).

    ``weights`` has a row (source, weight) for every source, weights above 0; null is a source too.
    ``unit`` is the hash of id and text (see ``unit_of``), so equal rows are drawn together;
    ``shards`` has an entry for each time the unit is taken, at most ``passes``. ``size`` is in
    words. A source's taken words miss its target by less than its smallest documents left over.
    """
    name = F.coalesce(F.concat(F.lit("="), F.col(source)), F.lit("null"))
    units = materialize(
        docs.select(unit_of(id, text).alias("unit"), name.alias("source"), word_count(F.col(text)).alias("size"))
        .groupBy("source", "unit").agg(F.sum("size").alias("size")), "mix-units")
    sizes = units.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("rows"))
    named = weights.select(F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("null")).alias("source"), "weight")
    sources = materialize(
        word_targets(sizes.join(named, "source"), share, passes)
        .withColumn("blocks", F.ceil(F.greatest((F.col("words") + 1) / BLOCK_WORDS, F.col("rows") / BLOCK_ROWS)))
        .withColumn("full", F.when(F.col("words") > 0, F.floor(F.col("target") / F.col("words"))).otherwise(0).cast("int"))
        .withColumn("rest", F.round(F.col("target") - F.col("full") * F.col("words")).cast("long")), "mix-sources")
    placed = units.join(sources.select("source", "blocks"), "source").withColumn("block", F.pmod("unit", "blocks")).drop("blocks")
    sums = placed.groupBy("source", "block").agg(F.sum("size").alias("words")).withColumn(
        "stretch", F.floor(F.col("block") / GROUPED_BLOCKS))
    # Running sums in two steps, so that no task adds up all blocks of a source.
    stretches = sums.groupBy("source", "stretch").agg(F.sum("words").alias("all")).withColumn(
        "before", F.sum("all").over(W.partitionBy("source").orderBy("stretch")) - F.col("all")).drop("all")
    inside = W.partitionBy("source", "stretch").orderBy("block")
    blocks = (
        sums.withColumn("own", F.sum("words").over(inside) - F.col("words")).join(stretches, ["source", "stretch"])
        .join(sources.select("source", "full", "rest", F.col("blocks").alias("per_pass")), "source")
        .withColumn("left", F.col("rest") - F.col("before") - F.col("own"))
        .select("source", "block", "words", "full", "per_pass", "left",
                ((F.col("left") > 0) & (F.col("left") < F.col("words"))).alias("cut"))
        .withColumn("times", F.col("full") + (F.col("left") > 0).cast("int"))
    )
    blocks = materialize(blocks, "mix-blocks")
    quotas = blocks.groupBy("source").agg(F.sum("times").cast("long").alias("blocks"))
    ends = deal_blocks(quotas, shards, seed).withColumn(
        "end", F.sum("blocks").over(W.partitionBy("source").orderBy("shard")))
    ends = ends.groupBy("source").agg(F.array_sort(F.collect_list(F.struct("shard", "end"))).alias("ends"))
    # The draws of a source are numbered pass by pass, block by block; a shard takes a run of them.
    draws = F.transform(F.sequence(F.lit(0), F.col("times") - 1), lambda p: F.get(F.filter(
        "ends", lambda e: e["end"] > p * F.col("per_pass") + F.col("block")), F.lit(0))["shard"])
    blocks = blocks.join(ends, "source").select(
        "source", "block", "cut", "left", F.when(F.col("times") > 0, draws).otherwise(F.array().cast("array<int>")).alias("shards"))
    # In the block where the target falls, the largest documents that still fit are taken.
    last = placed.join(blocks.filter("cut").select("source", "block", "left"), ["source", "block"]).groupBy(
        "source", "block").agg(F.first("left").alias("left"), F.array_sort(F.collect_list(F.struct(
            (-F.col("size")).alias("less"), "unit"))).alias("units"))
    empty = F.array().cast("array<bigint>")
    chosen = F.aggregate(
        "units", F.struct("left", empty.alias("taken")),
        lambda s, u: F.when(s["left"] + u["less"] >= 0, F.struct(
            (s["left"] + u["less"]).alias("left"), F.concat(s["taken"], F.array(u["unit"])).alias("taken"))).otherwise(s))
    fits = last.select("source", F.explode(chosen["taken"]).alias("unit")).withColumn("fits", F.lit(True))
    taken = F.when(F.col("cut") & F.col("fits").isNull(), F.slice("shards", 1, F.size("shards") - 1)).otherwise(F.col("shards"))
    return (
        placed.join(blocks.drop("left"), ["source", "block"]).join(fits, ["source", "unit"], "left")
        .join(sources.select("source", "words", "target"), "source")
        .select("unit", "source", "size", F.col("words").alias("source_size"), "target", taken.alias("shards"))
    )


def unit_of(id: str = "doc_id", text: str = "text") -> Column:
    """The hash by which rows are drawn: equal ids with equal texts are one unit."""
    return F.xxhash64(F.col(f"`{id}`"), F.lit("/"), F.col(f"`{text}`"))


def mix(docs: DataFrame, weights: DataFrame, id: str = "doc_id", text: str = "text", source: str = "source",
        shards: int = 16, seed: int = 1, **targets) -> DataFrame:
    """The mixture itself: rows of ``docs``, each as often as it is drawn, shuffled within its shard.

    Rows arrive partitioned by output shard, or by parts of one; columns are those of ``docs``, whatever
    their names. A null text is an empty one, a null source a source of its own. Equal ids with equal
    texts are drawn together, and an empty table gives an empty mixture.
    """
    plan = plan_mix(docs, weights, id, text, source, shards=shards, seed=seed, **targets)
    plan = plan.select("unit", F.explode("shards").alias("shard"))
    rows = docs.select(unit_of(id, text).alias("unit"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    drawn = rows.join(plan, "unit").withColumn("order", F.xxhash64(F.lit(seed), "unit", "shard"))
    return drawn.repartitionByRange("shard", "order").sortWithinPartitions("shard", "order").select("row.*")
