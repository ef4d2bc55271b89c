"""Documents to shards by consistent hashing with bounded loads, with DataFrame functions only.

Every shard owns many points of a hash ring. Documents are placed by the hash of their text, so
copies stay together, and go to the shard of the next point clockwise; when that shard is full they
continue clockwise to the next one with room. A shard is full at the mean load plus a small slack,
which bounds every shard's size, and a change of one document moves few others.

Loads are settled on hash cells of fixed number, not on documents: the ring is laid out once from
at most some ten thousand sums, whatever the size of the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from foldwise.session import materialize

CELLS = 1 << 13
POINTS_PER_SHARD = 64
ROWS_PER_COUNTER = 50_000


def _ring(shards: int):
    """The shard of each point of the ring, in clockwise order, as one array column."""
    points = F.flatten(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), lambda s: F.transform(
        F.sequence(F.lit(0), F.lit(POINTS_PER_SHARD - 1)), lambda p: F.struct(F.xxhash64(s, p).alias("at"), s.alias("shard")))))
    return F.array_sort(points)


def with_shard(docs: DataFrame, shards: int = 16, text: str = "text", id: str = "doc_id", slack: float = 0.0005,
               column: str = "shard") -> DataFrame:
    """``docs`` with the number of each row's shard (0 to ``shards`` - 1) in ``column``.

    A row weighs the bytes of its text plus one (null: one). Rows with equal texts share a shard
    unless together they outgrow one; then they are divided by a hash of ``id``. A shard exceeds
    the mean by ``slack`` only where single texts or groups are too large to fit anywhere; such an
    item goes to the least loaded shard. Columns may have any names; one called ``column`` is replaced. Both tables joined to the documents have at most
    ``2 * CELLS`` rows, so they are broadcast and no text is shuffled.
    """
    weight = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1
    place = F.xxhash64(F.coalesce(F.col(text), F.lit("")))
    rows = materialize(docs.select(weight.alias("size"), place.alias("place"), F.xxhash64(F.col(id)).alias("own")), "row-sizes")
    total = rows.agg(F.sum("size")).first()[0] or 0
    mean = total / shards
    # Groups above a cell's fair share are items of their own: there can be no more than CELLS of them.
    large = rows.groupBy("place").agg(F.sum("size").alias("bytes")).filter(F.col("bytes") > total / CELLS).select(
        F.col("place").alias("_place"),
        F.when(F.col("bytes") <= mean, F.lit(1)).otherwise(F.ceil(F.col("bytes") * 64 / max(mean, 1))).cast("int").alias("_parts"))
    large = materialize(large, "large-groups")

    def item(place, own):
        return F.when(F.col("_parts").isNull(), F.pmod(place, F.lit(CELLS))).otherwise(
            F.when(F.col("_parts") == 1, place).otherwise(F.xxhash64(place, F.pmod(own, F.col("_parts")))))

    items = (
        rows.join(F.broadcast(large), F.col("place") == F.col("_place"), "left")
        .groupBy(item(F.col("place"), F.col("own")).alias("item")).agg(F.sum("size").alias("bytes"))
    )
    ordered = F.array_sort(F.collect_list(F.struct((-F.col("bytes")).alias("less"), "item", F.xxhash64("item").alias("at"))))
    full = F.lit(mean * (1 + slack))

    def put(state, x):
        def room(p):
            return F.get(state["loads"], p["shard"]) - x["less"] <= full

        after = F.filter("ring", lambda p: (p["at"] >= x["at"]) & room(p))
        least = F.array_position(state["loads"], F.array_min(state["loads"])).cast("int") - 1
        shard = F.coalesce(F.get(after, F.lit(0))["shard"], F.get(F.filter("ring", room), F.lit(0))["shard"], least)
        return F.transform(F.array(shard), lambda s: F.struct(
            F.transform(state["loads"], lambda load, i: F.when(i == s, load - x["less"]).otherwise(load)).alias("loads"),
            F.concat(state["placed"], F.array(s)).alias("placed")))[0]

    start = F.struct(F.array_repeat(F.lit(0).cast("long"), shards).alias("loads"), F.array().cast("array<int>").alias("placed"))
    layout = (
        items.agg(ordered.alias("items")).withColumn("ring", _ring(shards))
        .select(F.explode(F.arrays_zip(F.col("items.item").alias("item"), F.aggregate("items", start, put)["placed"].alias("shard"))).alias("x"))
        .select(F.col("x.item").alias("_item"), F.col("x.shard").alias("_shard"))
    )
    layout = materialize(layout, "ring-layout")
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != column]).alias("row")
    return (
        docs.select(whole, place.alias("place"), F.xxhash64(F.col(id)).alias("own"))
        .join(F.broadcast(large), F.col("place") == F.col("_place"), "left")
        .join(F.broadcast(layout), item(F.col("place"), F.col("own")) == F.col("_item"), "left")
        .select("row.*", F.col("_shard").alias(column))
    )


def with_slot(rows: DataFrame, id: str = "doc_id", shard: str = "shard", column: str = "slot") -> DataFrame:
    """``rows`` numbered from 0 without gaps within each shard, in no particular order.

    Repeated rows and rows with a null id are numbered like others; columns may have any names.

    Rows are counted in buckets of bounded size by a hash of their id, and each bucket starts where
    the ones before it end, so no task numbers a whole shard.
    """
    rows = materialize(rows, "sharded-rows")
    buckets = 1 + rows.count() // ROWS_PER_COUNTER
    own = [F.col(f"`{c}`") for c in rows.columns]
    rows = rows.select(F.struct(*[c for c, name in zip(own, rows.columns) if name != column]).alias("row"), F.col(shard).alias("shard"),
                       F.col(id).alias("id"), F.pmod(F.xxhash64(*own), F.lit(buckets)).alias("bucket"))
    starts = rows.groupBy("shard", "bucket").agg(F.count("*").alias("n")).withColumn(
        "start", F.sum("n").over(W.partitionBy("shard").orderBy("bucket")) - F.col("n")).drop("n")
    numbered = rows.withColumn("rank", F.row_number().over(W.partitionBy("shard", "bucket").orderBy("id")))
    return numbered.join(starts, ["shard", "bucket"]).select("row.*", (F.col("start") + F.col("rank") - 1).cast("long").alias(column))
