"""Removal of lines that many documents share, with DataFrame functions only.

The lines' hashes are range-partitioned and sorted with document and position behind them. Every range
tells how many documents hold each of its lines and which is the last; only these summaries meet for a
line that goes on over several ranges, and what they decide goes back to the ranges. So a line that a
third of all rows hold is spread over as many tasks as it has ranges. Only hashes, ids and positions are
shuffled; what comes back to a document is a compressed bitmap of the lines it loses, never text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.session import materialize

BLANKS = " \t\n\x0b\x0c\r"
WORD_BITS = 32


def line_key(line: Column) -> Column:
    """The line without ASCII white space at its ends, A-Z lower-cased.

    ``lower`` does that for pure ASCII, several times faster than ``translate``, but would change other letters too.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    ascii_only = F.octet_length(line) == F.length(line)
    return F.btrim(F.when(ascii_only, F.lower(line)).otherwise(F.translate(line, upper, lower)), F.lit(BLANKS))


def hashed_lines(docs: DataFrame, id: str, text: str, min_chars: int) -> DataFrame:
    """``h1, h2, doc, position`` for every line whose key has at least ``min_chars`` characters."""
    # Case doesn't change a line's length, so short lines go before their letters are looked at.
    return (
        docs.filter(F.col(id).isNotNull() & (F.length(text) >= min_chars))
        .select(F.col(id).alias("doc"), F.posexplode(F.split(text, "\n", -1)).alias("position", "line"))
        .filter((F.length("line") >= min_chars) & (F.length(F.btrim("line", F.lit(BLANKS))) >= min_chars))
        .select("doc", "position", line_key(F.col("line")).alias("line"))
        .select(F.xxhash64("line").alias("h1"), F.hash("line").alias("h2"), "doc", "position")
    )


def repeated_line_bitmaps(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 40,
                          min_docs: int = 5) -> DataFrame:
    """``id`` and ``dropped`` (map from bitmap word to its bits) for documents that lose lines.

    A line of at least ``min_chars`` characters found in at least ``min_docs`` documents stays only
    in the largest document holding it. Bit ``p % 32`` of word ``p / 32`` stands for the line at
    position ``p`` (from 0); words without a bit are left out. Rows with a null id are ignored.
    """
    # Cutting the ranges reads their input twice, so the texts are split and hashed before.
    lines = materialize(hashed_lines(docs, id, text, min_chars), "line-hashes")
    # The range covers the document as well, so one document's copies of a line stay together.
    ranges = lines.repartitionByRange("h1", "h2", "doc").sortWithinPartitions("h1", "h2", "doc", "position")
    lines = materialize(ranges.withColumn("part", F.spark_partition_id()), "lines")
    key = ["h1", "h2", "part"]
    held = materialize(lines.groupBy(*key, "doc").agg(F.lit(1).alias("one")).groupBy(*key).agg(
        F.count("*").alias("docs"), F.max("doc").alias("last")), "line-holders")
    common = held.groupBy("h1", "h2").agg(F.sum("docs").alias("docs"), F.max("last").alias("keeper")).filter(F.col("docs") >= min_docs)
    decided = held.select(*key).join(common.select("h1", "h2", "keeper"), ["h1", "h2"])
    lost = lines.join(decided, key).filter(F.col("doc") < F.col("keeper"))
    words = lost.groupBy("doc", F.floor(F.col("position") / WORD_BITS).cast("int").alias("word")).agg(
        F.bit_or(F.expr(f"shiftleft(1L, position % {WORD_BITS})")).alias("bits"))
    return words.groupBy(F.col("doc").alias(id)).agg(F.map_from_entries(F.collect_list(F.struct("word", "bits"))).alias("dropped"))


def without_repeated_lines(docs: DataFrame, id: str = "doc_id", text: str = "text", min_chars: int = 40,
                           min_docs: int = 5) -> DataFrame:
    """``id``, ``text`` after the removal, ``n_lines`` before it and ``n_dropped``, a row per row of ``docs``.

    A null or empty text is one empty line and stays empty. Rows that share an id count as one
    document; each loses the lines at the dropped positions of that document.
    """
    own = docs.select(F.col(id), F.coalesce(F.col(text), F.lit("")).alias("text"))
    bitmaps = repeated_line_bitmaps(own, id, "text", min_chars, min_docs)
    lines = F.split("text", "\n", -1)

    def stays(_line: Column, position: Column) -> Column:
        word = F.element_at("dropped", F.floor(position / WORD_BITS).cast("int"))
        return word.isNull() | (F.getbit(word, position % WORD_BITS) == 0)

    remaining = F.array_join(F.filter(lines, stays), "\n")
    lost = F.aggregate(F.map_values("dropped"), F.lit(0), lambda n, bits: n + F.bit_count(bits))
    return own.join(bitmaps, id, "left").select(
        id,
        F.when(F.col("dropped").isNull(), F.col("text")).otherwise(remaining).alias("text"),
        (F.length("text") - F.length(F.replace("text", F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(lost, F.lit(0)).cast("long").alias("n_dropped"),
    )
