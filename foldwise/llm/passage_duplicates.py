"""Removal of long passages that an earlier document already holds.

A window is a fixed number of consecutive words. Every window has a minimiser, the smallest hash
of the short word runs inside it, and neighbouring windows mostly share theirs, so a text is cut
into super-k-mers: stretches of windows with one minimiser, each shuffled as a single row to the
bucket of that minimiser. Equal windows always meet in one bucket. Super-k-mers with the same
content are counted there as one; only where a bucket holds different ones are their windows
opened and compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwise.llm.words import hashed, mix, runs, slices, sliding_min
from foldwise.session import materialize, ship_package

RUN = 10


def _starts(first: np.ndarray, total: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """For every window start: whether the window lies in one text, and that text."""
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    n = max(0, total - window + 1)
    return text[:n] == text[window - 1:window - 1 + n], text[:n]


def _super_kmers(window: int):
    most = window - RUN + 1

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for low, high, data, bounds in slices(batch.column(1)):
                words = hashed(data, bounds)
                inside, text = _starts(words.first, len(words.hashes), window)
                if not inside.any():
                    continue
                content = runs(words.hashes, window)
                smallest = sliding_min(runs(words.hashes, RUN), most)
                at = np.flatnonzero(inside)
                new = np.ones(len(at), bool)
                new[1:] = (smallest[at[1:]] != smallest[at[:-1]]) | (text[at[1:]] != text[at[:-1]])
                begin = np.flatnonzero(new)
                # Endlessly repeated words keep one minimiser: cut so that the first and last window cover all.
                place = np.arange(len(at)) - np.repeat(begin, np.diff(np.append(begin, len(at))))
                begin = np.flatnonzero(place % most == 0)
                size = np.diff(np.append(begin, len(at)))
                a, z = at[begin], at[begin + size - 1]
                whole = mix(content[a] + mix(content[z] + size.astype(np.uint64)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(smallest[a].view(np.int64)), pa.array(whole.view(np.int64)),
                     pa.array(ids[low:high][text[a]]), pa.array((a - words.first[text[a]]).astype(np.int32)),
                     pa.array(size.astype(np.int32))],
                    names=["minimiser", "content", "doc", "start", "size"])

    return cut


def _open(window: int):
    """The window hashes of the listed stretches of each text."""
    def opened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            lists = batch.column(2)
            offsets = lists.offsets.to_numpy()
            flat = lists.values
            start, size = (flat.field(k).to_numpy(zero_copy_only=False) for k in (0, 1))
            for low, high, data, bounds in slices(batch.column(1)):
                words = hashed(data, bounds)
                content = runs(words.hashes, window)
                own = slice(offsets[low], offsets[high])
                row = np.repeat(np.arange(high - low), np.diff(offsets[low:high + 1]))
                n = size[own]
                step = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
                place = np.repeat(start[own], n) + step
                text = np.repeat(row, n)
                # A row that shares its id with a longer text has no window there.
                there = words.first[text] + place + window <= words.first[text + 1]
                text, place = text[there], place[there]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(content[words.first[text] + place].view(np.int64)), pa.array(ids[low:high][text]),
                     pa.array(place.astype(np.int32))], names=["window", "doc", "start"])

    return opened


def _cut(window: int):
    """Each text without the words that its listed stretches of windows cover."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, total, removed = [], [], []
            for text, cuts in zip(batch.column(1), batch.column(2)):
                words = (text.as_py() or "").encode("utf-8", "surrogatepass").split()
                lost, until = 0, 0
                if cuts.is_valid:
                    kept: list[bytes] = []
                    for c in sorted((c["start"], c["size"]) for c in cuts.as_py()):
                        end = min(c[0] + c[1] + window - 1, len(words))
                        if end > until:
                            kept += words[until:max(c[0], until)]
                            lost += end - max(c[0], until)
                            until = end
                    total.append(len(words))
                    words = kept + words[until:]
                else:
                    total.append(len(words))
                texts.append(b" ".join(words).decode("utf-8", "surrogatepass"))
                removed.append(lost)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())],
                names=["doc", "text", "n_words", "n_removed"])

    return cut


def without_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text", window: int = 50) -> DataFrame:
    """``id``, ``text`` (kept words joined by one space), ``n_words`` before and ``n_removed``.

    A word goes if a window of ``window`` words covers it whose words also start somewhere in a
    document with a smaller id; windows are judged on the input. Words are separated by ASCII white
    space. Null texts have no words. ``id`` is an integer column; rows that share an id count as one
    document, and rows with a null id keep all their words.
    """
    ship_package(docs.sparkSession)
    own = docs.select(F.col(id).cast("long").alias("doc"), F.col(text).alias("text"))
    known = own.filter("doc is not null and text is not null")
    stretches = materialize(known.mapInArrow(
        _super_kmers(window), "minimiser long, content long, doc long, start int, size int"), "super-kmers")
    contents = stretches.groupBy("minimiser", "content").agg(
        F.min("doc").alias("keeper"), F.max("doc").alias("last"))
    buckets = contents.groupBy("minimiser").agg(
        F.count("*").alias("kinds"), F.min("keeper").alias("low"), F.max("last").alias("high")).filter("low < high")
    shared = materialize(contents.join(buckets.select("minimiser", "kinds"), "minimiser"), "shared-super-kmers")
    met = materialize(stretches.join(shared, ["minimiser", "content"]).select(
        "doc", "start", "size", (F.col("doc") > F.col("keeper")).alias("copied"), "kinds"), "met-super-kmers")
    copies = met.filter("copied").select("doc", "start", "size")
    mixed = met.filter("not copied and kinds > 1").groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("parts"))
    windows = materialize(known.join(mixed, "doc").select("doc", "text", "parts").mapInArrow(
        _open(window), "window long, doc long, start int"), "opened-windows")
    earliest = windows.groupBy("window").agg(F.min("doc").alias("keeper"), F.max("doc").alias("last")).filter("keeper < last")
    repeats = windows.join(earliest, "window").filter("doc > keeper").select("doc", "start", F.lit(1).alias("size"))
    cuts = copies.unionByName(repeats).groupBy("doc").agg(F.collect_list(F.struct("start", "size")).alias("cuts"))
    return own.join(cuts, "doc", "left").select("doc", "text", "cuts").mapInArrow(
        _cut(window), "doc long, text string, n_words long, n_removed long").withColumnRenamed("doc", id)
