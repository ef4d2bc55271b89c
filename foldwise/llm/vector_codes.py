"""Short codes for vectors: each is cut into parts, and a part is named by its nearest codebook entry.

The nearest entry is found by Orchard's search. Every entry has a list of all others by distance. The
search goes down the list of the best entry so far; as soon as one is nearer to the part, it goes on in
that one's list, passing over entries it has seen. It stops at an entry more than twice as far from the
best one as the part is: by the triangle inequality neither that one nor any behind it can be nearer.
All parts of a batch search side by side.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwise.llm.vectors import matrix, whole_numbers
from foldwise.session import ship_package

AT_ONCE = 1 << 14


@dataclass
class Codebook:
    """The entries for one part of the vectors, and every entry's list of all entries by distance."""

    entries: np.ndarray

    def __post_init__(self):
        apart = ((self.entries[:, None] - self.entries[None]) ** 2).sum(axis=2)
        self.near = np.argsort(apart, axis=1, kind="stable")
        self.apart = np.take_along_axis(apart, self.near, axis=1)
        self.by_first = np.argsort(self.entries[:, 0], kind="stable")

    def nearest(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry (ties: the first) of each row of ``points``, and its squared distance."""
        found = [self._search(points[k:k + AT_ONCE]) for k in range(0, len(points), AT_ONCE)]
        return tuple(np.concatenate(x) for x in zip(*found)) if found else (np.empty(0, np.int64), np.empty(0, np.int64))

    def _search(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        # Any entry may come first; one that agrees in the first component saves steps.
        rank = np.searchsorted(self.entries[self.by_first, 0], points[:, 0])
        best = self.by_first[np.minimum(rank, len(self.entries) - 1)]
        distance = ((points - self.entries[best]) ** 2).sum(axis=1)
        seen = np.zeros((len(points), len(self.entries)), bool)
        seen[np.arange(len(points)), best] = True
        place = np.zeros(len(points), np.int64)
        live = np.arange(len(points))
        while len(live):
            live = live[self.apart[best[live], place[live]] <= 4 * distance[live]]  # squares: twice as far
            entry = self.near[best[live], place[live]]
            place[live] += 1
            new = ~seen[live, entry]
            asked, entry = live[new], entry[new]
            seen[asked, entry] = True
            d = ((points[asked] - self.entries[entry]) ** 2).sum(axis=1)
            better = (d < distance[asked]) | ((d == distance[asked]) & (entry < best[asked]))
            moved = asked[better]
            best[moved], distance[moved], place[moved] = entry[better], d[better], 0
            live = live[place[live] < len(self.entries)]
        return best, distance


def _part(x: np.ndarray, k: int, parts: int) -> np.ndarray:
    width = x.shape[1] // parts
    return x[:, k * width:(k + 1) * width]


def _sums(books: list[Codebook]):
    """Rows (place, total): for every part and entry the sum of its parts' components, then their number."""
    entries, width = books[0].entries.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(books), entries, width + 1), np.int64)
        for batch in batches:
            x = matrix(batch.column(0), len(books) * width)
            for k, book in enumerate(books):
                own = _part(x, k, len(books))
                code, _distance = book.nearest(own)
                np.add.at(total[k], code, np.column_stack([own, np.ones(len(own), np.int64)]))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])], names=["place", "total"])

    return run


def fit_codebooks(table: DataFrame, parts: int = 16, entries: int = 64, rounds: int = 2, scale: int = 256,
                  id: str = "vec_id", vector: str = "embedding") -> list[Codebook]:
    """A codebook for each of ``parts`` equal parts of the vectors, fitted to all of them.

    Components are rounded down to multiples of 1 / ``scale``. The vectors with the smallest ids are the
    first entries, fewer than ``entries`` if there are fewer vectors. Every round moves each entry to the
    mean of its parts, rounded down; one without parts stays. Null vectors and those with a null or
    non-finite component are left out, as are those shorter or longer than the one with the smallest id.
    Without any vector the list is empty.
    """
    ship_package(table.sparkSession)
    kept = table.select(id, whole_numbers(vector, scale).alias("vector")).filter("vector is not null")
    first = [r.vector for r in kept.orderBy(F.col(id).asc_nulls_last(), "vector").limit(entries).collect()]
    first = np.array([v for v in first if len(v) == len(first[0])], np.int64)
    if not len(first):
        return []
    if first.shape[1] % parts:
        raise ValueError(f"vectors of {first.shape[1]} components can't be cut into {parts} equal parts")
    books = [Codebook(_part(first, k, parts)) for k in range(parts)]
    kept = kept.filter(F.size("vector") == first.shape[1]).select("vector")
    for _ in range(rounds):
        total = np.zeros((parts, len(first), first.shape[1] // parts + 1), np.int64)
        for r in kept.mapInArrow(_sums(books), "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
            total.flat[r.place] = r.total  # as many rows as the codebooks have numbers
        books = [Codebook(np.where(t[:, -1:] > 0, t[:, :-1] // np.maximum(t[:, -1:], 1), b.entries)) for t, b in zip(total, books)]
    return books


def vector_code(vector: str | Column, books: list[Codebook], scale: int = 256) -> Column:
    """(code, error): two hexadecimal digits per part, and the squared distance to the entries they name.

    Null for vectors that the codebooks don't fit: see ``fit_codebooks``.
    """
    kind = "code string, error long"
    if not books:
        return F.lit(None).cast(f"struct<{kind.replace(' ', ':').replace(',:', ',')}>")
    width = len(books) * books[0].entries.shape[1]

    @F.arrow_udf(kind)
    def encode(vectors: pa.Array) -> pa.Array:
        x = matrix(vectors, width)
        found = [book.nearest(_part(x, k, len(books))) for k, book in enumerate(books)]
        digits = np.column_stack([code for code, _ in found]).astype(np.uint8).tobytes().hex()
        size = 2 * len(books)
        codes = [digits[k:k + size] for k in range(0, len(digits), size)]
        return pa.StructArray.from_arrays([pa.array(codes, pa.string()), pa.array(sum(d for _, d in found), pa.int64())], names=["code", "error"])

    whole = whole_numbers(vector, scale)
    fitting = F.size(whole) == width
    # The function sees zeros in place of vectors that don't fit.
    return F.when(fitting, encode(F.when(fitting, whole).otherwise(F.array_repeat(F.lit(0), width))))
