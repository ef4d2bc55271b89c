"""Vectors as whole numbers, so that distances, sums and means are exact and reruns agree."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 27


def whole_numbers(vector: str | Column, scale: int) -> Column:
    """Each component times ``scale``, rounded down, as an integer array.

    Null for a vector that is null, empty, or has a component that is null, not finite or, scaled, not
    below 2**27 in size: up to that, the distances of vectors of 128 components fit 64 bits.
    """
    column = F.col(vector) if isinstance(vector, str) else vector
    scaled = F.transform(column, lambda x: x.cast("double") * scale)
    usable = (F.size(column) > 0) & F.forall(scaled, lambda x: x.isNotNull() & (x >= -LARGEST) & (x < LARGEST))
    return F.when(usable, F.transform(scaled, lambda x: F.floor(x).cast("int")))


def matrix(lists: pa.Array, width: int) -> np.ndarray:
    """The rows of an Arrow array of integer lists of length ``width``."""
    return lists.flatten().to_numpy().astype(np.int64).reshape(-1, width)
