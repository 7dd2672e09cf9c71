"""Which embedding vectors can be compared, and numpy forms of them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tendero.llm.frames import place_in_draw


def cleared(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of all rows, NULL if it has no direction.

    Cleared are the vectors of rows without id, zero vectors, vectors with a
    NULL or non-finite component, and those of another length than most have.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    length = F.size("embedding")
    usual = vectors.where(whole).groupBy(length.alias("length")).count().orderBy(F.desc("count"), "length").first()
    usable = whole & (length == (usual["length"] if usual else 0))
    return vectors.select("vec_id", F.when(usable, F.col("embedding")).alias("embedding"))


def directions(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Vectors of length one, as rows in double precision."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    rows = np.asarray(column.flatten(), dtype=np.float64).reshape(len(column), -1)
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def sample(vectors: DataFrame, most: int) -> np.ndarray:
    """Directions of about ``most`` vectors, never more, in random order; of all if there are fewer."""
    place = place_in_draw("vec_id", "embedding")
    share = most / max(1, vectors.count())
    picked = vectors.where(place < share).select("embedding", place.alias("place")).toArrow().sort_by("place")[:most]
    return directions(picked.column("embedding")) if picked.num_rows else np.empty((0, 1))
