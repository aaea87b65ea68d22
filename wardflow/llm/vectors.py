"""Which stored vectors the vector operators can work with, and how batches of them become matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def finite(vector: str) -> Column:
    """Whether a vector is not null, not empty, and has only finite components, none of them null."""
    number = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, number), F.lit(False))


def usual_length(vectors: DataFrame, vector: str = "embedding") -> int | None:
    """The most common length among the vectors (the smaller of equally common ones); None for an empty table."""
    sizes = vectors.groupBy(F.size(vector).alias("n")).count().orderBy(F.desc("count"), "n").first()
    return sizes and sizes["n"]


def matrix(column: pd.Series, dtype: type | None = np.float64) -> np.ndarray:
    """A column of vectors of one length as a matrix, one vector a row; as stored if `dtype` is None."""
    return np.stack(column.to_list()).astype(dtype, copy=False) if len(column) else np.zeros((0, 0))
