"""Shared handling of embedding columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def usable_vectors(table: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """One row per id with the columns ``vec_id`` and ``embedding`` (doubles).

    Null ids and vectors that are null, empty, all zero or hold null or non-finite components
    are left out. Of several vectors under one id the smallest counts.
    """
    vector = F.col(embedding)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (table.where(F.col(vec_id).isNotNull() & vector.isNotNull() & finite & F.exists(vector, lambda x: x != 0))
            .groupBy(F.col(vec_id).alias("vec_id")).agg(F.min(vector).cast("array<double>").alias("embedding")))


def matrix(column: pa.Array) -> np.ndarray:
    """An Arrow list column of equally long vectors as the rows of a matrix."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    values = column.flatten().to_numpy(zero_copy_only=False)
    return values.reshape(len(column), -1) if len(column) else values.reshape(0, 0)


def unit_rows(vectors: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest component first avoids overflow."""
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors * vectors).sum(axis=1, keepdims=True))
