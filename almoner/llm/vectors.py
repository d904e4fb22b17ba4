"""Embedding vectors made ready for comparison by cosine."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lineage import pin


def usable_vectors(rows: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """(id, vector) of the rows that have a cosine: vectors of the table's most
    frequent length, without null or non-finite components, not all zero."""
    vector = F.col(vector_col)
    rows = rows.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector")).filter(
        vector.isNotNull() & F.exists(vector, lambda x: x != 0)
        & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    lengths = rows.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    return rows.filter(F.size("vector") == (lengths.n if lengths else 0))


def distinct_vectors(rows: DataFrame) -> DataFrame:
    """Equal vectors as one row: node (smallest id), copies, vector."""
    return pin(rows.groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")))


def unit_matrix(vectors: pa.Array) -> np.ndarray:
    """List vectors as rows of length 1, in double precision."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    matrix = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.sqrt((matrix * matrix).sum(axis=1, keepdims=True))
