"""Exact seeded ranks without moving all rows to one task.

A seeded hash orders the rows. The top bits of the hash pick one of
``2**bits`` buckets, so bucket order agrees with hash order; rows are
numbered within their bucket, and each bucket adds the number of rows in all
earlier buckets. Only the bucket counts (at most ``2**bits`` rows) are ever
brought together, and they are broadcast back. The result is a permutation of
``1..n`` that depends only on the seed and the keys, not on partitioning.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BITS = 10


def seeded_hash(seed: int, *keys: str | Column) -> Column:
    cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    return F.xxhash64(F.lit(int(seed)), *cols)


def hash_rank(df: DataFrame, keys: list[str], seed: int, rank_col: str = "rank",
              total_col: str | None = None, bits: int = DEFAULT_BITS) -> DataFrame:
    """Add a seeded pseudo-random rank 1..n over rows unique in ``keys``.

    With ``total_col`` set, also adds the row count n.
    """
    h = "_rank_hash"
    b = "_rank_bucket"
    hashed = df.withColumn(h, seeded_hash(seed, *keys)).withColumn(
        b, F.shiftright(F.col(h), 64 - bits).cast("int"))
    counts = hashed.groupBy(b).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(b).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        b,
        F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_offset"),
        F.sum("_rank_n").over(Window.partitionBy()).alias("_rank_total"),
    )
    within = Window.partitionBy(b).orderBy(h, *keys)
    ranked = (hashed.join(F.broadcast(offsets), b)
              .withColumn(rank_col, (F.col("_rank_offset") + F.row_number().over(within)).cast("long")))
    if total_col:
        ranked = ranked.withColumn(total_col, F.col("_rank_total").cast("long"))
    return ranked.drop(h, b, "_rank_offset", "_rank_total")


def sorted_rank(df: DataFrame, order: list[Column], rank_col: str = "rank",
                keep: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Number rows 1..n in ``order`` (which must be total) without a
    single-partition window: the sort range-partitions the rows, each row
    takes its index within its sorted partition, and each partition adds the
    row count of all earlier partitions (one small row per partition).

    The tagged rows are read twice, so ``keep`` should pin them (write them
    as a staged table); otherwise they are persisted."""
    pid, idx = "_rank_pid", "_rank_idx"
    ordered = df.orderBy(*order)
    tagged = ordered.select("*", F.spark_partition_id().alias(pid),
                            F.monotonically_increasing_id().alias("_rank_mid"))
    tagged = tagged.withColumn(idx, F.col("_rank_mid").bitwiseAND(F.lit((1 << 33) - 1)))
    tagged = keep(tagged) if keep is not None else tagged.persist()
    counts = tagged.groupBy(pid).agg(F.count(F.lit(1)).alias("_rank_n"))
    before = Window.orderBy(pid).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(pid, F.coalesce(F.sum("_rank_n").over(before), F.lit(0)).alias("_rank_off"))
    ranked = tagged.join(F.broadcast(offsets), pid)
    return ranked.withColumn(rank_col, (F.col("_rank_off") + F.col(idx) + 1).cast("int")).drop(
        pid, idx, "_rank_mid", "_rank_off")
