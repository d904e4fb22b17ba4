"""Exact quantiles by linear interpolation, computed without gathering the
values anywhere.

For probability ``q`` over ``n`` values the quantile lies at the 0-based
position ``h = (n - 1) q`` of the sorted values: ``v[floor h] + (h - floor h)
(v[floor h + 1] - v[floor h])``. The values are first reduced to
(value, count) with map-side combining, so repeated values cost nothing. The
distinct values are then range-partitioned and sorted, each partition's
running count is taken, and a broadcast table of per-partition offsets (one
row per partition) turns the counts into global positions. Only the few
distinct values whose position interval holds a wanted position reach the
driver. Memory per task is bounded by a partition of distinct values, unlike
an aggregate that keeps every value of its group in one buffer.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def exact_quantiles(df: DataFrame, value: Column | str, probs: list[float],
                    partitions: int | None = None) -> list[float | None]:
    """Linearly interpolated quantiles of the non-null ``value`` of ``df``;
    None for each when there are no values."""
    v = F.col(value) if isinstance(value, str) else value
    counts = (df.select(v.cast("double").alias("v")).filter(F.col("v").isNotNull())
              .groupBy("v").agg(F.count(F.lit(1)).alias("c")))
    spark = df.sparkSession
    n_parts = partitions or max(spark.sparkContext.defaultParallelism, 1)
    ordered = counts.repartitionByRange(n_parts, "v").select(
        "v", "c", F.spark_partition_id().alias("pid"))
    ordered = ordered.persist()
    try:
        per_part = ordered.groupBy("pid").agg(F.sum("c").alias("pc"))
        before = Window.orderBy("pid").rowsBetween(Window.unboundedPreceding, -1)
        offsets = per_part.select("pid", F.coalesce(F.sum("pc").over(before), F.lit(0)).alias("off"),
                                  F.sum("pc").over(Window.partitionBy()).alias("n"))
        run = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        placed = (ordered.join(F.broadcast(offsets), "pid")
                  .select("v", "n", (F.col("off") + F.sum("c").over(run)).alias("upto"), "c"))
        # A distinct value covers 0-based positions [upto - c, upto).
        first = placed.select("n").limit(1).collect()
        if not first:
            return [None for _ in probs]
        n = int(first[0]["n"])
        wanted = set()
        for q in probs:
            h = (n - 1) * float(q)
            lo = math.floor(h)
            wanted.update({lo, min(lo + 1, n - 1)})
        cond = F.lit(False)
        for pos in wanted:
            cond = cond | ((F.col("upto") - F.col("c") <= pos) & (F.col("upto") > pos))
        found = placed.filter(cond).select("v", "upto", "c").collect()
    finally:
        ordered.unpersist()

    def at(pos: int) -> float:
        for r in found:
            if r["upto"] - r["c"] <= pos < r["upto"]:
                return float(r["v"])
        raise RuntimeError(f"position {pos} not found")

    out = []
    for q in probs:
        h = (n - 1) * float(q)
        lo = math.floor(h)
        hi = min(lo + 1, n - 1)
        out.append(at(lo) + (h - lo) * (at(hi) - at(lo)))
    return out
