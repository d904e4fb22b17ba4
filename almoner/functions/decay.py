"""Decayed running sums (adstock) as window expressions.

``v[i] = decay * v[i-1] + x[i]`` with ``v[-1] = 0`` over a series
indexed ``i = 0, 1, ...``. Unrolled, ``v[i] = sum_{j<=i} x[j] * decay**(i-j)``.
Places where ``x`` is 0 need no row: ``decayed_at`` gives the sum at any
place from a row up to the next one.

The series is cut into blocks of ``K`` places, ``K`` chosen so that
``decay**K <= 2**-60``. Inside block ``b`` a running window sum of
``x[j] * decay**-(j - bK)`` gives the block's own part; the whole of an earlier
block ``c`` adds ``decay**(i - cK) * T[c]``. Powers never exceed ``2**60``,
so no decay and no series length can overflow, and every term is a window
aggregate over the donor's own rows: no shuffle beyond the donor
partitioning and no per-row Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PRECISION_BITS = 60


def block_rows(decay: float) -> int:
    """Rows per block: the least K with decay**K <= 2**-60."""
    return max(1, math.ceil(PRECISION_BITS * math.log(2.0) / -math.log(decay)))


def with_decayed_parts(df: DataFrame, x: Column, i: Column, decay: float, key: str, order: str,
                       name: str) -> DataFrame:
    """Add column ``name``: what ``decayed_at`` needs for the decayed running sum of ``x`` per
    ``key`` in ``order``. ``i`` is each row's place in its series, from 0 (or from -1 for a
    leading row whose ``x`` is 0). Places without a row count as 0."""
    x = F.coalesce(x.cast("double"), F.lit(0.0))
    series = Window.partitionBy(key).orderBy(order)
    upto = (Window.unboundedPreceding, Window.currentRow)
    if decay == 0.0:
        return df.withColumn(name, F.struct(i.alias("place"), x.alias("total")))
    if decay == 1.0:
        return df.withColumn(name, F.struct(F.sum(x).over(series.rowsBetween(*upto)).alias("total")))
    k = block_rows(decay)
    start, total = "_dec_start", "_dec_total"
    out = df.withColumn(start, F.floor(i / F.lit(k)).cast("long") * k)
    in_block = Window.partitionBy(key, start).orderBy(order).rowsBetween(*upto)
    out = out.withColumn(total, F.sum(x * F.pow(F.lit(float(decay)), F.col(start) - i)).over(in_block))
    part = F.struct(F.col(start).alias("start"), F.col(total).alias("total"))
    # A block's total stands on its last row.
    out = out.withColumn("_dec_ended", F.when(F.lead(start).over(series) != F.col(start), part))
    older = F.collect_list("_dec_ended").over(series.rowsBetween(Window.unboundedPreceding, -1))
    return (out.withColumn(name, F.struct(F.col(start).alias("start"), F.col(total).alias("total"), older.alias("older")))
            .drop(start, total, "_dec_ended"))


def decayed_at(parts: str, i: Column, decay: float) -> Column:
    """The decayed sum at place ``i``, from the last row at or before it."""
    total = F.col(f"{parts}.total")
    if decay == 0.0:
        return F.when(i == F.col(f"{parts}.place"), total).otherwise(0.0)
    if decay == 1.0:
        return total
    d = F.lit(float(decay))
    before = F.aggregate(f"{parts}.older", F.lit(0.0), lambda v, t: v + t["total"] * F.pow(d, i - t["start"]))
    return F.pow(d, i - F.col(f"{parts}.start")) * total + before


def with_decayed_sum(df: DataFrame, x: Column, i: Column, decay: float, key: str, order: str,
                     name: str) -> DataFrame:
    """Add column ``name``: the decayed running sum itself, at every row."""
    out = with_decayed_parts(df, x, i, decay, key, order, "_dec")
    return out.withColumn(name, decayed_at("_dec", i, decay)).drop("_dec")
