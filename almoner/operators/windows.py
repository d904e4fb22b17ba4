"""Model windows cut from the donor panel.

Every donor's panel is a gap-free series, so a row's place in it follows
from its period ordinal and the donor's first or last period: no global
numbering and no per-donor loop. All work here is window aggregates and
generators over rows partitioned by donor.

* Training windows: the labelled series cut into non-overlapping chunks of
  ``W`` rows from the donor's first row; the last chunk is padded to ``W``
  rows (period and season codes continue, other features and label 0).
* Deployment windows: the last ``W - H + 1`` real rows, then ``H - 1`` rows
  projected with no further gifts. The last real row and the projected rows
  are the ``H`` planned periods.
* Suffix windows: every trailing slice of up to ``W`` rows.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.functions.periods import period_start, season_codes
from almoner.functions.ranking import sorted_rank
from almoner.operators.scaling import FeatureScale

# Workers need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEATURES = ["season_1", "season_2", "recency", "frequency", "monetary", "exposure", "is_padded",
            "recent_gift"]
TRAINING_COLUMNS = ["donor_id", "window_id", "pos", "period", "is_padded", "recent_gift", "label",
                    "season_1", "season_2", "recency", "frequency", "monetary", "exposure"]
DEPLOYMENT_COLUMNS = ["donor_id", "pos", "period", "season_1", "season_2", "recency", "frequency",
                      "monetary", "contacts", "exposure", "is_padded", "recent_gift", "label"]
SUFFIX_COLUMNS = ["donor_id", "suffix_len", "pos", "period", "season_1", "season_2", "recency",
                  "frequency", "monetary", "contacts", "exposure", "label"]


def recent_gift(recency: Column, is_padded: Column) -> Column:
    """1 when the unscaled recency is 0 on a real row: the donor gave within
    the last 30 days (or 90 or 365) before the period began."""
    return ((recency == 0) & (is_padded == 0)).cast("int")


def _series_bounds(panel: DataFrame) -> DataFrame:
    whole = Window.partitionBy("donor_id")
    return (panel.withColumn("_first_q", F.min("q").over(whole))
            .withColumn("_last_q", F.max("q").over(whole)))


def training_windows(train: DataFrame, scalers: dict[str, FeatureScale], window: int, step: str) -> DataFrame:
    """Scaled, padded training windows from labelled panel rows (with ``q``)."""
    w = int(window)
    b = _series_bounds(train)
    i = F.col("q") - F.col("_first_q")
    at = (i % w).cast("int")
    # The donor's last row is repeated for the rest of its window, in place, so that rows stay with their donor.
    upto = F.when(F.col("q") == F.col("_last_q"), w - 1).otherwise(at)
    rows = b.withColumns({"window_id": (i / w).cast("int"), "_at": at}).select("*", F.explode(F.sequence(at, upto)).alias("pos"))
    padded = F.col("pos") > F.col("_at")
    q = F.col("q") + F.col("pos") - F.col("_at")
    seasons = {name: scalers[name].apply(F.when(padded, code).otherwise(F.col(name)))
               for name, code in zip(("season_1", "season_2"), season_codes(q, step))}
    others = {name: F.when(padded, 0.0).otherwise(scalers[name].apply(F.col(name)))
              for name in ("recency", "frequency", "monetary", "exposure")}
    return rows.select(
        "donor_id", "window_id", "pos", period_start(q, step).alias("period"), padded.cast("int").alias("is_padded"),
        recent_gift(F.col("recency"), padded.cast("int")).alias("recent_gift"),
        F.when(padded, 0).otherwise(F.col("label").cast("int")).alias("label"),
        *[value.alias(name) for name, value in (seasons | others).items()]).select(*TRAINING_COLUMNS)


def deployment_windows(panel: DataFrame, window: int, horizon: int, step: str,
                       keep_q: bool = False) -> DataFrame:
    """Unscaled planning windows of every donor with ``W - H + 1`` panel rows
    or more (panel rows with ``q``)."""
    w, real_rows = int(window), int(window) - int(horizon) + 1
    b = _series_bounds(panel)
    rd = F.col("_last_q") - F.col("q")
    n = F.col("_last_q") - F.col("_first_q") + 1
    # The last real row is repeated for the projected ones, in place, so that rows stay with their donor.
    ahead = F.when(rd == 0, w - real_rows).otherwise(0)
    tail = b.filter((n >= real_rows) & (rd < real_rows)).select("*", F.explode(F.sequence(F.lit(0), ahead)).alias("_k"))
    k = F.col("_k")
    projected, q = k > 0, F.col("q") + k
    s1, s2 = season_codes(q, step)
    out = tail.select(
        "donor_id", (F.lit(real_rows - 1) - rd + k).cast("int").alias("pos"), period_start(q, step).alias("period"),
        F.when(projected, s1).otherwise(F.col("season_1")).alias("season_1"),
        F.when(projected, s2).otherwise(F.col("season_2")).alias("season_2"),
        (F.col("recency") + k).alias("recency"), "frequency", "monetary",
        F.when(projected, 0).otherwise(F.col("contacts")).cast("long").alias("contacts"),
        F.when(projected, 0.0).otherwise(F.col("exposure").cast("double")).alias("exposure"),
        projected.cast("int").alias("is_padded"), recent_gift(F.col("recency"), projected.cast("int")).alias("recent_gift"),
        F.when(~projected, F.col("label").cast("int")).alias("label"), q.alias("q"))
    cols = DEPLOYMENT_COLUMNS + (["q"] if keep_q else [])
    return out.select(*cols)


def suffix_windows(panel: DataFrame, window: int, step: str) -> DataFrame:
    """Every trailing slice of each donor's panel of 1 to ``min(rows, W)``
    rows: ``suffix_len``, ``pos`` and the unscaled panel values."""
    w = int(window)
    b = _series_bounds(panel)
    rd = F.col("_last_q") - F.col("q") + 1
    n = F.col("_last_q") - F.col("_first_q") + 1
    t = b.filter(rd <= w).select("*", F.explode(F.sequence(rd, F.least(n, F.lit(w)))).alias("suffix_len"))
    return t.select("donor_id", F.col("suffix_len").cast("int"),
                    (F.col("suffix_len") - rd).cast("int").alias("pos"),
                    period_start(F.col("q"), step).alias("period"), "season_1", "season_2", "recency",
                    "frequency", "monetary", "contacts", F.col("exposure").cast("double"),
                    F.col("label").cast("int"))


def latest_recency(deploy: DataFrame, window: int, horizon: int) -> DataFrame:
    """Recency of each plannable donor's last real row."""
    last_real = int(window) - int(horizon)
    return deploy.filter(F.col("pos") == last_real).select("donor_id", F.col("recency").alias("latest_recency"))


def class_weights(windows: DataFrame) -> DataFrame:
    """Negatives, positives and the positive weight over all window rows,
    padding included."""
    c = windows.agg(F.count_if(F.col("label") == 0).alias("negatives"),
                    F.count_if(F.col("label") == 1).alias("positives"))
    return c.select("negatives", "positives",
                    F.try_divide(F.col("negatives").cast("double"), F.col("positives").cast("double"))
                    .alias("positive_weight"))


def window_stats(train_windows: DataFrame, deploy_windows: DataFrame) -> DataFrame:
    """Windows, rows and padding share for training and deployment windows."""
    def stats(kind: str, df: DataFrame, keys: list[str]) -> DataFrame:
        return df.agg(F.count_distinct(*[F.col(k) for k in keys]).alias("windows"),
                      F.count(F.lit(1)).alias("rows"),
                      F.count_if(F.col("is_padded") == 1).alias("padded")).select(
            F.lit(kind).alias("kind"), "windows", "rows", "padded",
            (F.lit(100.0) * F.col("padded") / F.col("rows")).alias("padded_pct"))
    return stats("train", train_windows, ["donor_id", "window_id"]).unionByName(
        stats("deploy", deploy_windows, ["donor_id"]))


def pack_sequences(windows: DataFrame) -> DataFrame:
    """One row per window: ``x`` the W feature vectors in pos order, ``y`` the
    labels. Windows are grouped where their donor's rows already are."""
    row = F.struct(F.col("pos"), F.array(*[F.col(c).cast("double") for c in FEATURES]).alias("f"),
                   F.col("label").cast("int").alias("l"))
    g = windows.groupBy("donor_id", "window_id").agg(F.array_sort(F.collect_list(row)).alias("_rows"))
    return g.select("donor_id", "window_id", F.transform("_rows", lambda r: r["f"]).alias("x"),
                    F.transform("_rows", lambda r: r["l"]).alias("y"))


def window_matrices(windows: DataFrame, least: int = 1000) -> DataFrame:
    """Whole windows as bytes, for models outside Spark: (block_id, donor_ids, matrix).

    ``windows`` has one window per donor. A block holds ``least`` to ten times as many donors, or
    all where there are fewer; ``matrix`` holds for each of them, in the order of ``donor_ids``, its rows by
    ``pos`` with the values of ``FEATURES`` as 4-byte little-endian numbers."""
    donors = pin(sorted_rank(windows.select("donor_id").distinct(), [F.col("donor_id")], "_rank", keep=pin))
    blocks = F.greatest(F.floor(F.count(F.lit(1)) / (5 * least)), F.lit(1)).alias("_blocks")
    size = donors.agg(F.count(F.lit(1)).alias("_n"), blocks)  # one row
    placed = donors.crossJoin(F.broadcast(size)).select("donor_id", F.expr("(_rank - 1) * _blocks div _n").alias("block_id"))

    def pack(block: pa.Table) -> pa.Table:
        order = pc.sort_indices(block, [("donor_id", "ascending"), ("pos", "ascending")])
        block = block.take(order)
        values = np.stack([block.column(name).to_numpy() for name in FEATURES], axis=1).astype("<f4")
        donors = pc.unique(block.column("donor_id"))
        return pa.table({"block_id": block.column("block_id")[:1], "donor_ids": pa.array([donors.to_pylist()], pa.list_(pa.int64())),
                         "matrix": pa.array([values.tobytes()], pa.binary())})

    rows = windows.join(placed, "donor_id").select("block_id", "donor_id", "pos", *[F.col(name).cast("double").alias(name) for name in FEATURES])
    return rows.groupBy("block_id").applyInArrow(pack, "block_id long, donor_ids array<long>, matrix binary")


def padded_runs(trace: DataFrame) -> DataFrame:
    """Maximal runs of padded rows within each trace page: (page, start,
    end, rows), by the gaps-and-islands difference ``idx - row_number``."""
    padded = trace.filter(F.col("is_padded") == 1)
    w = Window.partitionBy("page").orderBy("idx")
    isl = padded.withColumn("_grp", F.col("idx") - F.row_number().over(w))
    return isl.groupBy("page", "_grp").agg(F.min("idx").alias("start"), F.max("idx").alias("end"),
                                          F.count(F.lit(1)).alias("rows")).drop("_grp")
