"""Feature scaling fitted on training rows.

Six features are min-max scaled: the season codes to [-3, 3], recency,
frequency, contacts and exposure to [0, 1]. Monetary value, heavy-tailed, is
centred on its median and divided by its interquartile range. Statistics are
seven rows, fitted in one aggregation pass over the training rows and then
applied as plain column arithmetic, so scaling never shuffles.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from almoner.functions.quantiles import exact_quantiles

# Min-max features with the range each is mapped to.
MINMAX_RANGES = {
    "season_1": (-3.0, 3.0),
    "season_2": (-3.0, 3.0),
    "recency": (0.0, 1.0),
    "frequency": (0.0, 1.0),
    "contacts": (0.0, 1.0),
    "exposure": (0.0, 1.0),
}
ROBUST_FEATURES = ("monetary",)

STATS_SCHEMA = T.StructType([
    T.StructField("feature", T.StringType()),
    T.StructField("lo", T.DoubleType()),
    T.StructField("hi", T.DoubleType()),
    T.StructField("min", T.DoubleType()),
    T.StructField("max", T.DoubleType()),
    T.StructField("center", T.DoubleType()),
    T.StructField("scale", T.DoubleType()),
])


@dataclass(frozen=True)
class FeatureScale:
    feature: str
    lo: float | None
    hi: float | None
    min: float | None
    max: float | None
    center: float | None
    scale: float | None

    def apply(self, x: Column) -> Column:
        """The scaled value of ``x``; no clipping; a zero range divides by 1."""
        x = x.cast("double")
        if self.center is not None:
            div = self.scale if self.scale else 1.0
            return (x - F.lit(self.center)) / F.lit(div)
        rng = (self.max - self.min) if self.max != self.min else 1.0
        return F.lit(self.lo) + (x - F.lit(self.min)) * F.lit((self.hi - self.lo) / rng)

    def slope(self) -> float:
        """d(scaled)/d(x)."""
        if self.center is not None:
            return 1.0 / (self.scale if self.scale else 1.0)
        rng = (self.max - self.min) if self.max != self.min else 1.0
        return (self.hi - self.lo) / rng

    def at(self, x: float) -> float:
        if self.center is not None:
            return (x - self.center) / (self.scale if self.scale else 1.0)
        return self.lo + (x - self.min) * self.slope()


def fit_scalers(train: DataFrame, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """Scaling statistics over the given training rows, one row per feature.

    ``exact`` takes the quartiles of monetary value by linear interpolation
    between order statistics, found by a distributed sort of the distinct
    values (``functions.quantiles``); otherwise they come from an approximate
    quantile summary whose rank error is at most ``1/accuracy`` of the rows.
    """
    aggs = []
    for f in MINMAX_RANGES:
        aggs += [F.min(F.col(f).cast("double")).alias(f"{f}__min"),
                 F.max(F.col(f).cast("double")).alias(f"{f}__max")]
    m = F.col("monetary").cast("double")
    if exact:
        qs = exact_quantiles(train, m, [0.25, 0.5, 0.75])
        q = F.array(*[F.lit(x).cast("double") for x in qs])
        row = train.agg(*aggs).select("*", q.alias("monetary__q"))
    else:
        probs = F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))
        aggs.append(F.percentile_approx(m, probs, accuracy).alias("monetary__q"))
        row = train.agg(*aggs)
    rows = [F.struct(F.lit(f).alias("feature"), F.lit(lo).cast("double").alias("lo"),
                     F.lit(hi).cast("double").alias("hi"), F.col(f"{f}__min").alias("min"),
                     F.col(f"{f}__max").alias("max"), F.lit(None).cast("double").alias("center"),
                     F.lit(None).cast("double").alias("scale"))
            for f, (lo, hi) in MINMAX_RANGES.items()]
    qs = F.col("monetary__q")
    rows.append(F.struct(F.lit("monetary").alias("feature"), F.lit(None).cast("double").alias("lo"),
                         F.lit(None).cast("double").alias("hi"), F.lit(None).cast("double").alias("min"),
                         F.lit(None).cast("double").alias("max"), qs[1].cast("double").alias("center"),
                         (qs[2] - qs[0]).cast("double").alias("scale")))
    return row.select(F.inline(F.array(*rows)))


def robust_quartiles(train: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate first quartile, median, third quartile and their spread of
    monetary value, from a mergeable quantile summary: one pass, bounded
    memory per task, rank error at most ``1/accuracy`` of the rows."""
    q = F.percentile_approx(F.col("monetary").cast("double"),
                            F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), accuracy)
    return train.agg(q.alias("q")).select(
        F.col("q")[0].alias("q1"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q3"),
        (F.col("q")[2] - F.col("q")[0]).alias("iqr"))


def load_scalers(stats: DataFrame) -> dict[str, FeatureScale]:
    """The seven statistics rows as scalers. The table has one row per
    feature, so it is read on the driver as settings are."""
    out = {}
    for r in stats.collect():
        out[r["feature"]] = FeatureScale(r["feature"], r["lo"], r["hi"], r["min"], r["max"],
                                         r["center"], r["scale"])
    missing = (set(MINMAX_RANGES) | set(ROBUST_FEATURES)) - set(out)
    if missing:
        raise ValueError(f"scaler statistics lack {sorted(missing)}")
    return out


def scalers_frame(spark: SparkSession, scalers: dict[str, FeatureScale]) -> DataFrame:
    return spark.createDataFrame(
        [(s.feature, s.lo, s.hi, s.min, s.max, s.center, s.scale) for s in scalers.values()], STATS_SCHEMA)


def scale_columns(df: DataFrame, scalers: dict[str, FeatureScale], keep_raw: tuple[str, ...] = ()) -> DataFrame:
    """Replace each scaled feature of ``df`` by its scaled value; features in
    ``keep_raw`` are also kept unscaled as ``raw_<name>``."""
    cols = []
    for c in df.columns:
        if c in scalers:
            if c in keep_raw:
                cols.append(F.col(c).alias(f"raw_{c}"))
            cols.append(scalers[c].apply(F.col(c)).alias(c))
        else:
            cols.append(F.col(c))
    return df.select(*cols)
