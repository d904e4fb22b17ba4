"""The giving-propensity model: causal window features, a class-weighted
logistic regression, scoring and its quality measures.

The model is fitted by Newton's method. Every iteration reads the packed
windows once: a task works out the features of a batch of windows and returns
only sums, so nothing but the windows themselves is ever stored, and a few
iterations reach the optimum.

A row's features use only that row and earlier rows of its window: the eight
scaled window features, the recent-gift flag 1, 2, 4 and 8 periods back, the
running share of recent-gift rows and running mean of recency within the
window, and exposure crossed with recency and the season codes. Exposure
enters only through the row's own terms, so the log-odds of a row is
``a + b x exposure`` with ``a`` and ``b`` fixed by the rest of the window.
Planning relies on that to score every contact plan with two numbers per
planned period.

Probabilities come from class-weighted training (positives weigh
negatives / positives, padding counted as negative), so they rank donors and
months but are not calibrated frequencies.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# Workers need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LAGS = (1, 2, 4, 8)
BASE = ["season_1", "season_2", "recency", "frequency", "monetary", "exposure", "is_padded", "recent_gift"]
HISTORY = [f"recent_gift_lag{k}" for k in LAGS] + ["recent_gift_share", "recency_mean"]
CROSSES = ["exposure_x_recency", "exposure_x_season_1", "exposure_x_season_2"]
MODEL_FEATURES = BASE + HISTORY + CROSSES
EPS = 1e-15


def window_features(windows: DataFrame, keys: tuple[str, ...] = ("donor_id", "window_id")) -> DataFrame:
    """Add the causal history and cross features to scaled window rows."""
    w = Window.partitionBy(*keys).orderBy("pos")
    run = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cols = [F.lag("recent_gift", k, 0).over(w).cast("double").alias(f"recent_gift_lag{k}") for k in LAGS]
    cols += [F.avg(F.col("recent_gift").cast("double")).over(run).alias("recent_gift_share"),
             F.avg(F.col("recency").cast("double")).over(run).alias("recency_mean")]
    out = windows.select("*", *cols)
    e = F.col("exposure")
    return out.select("*", (e * F.col("recency")).alias("exposure_x_recency"),
                      (e * F.col("season_1")).alias("exposure_x_season_1"),
                      (e * F.col("season_2")).alias("exposure_x_season_2"))


def with_weights(rows: DataFrame, positive_weight: float | None) -> DataFrame:
    pw = float(positive_weight) if positive_weight else 1.0
    return rows.withColumn("weight", F.when(F.col("label") == 1, F.lit(pw)).otherwise(F.lit(1.0)))


def _assembler() -> VectorAssembler:
    return VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features", handleInvalid="error")


def _estimator(iterations: int, reg: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              maxIter=int(iterations), regParam=reg, elasticNetParam=0.0, tol=1e-9,
                              standardization=True)


def fit(rows: DataFrame, iterations: int, reg: float = 1e-4) -> PipelineModel:
    """Fit the weighted logistic model on featured window rows with
    ``label`` and ``weight``."""
    return Pipeline(stages=[_assembler(), _estimator(iterations, reg)]).fit(
        rows.withColumn("label", F.col("label").cast("double")))


@dataclass(frozen=True)
class Coefficients:
    """A fitted logistic model as numbers: log-odds = intercept + sum of
    weights x features."""

    intercept: float
    weights: dict[str, float]

    @staticmethod
    def of(model: PipelineModel) -> "Coefficients":
        lr = next(s for s in model.stages if isinstance(s, LogisticRegressionModel))
        return Coefficients(float(lr.intercept), dict(zip(MODEL_FEATURES, map(float, lr.coefficients))))

    def save(self, spark: SparkSession, path: str) -> None:
        rows = [(None, self.intercept), *self.weights.items()]
        spark.createDataFrame(rows, "feature string, weight double").coalesce(1).write.mode("overwrite").parquet(path)

    @staticmethod
    def read(spark: SparkSession, path: str) -> "Coefficients":
        found = {r.feature: r.weight for r in spark.read.parquet(path).collect()}  # one row for each feature
        return Coefficients(found.pop(None), {f: found[f] for f in MODEL_FEATURES})

    def logit(self) -> Column:
        """The log-odds as a column expression over the feature columns."""
        expr = F.lit(self.intercept)
        for f, c in self.weights.items():
            expr = expr + F.lit(c) * F.col(f).cast("double")
        return expr

    def split_exposure(self) -> tuple[Column, Column]:
        """(a, b) with log-odds = a + b x exposure, from the other features."""
        a = F.lit(self.intercept)
        for f, c in self.weights.items():
            if f != "exposure" and f not in CROSSES:
                a = a + F.lit(c) * F.col(f).cast("double")
        b = (F.lit(self.weights["exposure"])
             + F.lit(self.weights["exposure_x_recency"]) * F.col("recency")
             + F.lit(self.weights["exposure_x_season_1"]) * F.col("season_1")
             + F.lit(self.weights["exposure_x_season_2"]) * F.col("season_2"))
        return a, b


def packed_windows(windows: DataFrame) -> DataFrame:
    """One row per window, with its donor, its split and its rows by ``pos``: what ``fit_candidates`` reads."""
    row = F.struct("pos", *BASE, "label", *(c for c in windows.columns if c == "period"))
    return windows.groupBy("donor_id", "window_id", "split").agg(F.array_sort(F.collect_list(row)).alias("rows"))


def window_rows(packed: DataFrame) -> DataFrame:
    """The rows of packed windows, each with its donor, window and split, where their donor is."""
    return packed.select("donor_id", "window_id", "split", F.explode("rows").alias("_row")).select("donor_id", "window_id", "split", "_row.*")


def features_of(windows: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``MODEL_FEATURES`` and a last column of ones for every row of windows of equal length, the labels and the padding flags."""
    flat = windows.flatten()
    columns = {field.name: column for field, column in zip(flat.type, flat.flatten())}
    own = {n: columns[n].to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(windows), -1) for n in ("pos", *BASE, "label")}
    gave, seen = own["recent_gift"], np.arange(1, own["pos"].shape[1] + 1)
    for k in LAGS:
        own[f"recent_gift_lag{k}"] = np.pad(gave, ((0, 0), (k, 0)))[:, :gave.shape[1]]
    own["recent_gift_share"], own["recency_mean"] = gave.cumsum(axis=1) / seen, own["recency"].cumsum(axis=1) / seen
    for name in CROSSES:
        own[name] = own["exposure"] * own[name.removeprefix("exposure_x_")]
    x = np.stack([*(own[n].ravel() for n in MODEL_FEATURES), np.ones(gave.size)], axis=1)
    return x, own["label"].ravel(), own["is_padded"].ravel()


@dataclass(frozen=True)
class Candidate:
    """A model after some iterations, with its mean log loss and accuracy: on training rows, where
    the loss is weighted, and on the real rows of validation windows."""

    coef: Coefficients
    train: tuple[float, float]
    validation: tuple[float, float]


WINDOWS_AT_ONCE = 1000


def _sums(packed: DataFrame, beta: np.ndarray, positive_weight: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """At coefficients ``beta``, over training rows the Hessian and gradient of the weighted loss; and for training and validation rows
    the sums of loss, weights, right classes and rows."""
    size = len(beta)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hessian, gradient, quality = np.zeros((size, size)), np.zeros(size), np.zeros((2, 4))
        for batch in batches:
            for i in range(0, len(batch), WINDOWS_AT_ONCE):
                part = batch.slice(i, WINDOWS_AT_ONCE)
                x, y, padded = features_of(part.column("rows"))
                train = np.repeat(part.column("split").to_numpy(zero_copy_only=False) == "train", len(y) // len(part))
                w = np.where(train, np.where(y == 1, positive_weight, 1.0), padded == 0)
                with np.errstate(over="ignore"):
                    p = 1 / (1 + np.exp(-(x @ beta)))
                q = np.clip(p, EPS, 1 - EPS)
                loss, right = -np.log(np.where(y == 1, q, 1 - q)) * w, (p > 0.5) == (y == 1)
                for k, here in enumerate((train, ~train & (padded == 0))):
                    quality[k] += loss[here].sum(), w[here].sum(), right[here].sum(), here.sum()
                w = w * train
                hessian += (x * (w * p * (1 - p))[:, None]).T @ x
                gradient += x.T @ (w * (p - y))
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate([hessian.ravel(), gradient, quality.ravel()])])], ["sums"])

    parts = packed.select("split", "rows").mapInArrow(add_up, "sums array<double>").collect()  # one short row for each task
    total = np.sum([r.sums for r in parts], axis=0)
    return total[:size * size].reshape(size, size), total[size * size:-8], total[-8:].reshape(2, 4)


def fit_candidates(packed: DataFrame, iterations: list[int], positive_weight: float | None, reg: float = 1e-4,
                   tolerance: float = 1e-9) -> list[Candidate]:
    """One model for each training effort, all from a single fit: the model of ``k`` iterations is the fit as it
    stands after ``k``. Windows of the split 'train' are learned from, all others validate. Once the loss falls
    by no more than ``tolerance``, further iterations change nothing.

    The mean weighted log loss is penalised by ``reg / 2`` times the squared coefficients of standardised features."""
    size = len(MODEL_FEATURES) + 1
    beta = np.zeros(size)
    hessian, gradient, quality = _sums(packed, beta, positive_weight or 1.0)
    weight = quality[0, 1]
    if not weight:
        raise ValueError("there are no training windows")
    # Without coefficients every probability is a half, so the Hessian is a quarter of the features' moments.
    moments = 4 * hessian / weight
    variance = np.diag(moments) - moments[-1] ** 2
    varies = variance > 1e-12 * np.diag(moments)
    penalty = reg * np.where(varies, variance, 0.0)
    used = np.append(np.flatnonzero(varies), size - 1)  # a feature that never changes keeps no coefficient

    def objective(beta: np.ndarray, quality: np.ndarray) -> float:
        return quality[0, 0] / weight + (penalty * beta**2).sum() / 2

    def means(loss: float, weights: float, right: float, rows: float) -> tuple[float, float]:
        return (float(loss / weights), float(right / rows)) if rows else (math.nan, math.nan)

    path, now = [], objective(beta, quality)
    while len(path) < max(iterations):
        step = np.zeros(size)
        step[used] = np.linalg.lstsq((hessian / weight + np.diag(penalty))[np.ix_(used, used)], (gradient / weight + penalty * beta)[used], rcond=None)[0]
        for halvings in range(20):
            following = beta - step / 2**halvings
            hessian, gradient, quality = _sums(packed, following, positive_weight or 1.0)
            if objective(following, quality) <= now + tolerance:
                break
        beta, before, now = following, now, objective(following, quality)
        coef = Coefficients(float(beta[-1]), dict(zip(MODEL_FEATURES, beta.tolist())))
        path.append(Candidate(coef, means(*quality[0]), means(*quality[1])))
        if before - now <= tolerance:
            break
    return [path[min(k, len(path)) - 1] for k in iterations]


def sigmoid(x: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-x))


def score(rows: DataFrame, coef: Coefficients) -> DataFrame:
    """Add ``probability`` and ``predicted`` (1 only when strictly above
    0.5) to featured rows."""
    p = sigmoid(coef.logit())
    return rows.withColumn("probability", p).withColumn("predicted", (F.col("probability") > 0.5).cast("int"))


def calibrated(coef: Coefficients, positive_weight: float | None) -> Column:
    """Probability with the class weighting undone: weighting positives by
    ``w`` shifts a logistic model's log-odds by ``log w``, so subtracting it
    gives probabilities on the scale of observed giving rates (prior
    correction). Use these where a calibrated frequency is needed; plans
    and the 0.5 class threshold use the weighted probability."""
    shift = math.log(positive_weight) if positive_weight and positive_weight > 0 else 0.0
    return sigmoid(coef.logit() - F.lit(shift))


def score_with_model(rows: DataFrame, model: PipelineModel) -> DataFrame:
    """Score through MLlib's own transform; equals ``score`` up to rounding."""
    from pyspark.ml.functions import vector_to_array

    out = model.transform(rows)
    return (out.withColumn("probability", vector_to_array("probability")[1])
            .withColumn("predicted", (F.col("probability") > 0.5).cast("int"))
            .drop("features", "rawPrediction", "prediction"))


def log_loss(label: Column, p: Column) -> Column:
    q = F.least(F.greatest(p, F.lit(EPS)), F.lit(1 - EPS))
    return -(label * F.log(q) + (F.lit(1) - label) * F.log(F.lit(1) - q))


def loss_and_accuracy(scored: DataFrame, weighted: bool) -> DataFrame:
    """One row: mean log loss (weighted by ``weight`` when asked) and
    accuracy."""
    ll = log_loss(F.col("label").cast("double"), F.col("probability"))
    if weighted:
        loss = F.sum(ll * F.col("weight")) / F.sum("weight")
    else:
        loss = F.avg(ll)
    acc = F.avg((F.col("predicted") == F.col("label")).cast("double"))
    return scored.agg(loss.alias("loss"), acc.alias("accuracy"))


def confusion_matrix(scored: DataFrame, splits: tuple[str, ...] = ("train", "test")) -> DataFrame:
    """Label against predicted class per split over unpadded rows; all eight
    cells, empty ones 0."""
    counts = (scored.filter(F.col("is_padded") == 0)
              .groupBy("split", "label", "predicted").agg(F.count(F.lit(1)).alias("n")))
    cells = [F.struct(F.lit(s).alias("split"), F.lit(lab).alias("label"), F.lit(p).alias("predicted"))
             for s in splits for lab in (0, 1) for p in (0, 1)]
    grid = counts.sparkSession.range(1).select(F.inline(F.array(*cells)))
    return (grid.join(F.broadcast(counts), ["split", "label", "predicted"], "left")
            .select("split", F.col("label").cast("int"), F.col("predicted").cast("int"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def balanced_accuracy(scored: DataFrame) -> DataFrame:
    """Mean per-class recall over the classes present, per split and slice
    ('all', 'unpadded', 'padded'), with the slice's row count."""
    slices = F.array(F.lit("all"), F.when(F.col("is_padded") == 1, "padded").otherwise("unpadded"))
    per_class = (scored.select("split", "label", "predicted", F.explode(slices).alias("slice"))
                 .groupBy("split", "slice", "label")
                 .agg(F.avg((F.col("predicted") == F.col("label")).cast("double")).alias("recall"),
                      F.count(F.lit(1)).alias("n")))
    return per_class.groupBy("split", "slice").agg(F.avg("recall").alias("value"),
                                                   F.sum("n").cast("long").alias("rows"))


def confidence(acc: Column, n: int, window: int, power: float = 0.4) -> Column:
    """Confidence in a plan: (k + 1)/(n + 4) x (n/(W - 1))^power with
    k = acc x n rounded half to even; with no history or accuracy, k is 0
    and the second factor uses n = 1."""
    known = acc.isNotNull() & F.lit(n > 0)
    k = F.when(known, F.bround(acc * F.lit(float(n)), 0)).otherwise(F.lit(0.0))
    n_fac = F.when(known, F.lit(float(n))).otherwise(F.lit(1.0))
    return (k + 1) / F.lit(float(n + 4)) * F.pow(n_fac / F.lit(float(window - 1)), F.lit(power))


def trace_page_size(n_windows: int) -> int:
    return 1000 if n_windows >= 1000 else max(1, n_windows // 10)


def finite(x: float) -> bool:
    return x is not None and math.isfinite(x)
