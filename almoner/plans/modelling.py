"""Jobs that turn the donor panel into model inputs: the donor split, scaling
statistics, training, deployment and suffix windows, and packed sequences.

Each function takes (spark, data_dir) and works under run 1's settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.config import RunConfig
from almoner.functions.lineage import pin
from almoner.functions.ranking import hash_rank
from almoner.operators import panel as P
from almoner.operators import scaling as S
from almoner.operators import windows as WN
from almoner.plans.common import run_config, staged_panel


def panel_with_ordinal(spark: SparkSession, data_dir: str, run_id: int = 1,
                       cfg: RunConfig | None = None) -> tuple[DataFrame, RunConfig]:
    """Run ``run_id``'s donor panel with the period ordinal ``q``."""
    cfg = cfg or run_config(spark, data_dir, run_id)
    return staged_panel(spark, data_dir, cfg), cfg


def assign_split(donors: DataFrame, test_size: float, seed: int) -> DataFrame:
    """(donor_id, split): exactly ceil(test_size x n) of the n donors are
    'test', drawn by a seeded hash; every row of a donor shares its split."""
    ranked = hash_rank(donors.select("donor_id").distinct(), ["donor_id"], seed + 1_000_003,
                       rank_col="_draw", total_col="_n")
    test = F.col("_draw") <= F.ceil(F.col("_n") * F.lit(float(test_size)))
    return ranked.select("donor_id", F.when(test, "test").otherwise("train").alias("split"))


def split_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each panel donor's split."""
    panel, cfg = panel_with_ordinal(spark, data_dir)
    return assign_split(panel, cfg.test_size, cfg.seed)


def training_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, RunConfig]:
    panel, cfg = panel_with_ordinal(spark, data_dir)
    return P.training_panel(panel), cfg


def fit_scalers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaling statistics over every labelled panel row."""
    train, _ = training_rows(spark, data_dir)
    return S.fit_scalers(train)


def fit_robust_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of monetary value over labelled panel rows."""
    train, _ = training_rows(spark, data_dir)
    return S.robust_quartiles(train)


def _scalers(spark: SparkSession, data_dir: str) -> dict[str, S.FeatureScale]:
    return S.load_scalers(fit_scalers(spark, data_dir))


def scale_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every panel row with its features scaled by the fitted statistics."""
    scalers = _scalers(spark, data_dir)
    panel, _ = panel_with_ordinal(spark, data_dir)
    scaled = S.scale_columns(panel.select(*P.PANEL_COLUMNS), scalers)
    return scaled.select("donor_id", "period", "contacts", "label", "season_1", "season_2", "recency",
                         "frequency", "monetary", "exposure")


def training_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scaled, padded 24-period training windows of every donor."""
    scalers = _scalers(spark, data_dir)
    train, cfg = training_rows(spark, data_dir)
    return WN.training_windows(train, scalers, cfg.window_size, cfg.time_step)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.class_weights(training_windows(spark, data_dir))


def deployment_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Planning windows: last W - H + 1 real rows and H - 1 projected rows."""
    panel, cfg = panel_with_ordinal(spark, data_dir)
    return WN.deployment_windows(panel, cfg.window_size, cfg.horizon, cfg.time_step)


def donor_window_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every plannable donor's window as the model sees it without further contacts, packed by blocks of donors."""
    panel, cfg = panel_with_ordinal(spark, data_dir)
    windows = WN.deployment_windows(panel, cfg.window_size, cfg.horizon, cfg.time_step)
    last = cfg.window_size - cfg.horizon
    known = F.max(F.when(F.col("pos") == last, F.col("exposure"))).over(Window.partitionBy("donor_id"))
    fading = F.when(F.col("pos") > last, known * F.pow(F.lit(cfg.decay_coefficient), F.col("pos") - last)).otherwise(F.col("exposure"))
    windows = windows.withColumn("exposure", fading).withColumn("is_padded", F.lit(0)).drop("contacts", "label")
    return WN.window_matrices(S.scale_columns(windows, _scalers(spark, data_dir)))


def window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.window_stats(training_windows(spark, data_dir), deployment_windows(spark, data_dir))


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.pack_sequences(training_windows(spark, data_dir))


def shuffle_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Packed windows in a seeded pseudo-random order. Only their keys are ranked; the
    matrices then join them by donor."""
    cfg = run_config(spark, data_dir)
    windows = training_windows(spark, data_dir)
    keys = windows.filter(F.col("pos") == 0).select("donor_id", "window_id")
    ranked = pin(hash_rank(keys, ["donor_id", "window_id"], cfg.seed, rank_col="shuffle_rank"))
    return WN.pack_sequences(windows).join(ranked, ["donor_id", "window_id"]).select("shuffle_rank", "donor_id", "window_id", "x", "y")


def suffix_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    panel, cfg = panel_with_ordinal(spark, data_dir)
    return WN.suffix_windows(panel, cfg.window_size, cfg.time_step)


def latest_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    cfg = run_config(spark, data_dir)
    return WN.latest_recency(deployment_windows(spark, data_dir), cfg.window_size, cfg.horizon)
