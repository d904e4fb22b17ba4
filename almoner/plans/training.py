"""Preparation and training runs: the staged panel, split, scalers and
windows of a run, the propensity model fitted on them, and its quality
reports.

A run's tables are staged once under the session's shared checkpoint folder
(``spark.checkpoint.dir``) in a folder named by the run's inputs and
settings, so later jobs of the same run and a restarted run read them
instead of recomputing the panel.
"""

from __future__ import annotations

import functools
import hashlib
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.config import RunConfig, all_run_configs
from almoner.functions.ranking import hash_rank
from almoner.operators import gifts as G
from almoner.operators import model as M
from almoner.operators import panel as P
from almoner.operators import scaling as S
from almoner.operators import windows as WN
from almoner.operators.appeals import series_partitions
from almoner.plans.common import run_config, run_folder, stage, staged_gifts, staged_panel
from almoner.plans.modelling import assign_split
from almoner.sources import tables

# Training effort of the candidate models, in optimiser iterations.
CANDIDATE_ITERATIONS = (1, 2, 5, 10, 25, 50)


@dataclass
class PreparedRun:
    cfg: RunConfig
    folder: str
    panel: DataFrame          # panel rows with the period ordinal q
    split: DataFrame          # (donor_id, split)
    scalers: dict[str, S.FeatureScale]
    packed: DataFrame         # scaled training windows with split, one row each
    deploy: DataFrame         # unscaled deployment windows with q
    gifts: DataFrame          # the gifts it was built from, bound to roles
    buckets: int              # of its tables kept by donor

    @property
    def windows(self) -> DataFrame:
        """The rows of the training windows."""
        return M.window_rows(self.packed)


_PREPARED: dict[tuple, PreparedRun] = {}
_TRAINED: dict[tuple, "TrainedModel"] = {}


def prepare(spark: SparkSession, data_dir: str, run_id: int = 1, cfg: RunConfig | None = None,
            gifts: DataFrame | None = None, source: str = "ledger") -> PreparedRun:
    """Build, or find staged, the panel, split, scalers and windows of a run.

    Scalers are fitted on labelled rows of training donors only; both window
    kinds use them. ``gifts`` and ``source`` are as in ``staged_panel``.
    """
    cfg = cfg or run_config(spark, data_dir, run_id)
    folder = run_folder(spark, data_dir, cfg, source)
    key = (spark.sparkContext.applicationId, folder)
    if key in _PREPARED:
        return _PREPARED[key]
    panel = staged_panel(spark, data_dir, cfg, gifts, source)
    buckets = series_partitions(spark, panel.count())  # those of the panel
    split = stage(assign_split(panel, cfg.test_size, cfg.seed), folder, "split", by="donor_id", buckets=buckets)
    train_rows = P.training_panel(panel).join(split.filter(F.col("split") == "train"), "donor_id", "left_semi")
    stats = stage(S.fit_scalers(train_rows), folder, "scalers")
    scalers = S.load_scalers(stats)
    windows = WN.training_windows(P.training_panel(panel), scalers, cfg.window_size, cfg.time_step)
    packed = stage(M.packed_windows(windows.join(split, "donor_id")), folder, "training_windows", by="donor_id", buckets=buckets)
    deploy = stage(WN.deployment_windows(panel, cfg.window_size, cfg.horizon, cfg.time_step, keep_q=True),
                   folder, "deployment_windows", by="donor_id", buckets=buckets)
    run = PreparedRun(cfg, folder, panel, split, scalers, packed, deploy,
                      tables.gifts(spark, data_dir) if gifts is None else gifts, buckets)
    _PREPARED[key] = run
    return run


def scaled_deployment(run: PreparedRun, deploy: DataFrame | None = None) -> DataFrame:
    """Deployment windows as the model sees them: scaled once, contacts
    dropped, padding flag cleared, causal features added. The unscaled
    exposure stays as ``raw_exposure``."""
    d = (run.deploy if deploy is None else deploy).drop("contacts")
    d = S.scale_columns(d, run.scalers, keep_raw=("exposure",)).withColumn("is_padded", F.lit(0))
    return M.window_features(d, keys=("donor_id",))


@dataclass
class TrainedModel:
    coef: M.Coefficients
    candidates: DataFrame
    curve: DataFrame
    positive_weight: float | None
    path: str

    @property
    def tag(self) -> str:
        """Names the tables that follow from this very fit."""
        return hashlib.sha1(repr(self.coef).encode()).hexdigest()[:8]


def positive_weight(windows: DataFrame) -> float | None:
    row = WN.class_weights(windows).first()
    return row["positive_weight"]


def train(spark: SparkSession, run: PreparedRun, validation: DataFrame | None = None) -> TrainedModel:
    """Fit candidate models of increasing effort on training donors, keep the
    one with the least unweighted validation log loss (fewest iterations on
    ties), save it and reload it.

    ``validation`` is a donor table (donor_id); by default the test donors.
    Its donors are kept out of training, and the model is saved beside the
    run's own.
    """
    key = (spark.sparkContext.applicationId, run.folder)
    if validation is None and key in _TRAINED:
        return _TRAINED[key]
    pw = positive_weight(run.windows.filter(F.col("split") == "train"))
    packed = run.packed
    if validation is not None:
        held = validation.select("donor_id", F.lit(True).alias("_held")).distinct()
        packed = (packed.join(held, "donor_id", "left").filter((F.col("split") == "train") | F.col("_held"))
                  .withColumn("split", F.when(F.col("_held"), "validation").otherwise("train")))
    fits = M.fit_candidates(packed, list(CANDIDATE_ITERATIONS), pw)
    best = min(range(len(fits)), key=lambda i: (fits[i].validation[0], CANDIDATE_ITERATIONS[i]))
    cand = spark.createDataFrame(
        [(i, k, fit.validation[0], i == best) for i, (k, fit) in enumerate(zip(CANDIDATE_ITERATIONS, fits))],
        "candidate_id int, iterations int, validation_loss double, chosen boolean")
    curve = spark.createDataFrame(
        [(k, s, *m) for k, fit in zip(CANDIDATE_ITERATIONS, fits) for s, m in (("train", fit.train), ("validation", fit.validation))],
        "iteration int, split string, loss double, accuracy double")
    path = f"{run.folder}/model" if validation is None else f"{run.folder}/model-{uuid.uuid4().hex}"
    fits[best].coef.save(spark, path)
    out = TrainedModel(M.Coefficients.read(spark, path), cand, curve, pw, path)
    if validation is None:
        _TRAINED[key] = out
    return out


def prepared_and_trained(spark: SparkSession, data_dir: str, run_id: int = 1) -> tuple[PreparedRun, TrainedModel]:
    run = prepare(spark, data_dir, run_id)
    return run, train(spark, run)


def scored_windows(run: PreparedRun, tm: TrainedModel) -> DataFrame:
    featured = M.window_features(run.windows)
    return M.score(featured, tm.coef)


# Jobs -----------------------------------------------------------------------


def prepare_donor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1's preparation: the staged panel with each donor's split. Also
    stages the settings, one-off donor ids, scalers and both window kinds."""
    run = prepare(spark, data_dir, 1, gifts=staged_gifts(spark, data_dir))  # they are read three times
    stage(spark.createDataFrame([(run.cfg.to_json(),)], "settings string"), run.folder, "settings")
    stage(G.one_off_donors(run.gifts, run.cfg).select("donor_id"), run.folder,
          "one_off_donors")
    stage(G.donor_funnel(run.gifts, run.cfg), run.folder, "donor_funnel")
    return run.panel.join(run.split, "donor_id").select(*P.PANEL_COLUMNS, "split")


def fit_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probabilities of the chosen model for every window row of test donors:
    as trained with class weights, and with their effect undone."""
    run, tm = prepared_and_trained(spark, data_dir)
    s = scored_windows(run, tm).filter(F.col("split") == "test")
    return s.select("donor_id", "window_id", "pos", "probability",
                    M.calibrated(tm.coef, tm.positive_weight).alias("calibrated"))


def select_best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tm = prepared_and_trained(spark, data_dir)
    return tm.candidates


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    _, tm = prepared_and_trained(spark, data_dir)
    return tm.curve


def score_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    run, tm = prepared_and_trained(spark, data_dir)
    return scored_windows(run, tm).select("donor_id", "window_id", "pos", "split", "label", "is_padded",
                                          "probability", "predicted")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.confusion_matrix(score_windows(spark, data_dir))


def balanced_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.balanced_accuracy(score_windows(spark, data_dir)).select("split", "slice", "value")


def train_propensity_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1's training: hold-out quality of the chosen model per split and
    slice. The model, learning curve and confusion matrices are written
    beside the run's staged tables."""
    run, tm = prepared_and_trained(spark, data_dir)
    scored = score_windows(spark, data_dir)
    stage(tm.curve, run.folder, "learning_curve")
    stage(M.confusion_matrix(scored), run.folder, "confusion_matrix")
    return M.balanced_accuracy(scored).select("split", "slice", "rows",
                                              F.col("value").alias("balanced_accuracy"))


def compare_run_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every saved run prepared and trained on all of its donors: the size of its labelled panel
    and how well its model tells who gives, on real months of held-out donors."""
    def measure(cfg: RunConfig) -> DataFrame:
        run = prepare(spark, data_dir, cfg=cfg.replace(sample_fraction=1.0))
        size = P.training_panel(run.panel).agg(
            F.count_distinct("donor_id").alias("donors"), F.count(F.lit(1)).alias("rows"), F.count_if(F.col("label") == 1).alias("positives"))
        quality = M.balanced_accuracy(scored_windows(run, train(spark, run))).filter("split = 'test' and slice = 'unpadded'")
        return size.join(quality.select(F.col("value").alias("balanced_accuracy")), how="left").select(F.lit(cfg.run_id).cast("long").alias("run_id"), "*")

    runs = all_run_configs(tables.read_table(spark, data_dir, "run_config"))
    return functools.reduce(DataFrame.unionByName, map(measure, runs))


def history_scores(run: PreparedRun, tm: TrainedModel, deploy: DataFrame | None = None) -> DataFrame:
    """Deployment window rows scored with the padding flag cleared."""
    return M.score(scaled_deployment(run, deploy), tm.coef)


def history_accuracy_of(run: PreparedRun, tm: TrainedModel, horizon: int | None = None,
                        deploy: DataFrame | None = None) -> DataFrame:
    """Accuracy of the model on the labelled rows of each deployment window
    (the W - H rows before the planned periods)."""
    n = run.cfg.window_size - (horizon or run.cfg.horizon)
    s = history_scores(run, tm, deploy).filter(F.col("pos") < n)
    return s.groupBy("donor_id").agg(
        F.avg(F.when(F.col("label").isNotNull(), (F.col("predicted") == F.col("label")).cast("double")))
        .alias("acc")).select("donor_id", "acc", F.lit(n).cast("int").alias("n"))


def history_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    run, tm = prepared_and_trained(spark, data_dir)
    return history_accuracy_of(run, tm)


def confidence_of(run: PreparedRun, tm: TrainedModel, horizon: int | None = None,
                  deploy: DataFrame | None = None) -> DataFrame:
    n = run.cfg.window_size - (horizon or run.cfg.horizon)
    h = history_accuracy_of(run, tm, horizon, deploy)
    return h.select("donor_id", "acc", M.confidence(F.col("acc"), n, run.cfg.window_size).alias("confidence"))


def confidence_score(spark: SparkSession, data_dir: str) -> DataFrame:
    run, tm = prepared_and_trained(spark, data_dir)
    return confidence_of(run, tm)


def prediction_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test window rows in the seeded shuffle order, numbered from 0 and cut
    into pages; as many rows as there are test windows. Only the windows that
    fill those rows are scored."""
    run, tm = prepared_and_trained(spark, data_dir)
    w = run.cfg.window_size
    windows = run.windows.filter(F.col("split") == "test")
    keys = windows.select("donor_id", "window_id").distinct()
    ranked = hash_rank(keys, ["donor_id", "window_id"], run.cfg.seed, rank_col="_r", total_col="_n")
    n_windows = ranked.select("_n").limit(1).collect()
    n = int(n_windows[0]["_n"]) if n_windows else 0
    page = M.trace_page_size(n)
    shown = ranked.filter((F.col("_r") - 1) * w < n)
    kept = windows.join(shown, ["donor_id", "window_id"], "left_semi")
    rows = M.score(M.window_features(kept), tm.coef).join(shown, ["donor_id", "window_id"])
    idx = (F.col("_r") - 1) * w + F.col("pos")
    return rows.select(idx.cast("long").alias("idx"), (idx / page).cast("long").alias("page"), "donor_id",
                       "window_id", "pos", "label", "is_padded", "probability").filter(F.col("idx") < n)


def padded_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return WN.padded_runs(prediction_trace(spark, data_dir))

