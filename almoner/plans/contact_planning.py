"""Planning jobs: candidate plans, what-if exposure and scores, the best
plan of every plannable donor and the ranked report.

Each function takes (spark, data_dir); run 1's settings unless named.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.config import RunConfig
from almoner.functions.lineage import pin
from almoner.functions.periods import period_label
from almoner.functions.ranking import sorted_rank
from almoner.operators import gifts as G
from almoner.operators import planning as PL
from almoner.operators import windows as WN
from almoner.operators.plan_search import best_wide_plans
from almoner.plans.common import run_config, stage
from almoner.plans.training import (PreparedRun, TrainedModel, confidence_of, prepare, scaled_deployment,
                                    train)
from almoner.sources import report as R
from almoner.sources import tables


@dataclass
class Planning:
    run: PreparedRun
    model: TrainedModel
    horizon: int
    deploy: DataFrame
    inputs: DataFrame

    @property
    def cfg(self) -> RunConfig:
        return self.run.cfg

    def all_plans(self) -> DataFrame:
        c = self.cfg
        return PL.score_all_plans(self.inputs, self.horizon, c.lower_bound, c.upper_bound, c.budget,
                                  c.decay_coefficient)

    def best(self) -> DataFrame:
        c = self.cfg
        return PL.best_plans(self.inputs, self.horizon, c.lower_bound, c.upper_bound, c.budget,
                             c.decay_coefficient, c.objective)

    def uplift(self) -> DataFrame:
        return PL.plan_uplift(self.best(), PL.default_plan(self.inputs, self.horizon, self.cfg.decay_coefficient))


def planning(spark: SparkSession, data_dir: str, run_id: int = 1, horizon: int | None = None,
             run: PreparedRun | None = None) -> Planning:
    """The inputs of the plan search for a run, at its own or another horizon."""
    run = run or prepare(spark, data_dir, run_id)
    tm = train(spark, run)
    h = int(horizon or run.cfg.horizon)
    if h > run.cfg.window_size or h < 1:
        raise ValueError("the horizon must lie between 1 and the window size")
    deploy = run.deploy if h == run.cfg.horizon else stage(
        WN.deployment_windows(run.panel, run.cfg.window_size, h, run.cfg.time_step, keep_q=True),
        run.folder, f"deployment_windows_h{h}")
    featured = scaled_deployment(run, deploy)
    inputs = PL.planning_inputs(featured, tm.coef, run.scalers["exposure"], run.cfg.window_size, h)
    inputs = stage(inputs, run.folder, f"planning_inputs_h{h}-{tm.tag}")
    c = run.cfg
    inputs = PL.spread_for_search(inputs, h, c.lower_bound, c.upper_bound)
    return Planning(run, tm, h, deploy, inputs)


def staged_uplift(pl: Planning) -> DataFrame:
    return stage(pl.uplift(), pl.run.folder, f"plan_uplift_h{pl.horizon}-{pl.model.tag}", by="donor_id", buckets=pl.run.buckets)


def plan_report(pl: Planning) -> DataFrame:
    """A row per plannable donor: latest recency, confidence, the six
    objective figures, the plan and both probability lists, ranked by the
    run's objective boost (descending), latest recency (ascending),
    confidence (descending) and donor id."""
    c = pl.cfg
    latest = WN.latest_recency(pl.deploy, c.window_size, pl.horizon)
    conf = confidence_of(pl.run, pl.model, pl.horizon, pl.deploy).select("donor_id", "confidence")
    uplift = staged_uplift(pl)
    rep = uplift.join(latest, "donor_id").join(conf, "donor_id")
    boost = "rms_boost" if c.objective == "rms" else "mean_boost"
    order = [F.col(boost).desc(), F.col("latest_recency").asc(), F.col("confidence").desc(), F.col("donor_id").asc()]

    def keep(df: DataFrame) -> DataFrame:
        return stage(df, pl.run.folder, f"report_rank_h{pl.horizon}-{pl.model.tag}")

    # Only what decides the order is sorted; the plans stay where their donor is.
    ranked = sorted_rank(rep.select("donor_id", boost, "latest_recency", "confidence"), order, "rank", keep=keep)
    return uplift.join(ranked.drop(boost), "donor_id").select(
        "donor_id", "rank", "latest_recency", "confidence", "default_mean", "optimized_mean", "mean_boost", "default_rms",
        "optimized_rms", "rms_boost", "contacts", "default_probs", "optimized_probs")


def segments(run: PreparedRun, donors: DataFrame) -> DataFrame:
    """(segment, donor_id): 'all' for every donor, plus 'one_off' or
    'repeat' by the run's one-off rule. The one-off donors are the run's
    staged table when the preparation run wrote it, so the gift ledger is
    not scanned again."""
    one_off_ids = stage(G.one_off_donors(run.gifts, run.cfg).select("donor_id"), run.folder, "one_off_donors")
    one_offs = one_off_ids.select("donor_id", F.lit(True).alias("_one"))
    d = donors.select("donor_id").distinct().join(one_offs, "donor_id", "left")
    seg = F.array(F.lit("all"), F.when(F.col("_one"), "one_off").otherwise("repeat"))
    return d.select(F.explode(seg).alias("segment"), "donor_id")


def planned_labels(pl: Planning) -> list[str]:
    """Labels of the planned periods: the last real panel period and the
    projected ones after it (the same for every donor)."""
    q0 = pl.deploy.filter(F.col("pos") == pl.cfg.window_size - pl.horizon).agg(F.max("q")).first()[0]
    if q0 is None:
        return [f"t+{k}" for k in range(pl.horizon)]
    spark = pl.deploy.sparkSession
    row = spark.range(1).select(*[period_label(F.lit(q0 + k), pl.cfg.time_step).alias(f"l{k}")
                                  for k in range(pl.horizon)]).first()
    return [row[f"l{k}"] for k in range(pl.horizon)]


def write_plan_report(pl: Planning, report: DataFrame) -> str:
    """Write the report's CSV files and return their folder."""
    segs = segments(pl.run, report)
    rows = report.join(segs, "donor_id").withColumn("horizon", F.lit(pl.horizon))
    path = f"{pl.run.folder}/results/{pl.cfg.objective}"
    R.write_report(rows, path, planned_labels(pl))
    return path


# Jobs -----------------------------------------------------------------------


def candidate_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    c = run_config(spark, data_dir)
    return PL.candidate_plans(spark, c.horizon, c.lower_bound, c.upper_bound, c.budget)


def forecast_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The planned months after each monthly run's cut-off month."""
    rc = tables.read_table(spark, data_dir, "run_config").filter(F.col("time_step") == "M")
    t = rc.select("run_id", F.to_date("cut_off_date").alias("_c"),
                  F.explode(F.sequence(F.lit(1), F.col("horizon").cast("int"))).alias("offset"))
    month = F.add_months(F.trunc("_c", "month"), F.col("offset"))
    return t.select(F.col("run_id").cast("long"), F.col("offset").cast("int"), month.alias("month"),
                    F.date_format(month, "yyyy-MM").alias("label"))


def apply_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning(spark, data_dir).all_plans().select("donor_id", "contacts", "exposure")


def score_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning(spark, data_dir).all_plans().select("donor_id", "contacts", "probs")


def horizon_objective(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning(spark, data_dir).all_plans().select("donor_id", "contacts", "mean", "rms")


def best_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning(spark, data_dir).best().select("donor_id", "contacts", "value")


def plan_uplift(spark: SparkSession, data_dir: str) -> DataFrame:
    return planning(spark, data_dir).uplift()


def plan_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 1's ranked contact plans; also written as CSV per segment."""
    pl = planning(spark, data_dir, 1)
    rep = plan_report(pl)
    write_plan_report(pl, rep)
    return rep


def plan_report_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """The lines of run 1's written report, as its readers find them."""
    pl = planning(spark, data_dir, 1)
    return R.read_report(spark, write_plan_report(pl, plan_report(pl)), planned_labels(pl))


def plan_contacts_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 2: repeat donors only, plans chosen and ranked by mean probability."""
    pl = planning(spark, data_dir, 2)
    rep = plan_report(pl)
    write_plan_report(pl, rep)
    return rep.drop("default_probs", "optimized_probs")


def plan_contacts_wide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5: up to two contacts a month over a sampled tenth of donors. The
    search is exhaustive, so the plans are exact, not sampled."""
    pl = planning(spark, data_dir, 5)
    rep = plan_report(pl)
    return rep.withColumn("plans_searched", F.lit(PL.plan_count(
        pl.horizon, pl.cfg.lower_bound, pl.cfg.upper_bound, pl.cfg.budget)).cast("long"))


def plan_multiple_contacts(spark: SparkSession, data_dir: str, most: int = 5) -> DataFrame:
    """Run 1's donors with up to ``most`` contacts in a month: the exact best plan, and its
    objective beside those of no contacts and of the best plan with one contact a month."""
    pl = planning(spark, data_dir, 1)
    c = pl.cfg
    single = staged_uplift(pl)
    chosen = stage(best_wide_plans(pl.inputs, pl.horizon, c.lower_bound, most, c.budget, c.decay_coefficient, c.objective),
                   pl.run.folder, f"wide_plans_{most}-{pl.model.tag}")
    wide = PL.evaluate_contacts(pl.inputs, chosen, pl.horizon, c.decay_coefficient)
    found = (wide.select("donor_id", "contacts", F.col("rms").alias("optimized_rms"))
             .join(single.select("donor_id", "default_rms", F.col("optimized_rms").alias("single_rms")), "donor_id")
             .withColumn("rms_boost", F.col("optimized_rms") - F.col("default_rms"))
             .join(WN.latest_recency(pl.deploy, c.window_size, pl.horizon), "donor_id")
             .join(confidence_of(pl.run, pl.model).select("donor_id", "confidence"), "donor_id"))
    order = [F.desc("rms_boost"), F.asc("latest_recency"), F.desc("confidence"), F.asc("donor_id")]
    return sorted_rank(found, order, "rank", keep=pin).select(
        "donor_id", "rank", "contacts", "default_rms", "single_rms", "optimized_rms", "rms_boost")


def budget_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each further contact per donor buys: the best plans of run 1's donors for every
    budget from 0 to one contact in each planned month."""
    pl = planning(spark, data_dir, 1)
    best = PL.best_by_budget(pl.inputs, pl.horizon, pl.cfg.decay_coefficient, pl.cfg.objective, pl.horizon)
    curve = best.groupBy("budget").agg(F.count("*").alias("donors"), F.sum("contacts").cast("long").alias("contacts"), F.avg("value").alias("mean_rms"))
    lower = F.lag("mean_rms").over(Window.orderBy("budget"))  # one row for each budget
    return curve.select(F.col("budget").cast("int"), "donors", "contacts", "mean_rms", (F.col("mean_rms") - lower).alias("gain"))


def plans_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best plans of run 1's donors for horizons 3, 6 and 12, ranked within
    each horizon."""
    out = None
    for h in (3, 6, 12):
        rep = plan_report(planning(spark, data_dir, 1, h)).select(
            F.lit(h).alias("horizon"), "donor_id", "rank", "contacts", "default_rms", "optimized_rms", "rms_boost")
        out = rep if out is None else out.unionByName(rep)
    return out


def segment_report(spark: SparkSession, data_dir: str) -> DataFrame:
    run = prepare(spark, data_dir, 1)
    return segments(run, run.deploy)
