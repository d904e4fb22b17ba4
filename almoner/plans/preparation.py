"""Preparation jobs: clean gifts, appeal contacts and the donor panel.

Each function takes (spark, data_dir) and returns the job's DataFrame under
run 1's settings unless it names another run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.config import all_run_configs
from almoner.functions.periods import period_end, period_label, period_start
from almoner.operators import appeals as A
from almoner.operators import gifts as G
from almoner.operators import panel as P
from almoner.plans.common import periods_for_run, run_config, staged_gifts, staged_panel
from almoner.sources import tables

CLEAN_COLUMNS = ["gift_id", "donor_id", "gift_ts", "period", "amount", "gift_type"]


def parse_gift_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every ledger gift's amount as an exact decimal."""
    return tables.gifts(spark, data_dir).select("gift_id", "amount")


def flag_excluded_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every run's type rule, whether each nonzero gift flags its donor."""
    runs = all_run_configs(tables.read_table(spark, data_dir, "run_config"))
    return G.flag_gifts_for_runs(tables.gifts(spark, data_dir), runs)


def preview_type_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """What the type pattern of every run would remove under each setting of the rule's switches."""
    runs = all_run_configs(tables.read_table(spark, data_dir, "run_config"))
    return G.preview_type_rules(tables.gifts(spark, data_dir), sorted({c.type_pattern for c in runs}))


def excluded_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Donors removed by the type rule, with their flagged and total gifts."""
    return G.excluded_donors(tables.gifts(spark, data_dir), run_config(spark, data_dir))


def clean_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis gift set of run 1."""
    return G.clean_gifts(staged_gifts(spark, data_dir), run_config(spark, data_dir))


def one_off_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eligible donors with a single nonzero gift, later gifts included."""
    return G.one_off_donors(tables.gifts(spark, data_dir), run_config(spark, data_dir))


def drop_one_off_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gifts of donors who gave more than once."""
    cfg = run_config(spark, data_dir)
    g = staged_gifts(spark, data_dir)
    return G.drop_one_off_donors(G.clean_gifts(g, cfg), G.one_off_donors(g, cfg))


def sample_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run 5's draw of a seeded share of donors from gifts cut at its cut-off."""
    cfg = run_config(spark, data_dir, 5)
    unsampled = cfg.replace(sample_fraction=1.0)
    clean = G.clean_gifts(staged_gifts(spark, data_dir), unsampled)
    return G.sample_gifts(clean, cfg.sample_fraction, cfg.seed)


def donor_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct donors at each cleaning stage of run 1."""
    return G.donor_funnel(tables.gifts(spark, data_dir), run_config(spark, data_dir))


def dedupe_appeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appeal log without exact repeats."""
    a = A.dedupe_appeals(tables.read_table(spark, data_dir, "appeal_log"))
    return a.select("constituent_id", F.col("date").cast("timestamp_ntz").alias("date"), "appeal", "channel")


def appeal_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contacts per constituent and calendar month, with no cut-off."""
    c = A.appeal_counts(tables.appeals(spark, data_dir), "M")
    return c.select(F.col("donor_id").alias("constituent_id"),
                    period_start(F.col("p"), "M").alias("period"), "contacts")


def appeal_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decayed exposure of every constituent from its first appeal month."""
    cfg = run_config(spark, data_dir)
    c = A.appeal_counts(tables.appeals(spark, data_dir), "M")
    e = A.appeal_exposure(c, cfg.decay_coefficient, "M")
    return e.select(F.col("donor_id").alias("constituent_id"), period_start(F.col("p"), "M").alias("period"),
                    "contacts", "exposure")


def appeal_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the recipients of every appeal gave in its month, beside donors who got none."""
    panel = P.training_panel(staged_panel(spark, data_dir, run_config(spark, data_dir)))
    return A.appeal_response(tables.appeals(spark, data_dir), panel, period_totals(spark, data_dir))


def period_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean gifts per donor and month: count of amounts, sum, latest time."""
    dp = periods_for_run(spark, data_dir, with_appeals=False)
    t = P.period_totals(dp)
    return t.select("donor_id", period_start(F.col("p"), "M").alias("period"), "gifts", "total", "last_ts")


def active_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Who gave in each month; the membership behind the panel's label."""
    return P.active_donors(periods_for_run(spark, data_dir, with_appeals=False))


def rfm_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary value of every donor at every month end."""
    return P.rfm_snapshots(periods_for_run(spark, data_dir, with_appeals=False))


def donor_period_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dense donor-by-month grid of the panel."""
    return P.donor_period_grid(periods_for_run(spark, data_dir, with_appeals=False))


def label_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether each donor gave in each grid month; null in the forecast month."""
    return P.label_response(periods_for_run(spark, data_dir, with_appeals=False))


def donor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly donor panel of run 1."""
    return P.donor_panel(periods_for_run(spark, data_dir))


def donor_panel_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor panel by quarter under run 3's settings."""
    return P.donor_panel(periods_for_run(spark, data_dir, run_id=3))


def donor_panel_yearly(spark: SparkSession, data_dir: str) -> DataFrame:
    """The donor panel by year for run 4's seeded half of donors."""
    return P.donor_panel(periods_for_run(spark, data_dir, run_id=4))


def training_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled panel rows, the ones a model may learn from."""
    return P.training_panel(donor_panel(spark, data_dir))


def new_donors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each donor's entry month."""
    return P.new_donors(periods_for_run(spark, data_dir, with_appeals=False))


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """New donors per month with the running total."""
    return P.cohort_sizes(periods_for_run(spark, data_dir, with_appeals=False))


def period_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bounds of the clean gift timeline and its observed months."""
    return P.period_calendar(periods_for_run(spark, data_dir, with_appeals=False))


def period_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Start, end and label of every month of the monthly panel and every
    quarter of the quarterly one."""
    out = None
    for run_id in (1, 3):
        cfg = run_config(spark, data_dir, run_id)
        dp = periods_for_run(spark, data_dir, run_id=run_id, with_appeals=False, cfg=cfg)
        p = F.col("p")
        step = cfg.time_step
        part = P.panel_periods(dp).select(F.lit(step).alias("step"), period_start(p, step).alias("start"),
                                          period_end(p, step).alias("end"), period_label(p, step).alias("label"))
        out = part if out is None else out.unionByName(part)
    return out
