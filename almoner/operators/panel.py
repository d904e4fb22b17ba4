"""The donor-by-period panel: RFM snapshots, contacts, decayed exposure and
the response label.

Plan. Gifts reduce to one row per (donor, period) with map-side partial
aggregation; appeals do the same after exact-repeat removal. The two are
unioned and shuffled once by donor. Everything else is per donor in that one
stage, with no join back to gift rows: the exclusion and one-off rules are
window aggregates over the donor's rows, the series is filled to a gap-free
calendar, and recency, frequency, monetary value, the one-period lag,
exposure and the label are window functions over (donor, period). A donor
holds at most one row per period, so even a donor with a large share of
all gifts is a short series here.

Definitions (``L`` is the latest period with a clean gift):

* snapshot of period t, for t from the donor's first gift period to L:
  recency is whole days from the latest gift on or before t's last day to
  that day, divided by 30, 90 or 365 and rounded down; frequency counts gifts
  with an amount in the lookback periods ending at t; monetary is
  ``sum(period total x period count) / frequency`` over the same periods,
  0 when frequency is 0. Missing amounts count for recency only.
* panel row of period t, for t from the period after the first gift to L+1:
  the snapshot of t-1, season codes of t, contacts in t, exposure
  ``decay x previous + contacts`` starting from 0, and label 1 when the
  donor gave in t, 0 when not, null at L+1.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.config import RunConfig
from almoner.functions.decay import decayed_at, with_decayed_parts
from almoner.functions.lineage import pin
from almoner.functions.periods import period_end, period_of, period_start, season_codes
from almoner.operators.appeals import appeal_counts, fill_periods, series_partitions, spread
from almoner.operators.gifts import considered_gifts, config_flag, sample_donor_ids

PANEL_COLUMNS = ["donor_id", "period", "season_1", "season_2", "recency", "frequency",
                 "monetary", "contacts", "exposure", "label"]
RFM_COLUMNS = ["donor_id", "period", "recency", "frequency", "monetary"]

_GIFT_MEASURES = ["rows_all", "flagged", "rows", "n", "total", "last_ts", "rows_after"]


def gift_period_stats(gifts: DataFrame, cfg: RunConfig, dedupe: bool = False) -> DataFrame:
    """Per (donor_id, p) over nonzero gifts of identified donors, any date:
    all rows and flagged rows (for the donor rules), and the measures of gifts
    before the cut-off (rows, n amounts, total, last_ts), plus rows after it.
    Undated gifts form the period null. With ``dedupe``, equal rows count once."""
    end = F.lit(cfg.history_end).cast("timestamp_ntz")
    before = F.col("gift_ts") < end
    rows = considered_gifts(gifts).withColumn("p", period_of(F.col("gift_ts"), cfg.time_step))
    if dedupe:  # copies share donor and period, so one shuffle serves both steps
        rows = spread(rows, "donor_id", "p").distinct()
    return rows.groupBy("donor_id", "p").agg(
        F.count(F.lit(1)).alias("rows_all"),
        F.count_if(config_flag(cfg)).alias("flagged"),
        F.count_if(before).alias("rows"),
        F.count(F.when(before, F.col("amount"))).alias("n"),
        F.sum(F.when(before, F.col("amount"))).alias("total"),
        F.max(F.when(before, F.col("gift_ts"))).alias("last_ts"),
        F.count_if(F.col("gift_ts") >= end).alias("rows_after"),
    )


def _drawn_donors(stats: DataFrame, cfg: RunConfig) -> DataFrame:
    per_donor = stats.groupBy("donor_id").agg(F.sum("flagged").alias("f"), F.sum("rows_all").alias("g"))
    rule = F.col("f") == 0
    if cfg.exclude_one_time_donors:
        rule = rule & (F.col("g") > 1)
    return sample_donor_ids(per_donor.filter(rule), cfg.sample_fraction, cfg.seed)


@dataclass
class DonorPeriods:
    """Per-(donor, p) rows of analysis donors, from their first clean gift
    period on, partitioned by donor, with the bound L of the clean timeline."""

    rows: DataFrame
    last_p: Column
    cfg: RunConfig


def donor_periods(gifts: DataFrame | None, appeals: DataFrame | None, cfg: RunConfig,
                  counts: DataFrame | None = None, stats: DataFrame | None = None, dedupe: bool = False) -> DonorPeriods:
    """Merge gift and appeal statistics per (donor, period) and apply the
    donor rules. ``appeals`` may be None for gift-only outputs. ``stats``,
    if given, are gift statistics already reduced by ``gift_period_stats``
    (for instance kept up to date by a stream) and replace ``gifts``. With
    ``dedupe``, gifts may come with copies, which count once."""
    if stats is None:
        stats = gift_period_stats(gifts, cfg, dedupe)
    parts = stats.withColumn("contacts", F.lit(None).cast("long"))
    if counts is None and appeals is not None:
        counts = appeal_counts(appeals, cfg.time_step)
    if counts is not None:
        parts = parts.unionByName(counts.select("donor_id", "p", "contacts"), allowMissingColumns=True)
    merged = spread(parts, "donor_id").groupBy("donor_id", "p").agg(
        *[F.sum(c).alias(c) for c in ["rows_all", "flagged", "rows", "n", "total", "rows_after", "contacts"]],
        F.max("last_ts").alias("last_ts"))
    if cfg.sample_fraction < 1.0:
        merged = merged.join(_drawn_donors(stats, cfg), "donor_id", "left_semi")
    whole = Window.partitionBy("donor_id")
    eligible = F.coalesce(F.sum("flagged").over(whole), F.lit(0)) == 0
    if cfg.exclude_one_time_donors:
        eligible = eligible & (F.coalesce(F.sum("rows_all").over(whole), F.lit(0)) > 1)
    first = F.min(F.when(F.col("rows") > 0, F.col("p"))).over(whole)
    rows = (merged.withColumn("_eligible", eligible).withColumn("first_p", first)
            .filter(F.col("_eligible") & F.col("first_p").isNotNull() & F.col("p").isNotNull()
                    & (F.col("p") >= F.col("first_p")))
            .drop("_eligible"))
    rows = pin(rows)
    last_p = rows.filter(F.col("rows") > 0).agg(F.max("p")).scalar()
    return DonorPeriods(rows, last_p, cfg)


def period_totals(dp: DonorPeriods) -> DataFrame:
    """Clean gifts per donor and period: (donor_id, p, gifts, total, last_ts)."""
    return dp.rows.filter(F.col("rows") > 0).select(
        "donor_id", "p", F.col("n").alias("gifts"),
        F.coalesce(F.col("total"), F.lit(0)).cast("decimal(28,2)").alias("total"), "last_ts")


def panel_partitions(dp: DonorPeriods) -> int:
    """How many partitions suit the panel: a few rows of a donor become a long series, so the
    size of the rows that it is made from says little."""
    firsts = dp.rows.filter(F.col("p") == F.col("first_p"))
    return series_partitions(dp.rows.sparkSession, firsts.agg(F.sum(dp.last_p + 1 - F.col("p"))).first()[0])


def dense_rows(dp: DonorPeriods) -> DataFrame:
    """Every donor and period from the first clean gift period to L+1, with
    the snapshot of that period and the panel values of that period.

    Columns: donor_id, q, first_p, snapshot (s_recency, s_frequency,
    s_monetary), panel (recency, frequency, monetary, contacts, exposure,
    label), rows (clean gifts in q), active (any qualifying gift in q).
    """
    cfg = dp.cfg
    L = dp.last_p
    carried = _GIFT_MEASURES + ["contacts"]
    known = dp.rows.filter(F.col("p") <= L + 1).repartition(panel_partitions(dp), "donor_id")
    # Between rows exposure only fades, so its sums are taken before the series is filled.
    known = with_decayed_parts(known, F.when(F.col("p") > F.col("first_p"), F.col("contacts")), F.col("p") - F.col("first_p") - 1,
                               cfg.decay_coefficient, "donor_id", "p", "_sums")
    d = fill_periods(known, L + 1, carried)
    d = d.withColumn("exposure", decayed_at("_sums", F.col("q") - F.col("first_p") - 1, cfg.decay_coefficient)).drop("_sums")
    w = Window.partitionBy("donor_id").orderBy("q")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    # Money in exact whole cents; amounts carry two decimal places.
    cents = (F.coalesce(F.col("total"), F.lit(0)) * F.lit(100)).cast("long")
    seen = F.max("last_ts").over(upto)
    days = F.datediff(period_end(F.col("q"), cfg.time_step), F.to_date(seen))
    d = d.select(
        "donor_id", "q", "first_p",
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        (F.coalesce(F.col("rows"), F.lit(0)) + F.coalesce(F.col("rows_after"), F.lit(0)) > 0).alias("active"),
        F.coalesce(F.col("contacts"), F.lit(0)).cast("long").alias("contacts"),
        "exposure",
        F.floor(days / F.lit(cfg.recency_days)).cast("long").alias("s_recency"),
        F.sum(n).over(upto).alias("_cum_n"),
        F.sum(cents * n).over(upto).alias("_cum_money"),
    )
    # The series is gap-free, so the lookback sum is the running sum minus the
    # running sum ``lookback`` rows earlier: linear in the series length,
    # where a sliding frame would re-add the whole frame for every row.
    k = int(cfg.lookback)
    d = d.select("*", (F.col("_cum_n") - F.coalesce(F.lag("_cum_n", k).over(w), F.lit(0))).alias("s_frequency"),
                 (F.col("_cum_money") - F.coalesce(F.lag("_cum_money", k).over(w), F.lit(0))).alias("_money"))
    d = d.withColumn("s_monetary", F.when(F.col("s_frequency") > 0,
                                          (F.col("_money").cast("double") / F.lit(100.0)) / F.col("s_frequency"))
                     .otherwise(F.lit(0.0))).drop("_money", "_cum_n", "_cum_money")
    in_panel = F.col("q") > F.col("first_p")
    contacts = F.when(in_panel, F.col("contacts")).otherwise(F.lit(0)).cast("long")
    s1, s2 = season_codes(F.col("q"), cfg.time_step)
    d = d.select(
        "*",
        F.lag("s_recency").over(w).alias("recency"),
        F.lag("s_frequency").over(w).alias("frequency"),
        F.lag("s_monetary").over(w).alias("monetary"),
        F.when(F.col("q") == L + 1, F.lit(None).cast("int"))
         .otherwise((F.col("rows") > 0).cast("int")).alias("label"),
        s1.alias("season_1"), s2.alias("season_2"),
    ).withColumn("contacts", contacts)
    return d.withColumn("period", period_start(F.col("q"), cfg.time_step))


def rfm_snapshots(dp: DonorPeriods) -> DataFrame:
    """(donor_id, period, recency, frequency, monetary) from the first gift
    period to L."""
    d = dense_rows(dp)
    return d.filter(F.col("q") <= dp.last_p).select(
        "donor_id", "period", F.col("s_recency").alias("recency"),
        F.col("s_frequency").alias("frequency"), F.col("s_monetary").alias("monetary"))


def panel_rows(dp: DonorPeriods) -> DataFrame:
    """Panel rows with the ordinal ``q`` kept for later window work."""
    d = dense_rows(dp)
    return d.filter(F.col("q") > F.col("first_p")).select("q", *PANEL_COLUMNS)


def donor_panel(dp: DonorPeriods) -> DataFrame:
    return panel_rows(dp).select(*PANEL_COLUMNS)


def donor_period_grid(dp: DonorPeriods) -> DataFrame:
    """(donor_id, period) from the period after the first gift to L+1."""
    rows = dp.rows.filter(F.col("p") <= dp.last_p + 1).select("donor_id", "p", "first_p")
    d = fill_periods(rows.repartition(panel_partitions(dp), "donor_id"), dp.last_p + 1, [])
    return (d.filter(F.col("q") > F.col("first_p"))
            .select("donor_id", period_start(F.col("q"), dp.cfg.time_step).alias("period")))


def label_response(dp: DonorPeriods) -> DataFrame:
    return panel_rows(dp).select("donor_id", "period", "label")


def active_donors(dp: DonorPeriods) -> DataFrame:
    """Who gave in each period: a clean gift, or a dated nonzero gift of an
    eligible type after the cut-off, for donors of the clean gift set."""
    r = dp.rows.filter((F.coalesce(F.col("rows"), F.lit(0)) + F.coalesce(F.col("rows_after"), F.lit(0))) > 0)
    return r.select(period_start(F.col("p"), dp.cfg.time_step).alias("period"), "donor_id")


def training_panel(panel: DataFrame) -> DataFrame:
    """Panel rows usable for training: the labelled ones. This drops every
    donor's last row and donors whose first gift is in the latest period."""
    return panel.filter(F.col("label").isNotNull())


def new_donors(dp: DonorPeriods) -> DataFrame:
    """Entry cohort: the period of each donor's first clean gift."""
    return (dp.rows.filter(F.col("p") == F.col("first_p"))
            .select("donor_id", period_start(F.col("p"), dp.cfg.time_step).alias("period")))


def _timeline(dp: DonorPeriods) -> DataFrame:
    """One row: first and last clean period and the number of observed ones."""
    clean = dp.rows.filter(F.col("rows") > 0)
    return clean.agg(F.min("p").alias("first"), F.max("p").alias("last"),
                     F.count_distinct("p").alias("observed"))


def period_calendar(dp: DonorPeriods) -> DataFrame:
    t = _timeline(dp)
    step = dp.cfg.time_step
    return t.select(period_start(F.col("first"), step).alias("first_period"),
                    period_start(F.col("last"), step).alias("last_period"),
                    (F.col("last") - F.col("first") + 1).cast("long").alias("months"),
                    F.col("observed").cast("long"))


def cohort_sizes(dp: DonorPeriods) -> DataFrame:
    """New donors per period over the clean timeline, zeros included, with
    the running total. The calendar has one row per period, so its running
    sum is a small single-partition window."""
    step = dp.cfg.time_step
    cal = _timeline(dp).select(F.explode(F.sequence("first", "last")).alias("p"))
    firsts = (dp.rows.filter(F.col("p") == F.col("first_p")).groupBy("p")
              .agg(F.count(F.lit(1)).alias("new_donors")))
    out = cal.join(firsts, "p", "left").withColumn("new_donors", F.coalesce("new_donors", F.lit(0)).cast("long"))
    run = Window.orderBy("p").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return out.select(period_start(F.col("p"), step).alias("period"), "new_donors",
                      F.sum("new_donors").over(run).cast("long").alias("cumulative"))


def panel_periods(dp: DonorPeriods) -> DataFrame:
    """The distinct periods of the panel: from the period after the earliest
    first gift to L+1 (every donor's series is gap-free and ends at L+1)."""
    lo = dp.rows.agg(F.min("first_p")).scalar()
    return dp.rows.sparkSession.range(1).select(F.explode(F.sequence(lo + 1, dp.last_p + 1)).alias("p"))
