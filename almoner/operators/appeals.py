"""Appeal log: exact-repeat removal, contacts per period and decayed exposure.

Repeats are removed over every column before anything is projected away,
since only the extra columns tell two appeals on one day apart. Contacts are
counted where repeats are removed: rows are shuffled once, by recipient and
period, which also spreads a recipient holding a tenth of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.decay import decayed_at, with_decayed_parts
from almoner.functions.lineage import pin
from almoner.functions.periods import period_of, period_start


def dedupe_appeals(appeals: DataFrame) -> DataFrame:
    """One row per distinct combination of all columns; null equals null and
    text compares exactly."""
    return appeals.dropDuplicates()


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Rows placed by ``keys`` in as many partitions as the session has for shuffles. Without a given
    number, adaptive execution joins partitions by their compressed size, and rows like these take up
    to fifty times that in a task's memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def appeal_counts(appeals: DataFrame, step: str, dedupe: bool = True) -> DataFrame:
    """Contacts per recipient and period: (donor_id, p, contacts).

    ``appeals`` is bound by ``bind_appeal_columns``. No cut-off applies, and
    recipients who never gave are kept.
    """
    a = appeals.withColumn("p", period_of(F.col("appeal_ts"), step))
    if dedupe:  # repeats share recipient and period, so one shuffle serves both steps
        a = dedupe_appeals(spread(a, "donor_id", "p"))
    return a.groupBy("donor_id", "p").agg(F.count(F.lit(1)).alias("contacts"))


# Rows of gap-free series that one task holds.
SERIES_ROWS = 1_000_000


def series_partitions(spark: SparkSession, rows: int | None) -> int:
    """How many partitions keep gap-free series of so many rows in all within ``SERIES_ROWS`` each."""
    return max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-(rows or 0) // SERIES_ROWS))


def fill_periods(df: DataFrame, last_p: Column, carried: list[str]) -> DataFrame:
    """Make each donor's series gap-free from its first row to ``last_p``.

    ``df`` has one row per (donor_id, p). Each row is expanded to cover the
    periods up to the next row; ``carried`` columns keep their value on the
    row's own period and are null on the filled ones. The new period is
    column ``q``.
    """
    w = Window.partitionBy("donor_id").orderBy("p")
    upto = F.coalesce(F.lead("p").over(w) - 1, last_p)
    out = (df.withColumn("_upto", upto)
           .withColumn("q", F.explode(F.sequence(F.col("p"), F.col("_upto")))).drop("_upto"))
    own = F.col("q") == F.col("p")
    for c in carried:
        out = out.withColumn(c, F.when(own, F.col(c)))
    return out


def appeal_exposure(counts: DataFrame, decay: float, step: str, last_p: Column | None = None) -> DataFrame:
    """Decayed exposure of every recipient, period by period from its first
    appeal to the latest appealed period: (donor_id, p, contacts, exposure)."""
    counts = pin(counts)
    if last_p is None:
        last_p = counts.agg(F.max("p")).scalar()
    # A few rows become long series, so partitions are sized by these.
    firsts = counts.groupBy("donor_id").agg(F.min("p").alias("p"))
    parts = series_partitions(counts.sparkSession, firsts.agg(F.sum(last_p + 1 - F.col("p"))).first()[0])
    first = F.min("p").over(Window.partitionBy("donor_id"))
    known = counts.repartition(parts, "donor_id").withColumn("_first", first)
    # Between appeals exposure only fades, so its sums are taken before the series is filled.
    known = with_decayed_parts(known, F.col("contacts"), F.col("p") - F.col("_first"), decay, "donor_id", "p", "_sums")
    return fill_periods(known, last_p, ["contacts"]).select(
        "donor_id", F.col("q").alias("p"), F.coalesce(F.col("contacts"), F.lit(0)).cast("long").alias("contacts"),
        decayed_at("_sums", F.col("q") - F.col("_first"), decay).alias("exposure"))


def with_period_date(df: DataFrame, step: str, p: str = "p", name: str = "period") -> DataFrame:
    return df.withColumn(name, period_start(F.col(p), step))


def appeal_response(appeals: DataFrame, panel: DataFrame, totals: DataFrame) -> DataFrame:
    """For every appeal code, how often its recipients gave in the month it was sent, beside
    donors without an appeal in that month.

    ``appeals`` is bound by ``bind_appeal_columns`` and names its code ``appeal``; ``panel`` has
    the labelled months (donor_id, period, contacts, label), ``totals`` the money given (donor_id,
    period, total). A donor counts once for a code and month, however often it was sent.
    ``expected_rate`` is the mean, over these donor-months, of the share that gave among donors
    without contacts in the same month; months without such donors are left out."""
    month = period_start(period_of(F.col("appeal_ts"), "M"), "M")
    sent = pin(appeals.select("appeal", "donor_id", month.alias("period")).distinct())
    recipients = sent.select("appeal", "donor_id").distinct().groupBy("appeal").agg(F.count("donor_id").alias("recipients"))
    quiet = panel.filter("contacts = 0").groupBy("period").agg(F.avg("label").alias("quiet_rate"))  # one row for each month
    months = (sent.join(panel.select("donor_id", "period", "label"), ["donor_id", "period"])
              .join(totals.select("donor_id", "period", "total"), ["donor_id", "period"], "left").join(F.broadcast(quiet), "period", "left"))
    measured = months.groupBy("appeal").agg(
        F.count(F.lit(1)).alias("donor_months"), F.sum("label").cast("long").alias("gave"), F.sum("total").alias("amount"),
        F.avg("label").alias("response_rate"), F.avg("quiet_rate").alias("expected_rate"))
    zero = F.lit(0).cast("long")
    return recipients.join(measured, "appeal", "left").select(
        "appeal", "recipients", F.coalesce("donor_months", zero).alias("donor_months"), F.coalesce("gave", zero).alias("gave"),
        F.coalesce("amount", zero).cast("decimal(28,2)").alias("amount"), "response_rate", "expected_rate",
        (F.col("response_rate") - F.col("expected_rate")).alias("lift"))
