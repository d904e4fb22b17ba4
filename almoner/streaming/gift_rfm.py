"""Monthly RFM snapshots kept current while gift rows arrive.

Late rows (a gift dated months before it was recorded) and rows that change a
donor's eligibility (a recurring gift that excludes the whole history) are
handled exactly, because the stream keeps, not snapshots, but their sufficient
statistics: per (donor, period) the counts, exact decimal sums and latest times
of gifts (``operators.panel.gift_period_stats``). These merge by addition and
maximum, so a late gift only adds a row for its own period.

Snapshots are derived from the statistics by the same code as the batch job,
so after the whole ledger has arrived they equal the batch snapshots row for
row. ``streaming.statistics`` says how progress survives a stop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from almoner.config import RunConfig
from almoner.operators import panel as P
from almoner.sources.tables import bind_gift_columns
from almoner.streaming import statistics

LEDGER_SCHEMA = T.StructType([
    T.StructField("gift_id", T.LongType()),
    T.StructField("constituent_id", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("amount", T.StringType()),
    T.StructField("type", T.StringType()),
    T.StructField("recorded_at", T.TimestampNTZType()),
])


def start_gift_rfm(spark: SparkSession, source: str, folder: str, cfg: RunConfig,
                   files_per_batch: int | None = None, available_now: bool = True,
                   schema: T.StructType = LEDGER_SCHEMA) -> StreamingQuery:
    """Start (or resume) the stream from ledger files under ``source``; copies of a
    gift id count once. The other arguments are those of ``statistics.start``."""
    return statistics.start(spark, source, schema, ["gift_id"],
                            lambda rows: P.gift_period_stats(bind_gift_columns(rows, key_col=None), cfg),
                            folder, files_per_batch, available_now)


def current_snapshots(spark: SparkSession, folder: str, cfg: RunConfig) -> DataFrame:
    """RFM snapshots of every donor and period from the gifts so far:
    (donor_id, period, recency, frequency, monetary)."""
    return P.rfm_snapshots(P.donor_periods(None, None, cfg, stats=statistics.read(spark, folder)))
