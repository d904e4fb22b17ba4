"""The streaming RFM snapshots equal the batch snapshots once every row has
arrived, across a stop and restart, with late rows, re-exported copies and a
late gift that excludes a donor."""

import datetime as dt
import os

from almoner.config import RunConfig
from almoner.operators import panel as P
from almoner.sources.tables import bind_gift_columns
from almoner.streaming.gift_rfm import LEDGER_SCHEMA, current_snapshots, start_gift_rfm

CFG = RunConfig(cut_off_date=dt.date(2023, 5, 1))


def _row(gid, donor, date, amount, gtype, recorded):
    return (gid, donor, None if date is None else dt.datetime.fromisoformat(date), amount, gtype,
            dt.datetime.fromisoformat(recorded))


# Made-up ledger rows, grouped by the delivery they arrive in.
DELIVERIES = [
    [_row(1, 1, "2023-01-01", "$100.00", "Donation", "2023-01-02"),
     _row(2, 2, "2023-01-31", "50", "Donation", "2023-02-01")],
    [_row(3, 1, "2023-03-10", "10", "Donation", "2023-03-11"),
     _row(4, 3, "2023-02-10", "20", "Donation", "2023-03-12"),
     _row(5, 5, "2023-02-15", "40", "Donation", "2023-03-15")],
    [_row(6, 1, "2023-03-20", "$1,030.00", "online donation", "2023-04-01"),
     _row(7, 5, "2023-04-15", None, "Donation", "2023-04-16"),
     _row(8, 2, "2023-04-02", "0", "Pledge", "2023-04-03")],
    # A late row dated two months back, a copy of gift 3, and a recurring
    # gift that removes donor 3's whole history.
    [_row(9, 2, "2023-02-20", "25", "Donation", "2023-04-30"),
     _row(3, 1, "2023-03-10", "10", "Donation", "2023-03-11"),
     _row(10, 3, "2023-04-20", "20", "Recurring", "2023-05-01")],
    [_row(11, 6, "2023-05-20", "60", "Donation", "2023-05-21"),
     _row(12, 6, "2023-06-03", "70", "Donation", "2023-06-04"),
     _row(13, None, "2023-05-02", "5", "Donation", "2023-05-03"),
     _row(14, 7, None, "15", "Donation", "2023-05-04")],
]


def _deliver(spark, landing, i):
    spark.createDataFrame(DELIVERIES[i], LEDGER_SCHEMA).coalesce(1).write.parquet(f"{landing}/delivery-{i:03d}")


def _snap_rows(df):
    return sorted((r.donor_id, r.period, r.recency, r.frequency, round(r.monetary, 9)) for r in df.collect())


def test_stream_equals_batch_across_restart(spark, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    state = os.path.join(scratch_dir, "state")
    for i in range(3):
        _deliver(spark, landing, i)
    q = start_gift_rfm(spark, f"{landing}/*", state, CFG, files_per_batch=1)
    q.awaitTermination(300)
    assert q.exception() is None
    middle = _snap_rows(current_snapshots(spark, state, CFG))
    assert any(r[0] == 3 for r in middle)  # donor 3 is not yet excluded

    for i in range(3, len(DELIVERIES)):
        _deliver(spark, landing, i)
    q = start_gift_rfm(spark, f"{landing}/*", state, CFG, files_per_batch=1)
    q.awaitTermination(300)
    assert q.exception() is None
    got = _snap_rows(current_snapshots(spark, state, CFG))

    every = spark.createDataFrame([r for d in DELIVERIES for r in d], LEDGER_SCHEMA)
    want = _snap_rows(P.rfm_snapshots(P.donor_periods(bind_gift_columns(every), None, CFG)))
    assert got == want
    assert not any(r[0] == 3 for r in got)

    # A third start with nothing new changes nothing.
    q = start_gift_rfm(spark, f"{landing}/*", state, CFG, files_per_batch=1)
    q.awaitTermination(300)
    assert _snap_rows(current_snapshots(spark, state, CFG)) == want
