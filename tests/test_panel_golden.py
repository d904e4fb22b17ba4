"""The donor panel on a small hand-made ledger whose values are worked out
by hand: the zero rule, exclusion, one-off status with a later gift,
recency in 30-day units, count-weighted monetary value and exposure."""

import datetime as dt

import pytest

from almoner.config import RunConfig
from almoner.operators import gifts as G
from almoner.operators import panel as P
from almoner.sources.tables import bind_appeal_columns, bind_gift_columns

# Made-up gifts: (constituent_id, date, amount, type).
GIFTS = [
    (1, "2023-01-01", "$100.00", "Donation"),
    (1, "2023-03-10", "$10.00", "Donation"),
    (1, "2023-03-20", "$30.00", "online donation"),
    (1, "2023-05-05", "$1,000.00", "Donation"),
    (2, "2023-01-31", "50", "Donation"),
    (2, "2023-04-02", "0", "Pledge"),
    (3, "2023-02-10", "20", "Donation"),
    (3, "2023-03-10", "20", "Recurring"),
    (4, "2023-02-11", "25", None),
    (5, "2023-02-15", "40", "Donation"),
    (5, "2023-04-15", None, "Donation"),
    (6, "2023-05-20", "60", "Donation"),
    (6, "2023-06-03", "70", "Donation"),
    (7, "2023-04-09", "-15", "Donation"),
]
APPEALS = [
    (1, "2023-01-15", "A"), (1, "2023-02-05", "A"), (1, "2023-02-05", "A"), (1, "2023-02-05", "B"),
    (1, "2023-04-01", "A"), (1, "2023-06-10", "A"), (2, "2023-03-01", "A"), (9, "2023-03-01", "A"),
]
PANEL = [
    (1, "2023-02", 1, 1, 100.0, 2, 2.0, 0),
    (1, "2023-03", 1, 1, 100.0, 0, 1.8, 1),
    (1, "2023-04", 0, 3, 60.0, 1, 2.62, 0),
    (1, "2023-05", 1, 3, 60.0, 0, 2.358, 1),
    (1, "2023-06", 0, 4, 295.0, 1, 3.1222, None),
    (2, "2023-02", 0, 1, 50.0, 0, 0.0, 0),
    (2, "2023-03", 0, 1, 50.0, 1, 1.0, 0),
    (2, "2023-04", 1, 1, 50.0, 0, 0.9, 0),
    (2, "2023-05", 2, 1, 50.0, 0, 0.81, 0),
    (2, "2023-06", 4, 1, 50.0, 0, 0.729, None),
    (5, "2023-03", 0, 1, 40.0, 0, 0.0, 0),
    (5, "2023-04", 1, 1, 40.0, 0, 0.0, 1),
    (5, "2023-05", 0, 1, 40.0, 0, 0.0, 0),
    (5, "2023-06", 1, 1, 40.0, 0, 0.0, None),
    (6, "2023-06", 0, 1, 60.0, 0, 0.0, None),
    (7, "2023-05", 0, 1, -15.0, 0, 0.0, 0),
    (7, "2023-06", 1, 1, -15.0, 0, 0.0, None),
]
CFG = RunConfig(cut_off_date=dt.date(2023, 5, 1), window_size=4, horizon=2, budget=1)


def _frames(spark):
    g = spark.createDataFrame(
        [(i, c, dt.datetime.fromisoformat(d), a, t, dt.datetime(2024, 1, 1)) for i, (c, d, a, t) in enumerate(GIFTS)],
        "gift_id long, constituent_id long, date timestamp_ntz, amount string, type string, "
        "recorded_at timestamp_ntz")
    a = spark.createDataFrame([(c, dt.datetime.fromisoformat(d), ap, "mail") for c, d, ap in APPEALS],
                              "constituent_id long, date timestamp_ntz, appeal string, channel string")
    return bind_gift_columns(g), bind_appeal_columns(a)


def test_golden_panel(spark):
    gifts, appeals = _frames(spark)
    panel = P.donor_panel(P.donor_periods(gifts, appeals, CFG))
    got = sorted((r.donor_id, r.period.strftime("%Y-%m"), r.recency, r.frequency, round(r.monetary, 6),
                  r.contacts, round(r.exposure, 6), r.label) for r in panel.collect())
    assert got == sorted(PANEL)


def test_copies_of_gifts_are_removed_where_they_are_counted(spark):
    raw = spark.createDataFrame([(i % 2, 1, dt.datetime(2023, 1, 5 + i % 2), "5", "Donation") for i in range(6)],
                                "gift_id long, constituent_id long, date timestamp_ntz, amount string, type string")
    stats = P.gift_period_stats(bind_gift_columns(raw, copies=True), CFG, dedupe=True)
    assert stats._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
    assert [(r.rows_all, r.n, r.total) for r in stats.collect()] == [(2, 2, 10)]


def test_golden_exclusion_and_one_offs(spark):
    gifts, _ = _frames(spark)
    excluded = {r.donor_id for r in G.excluded_donors(gifts, CFG).collect()}
    assert excluded == {3, 4}
    one_offs = {r.donor_id for r in G.one_off_donors(gifts, CFG).collect()}
    assert one_offs == {2, 7}


def test_future_gifts_never_change_past_rows(spark):
    """Point-in-time property: adding gifts at or after period t changes no
    feature of rows before t (labels of t itself may change)."""
    gifts, appeals = _frames(spark)
    base = {(r.donor_id, r.period): r for r in P.donor_panel(P.donor_periods(gifts, appeals, CFG)).collect()}
    extra = spark.createDataFrame([(100, 1, dt.datetime(2023, 5, 2), "5", "Donation", dt.datetime(2024, 1, 1))],
                                  "gift_id long, constituent_id long, date timestamp_ntz, amount string, "
                                  "type string, recorded_at timestamp_ntz")
    more = gifts.unionByName(bind_gift_columns(extra))
    after = {(r.donor_id, r.period): r for r in P.donor_panel(P.donor_periods(more, appeals, CFG)).collect()}
    for key, row in base.items():
        if key[1] <= dt.date(2023, 5, 1):
            other = after[key]
            assert (row.recency, row.frequency, row.monetary, row.exposure) == (
                other.recency, other.frequency, other.monetary, other.exposure)


QUARTERS = [
    (1, "2023-04", 0, 3, 140.0, 2, 2.0, 1), (1, "2023-07", 0, 4, 355.0, 0, 1.8, None),
    (2, "2023-04", 0, 1, 50.0, 0, 0.0, 0), (2, "2023-07", 1, 1, 50.0, 0, 0.0, None),
    (5, "2023-04", 0, 1, 40.0, 0, 0.0, 1), (5, "2023-07", 0, 1, 40.0, 0, 0.0, None),
    (6, "2023-07", 0, 1, 60.0, 0, 0.0, None),
    (7, "2023-07", 0, 1, -15.0, 0, 0.0, None),
]
YEARS = [
    (1, "2024-01", 0, 4, 1140.0, 0, 0.0, None), (2, "2024-01", 0, 1, 50.0, 0, 0.0, None),
    (5, "2024-01", 0, 1, 40.0, 0, 0.0, None), (6, "2024-01", 0, 1, 60.0, 0, 0.0, None),
    (7, "2024-01", 0, 1, -15.0, 0, 0.0, None),
]


@pytest.mark.parametrize("step,want", [("Q", QUARTERS), ("Y", YEARS)])
def test_golden_coarser_panels(spark, step, want):
    gifts, appeals = _frames(spark)
    rows = P.donor_panel(P.donor_periods(gifts, appeals, CFG.replace(time_step=step))).collect()
    assert sorted((r.donor_id, r.period.strftime("%Y-%m"), r.recency, r.frequency, round(r.monetary, 6),
                   r.contacts, round(r.exposure, 6), r.label) for r in rows) == want
