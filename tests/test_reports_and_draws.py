"""Quality reports, seeded draws and calendars against values worked out by hand."""

import pytest
from almoner.operators import gifts as G
from almoner.operators import model as M
from almoner.operators import windows as WN
from almoner.plans.contact_planning import forecast_calendar
from almoner.plans.modelling import assign_split


def _scored(spark):
    rows = [("test", y, p, 0) for y, p in zip((1, 1, 0, 0, 0, 0), (1, 0, 0, 0, 0, 1))]
    return spark.createDataFrame(rows + [("test", 0, 0, 1), ("train", 1, 1, 0)], "split string, label int, predicted int, is_padded int")


def test_confusion_matrix_counts_unpadded_rows_and_keeps_empty_cells(spark):
    got = {(r.split, r.label, r.predicted): r.n for r in M.confusion_matrix(_scored(spark)).collect()}
    assert got == {("test", 0, 0): 3, ("test", 0, 1): 1, ("test", 1, 0): 1, ("test", 1, 1): 1,
                   ("train", 0, 0): 0, ("train", 0, 1): 0, ("train", 1, 0): 0, ("train", 1, 1): 1}


def test_balanced_accuracy_is_the_mean_recall(spark):
    got = {(r.split, r.slice): r.value for r in M.balanced_accuracy(_scored(spark)).collect()}
    assert got == pytest.approx({("test", "unpadded"): 0.625, ("test", "padded"): 1.0, ("test", "all"): 0.65,
                                 ("train", "unpadded"): 1.0, ("train", "all"): 1.0})


def test_padded_runs_stop_at_page_ends(spark):
    padded = [0, 1, 1, 0, 1, 1, 1, 0, 0, 1]
    trace = spark.createDataFrame([(i, i // 5, p) for i, p in enumerate(padded)], "idx long, page long, is_padded int")
    got = sorted(tuple(r) for r in WN.padded_runs(trace).select("page", "start", "end", "rows").collect())
    assert got == [(0, 1, 2, 2), (0, 4, 4, 1), (1, 5, 6, 2), (1, 9, 9, 1)]


@pytest.mark.parametrize("donors,sampled,held_out", [(25, 2, 5), (35, 4, 7), (11, 1, 3)])
def test_draws_take_exact_shares_and_repeat(spark, donors, sampled, held_out):
    ids = spark.range(donors).withColumnRenamed("id", "donor_id")
    rows = ids.union(ids)  # a donor's rows are never split
    drawn = {r.donor_id for r in G.sample_donor_ids(rows, 0.1, seed=5).collect()}
    assert len(drawn) == sampled
    assert drawn == {r.donor_id for r in G.sample_donor_ids(rows.repartition(7), 0.1, seed=5).collect()}
    split = assign_split(rows, 0.2, seed=42).collect()
    assert len(split) == len({r.donor_id for r in split}) == donors
    assert sum(r.split == "test" for r in split) == held_out


def test_forecast_calendar_starts_after_the_cut_off_month(spark, data_root):
    rows = forecast_calendar(spark, f"{data_root}/sf0.001").filter("run_id = 1").orderBy("offset").collect()
    assert [r.label for r in rows] == [f"2025-{m:02d}" for m in range(7, 13)] + [f"2026-{m:02d}" for m in range(1, 7)]
