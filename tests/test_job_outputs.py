"""Results of the training and planning jobs, worked out a second way from the tables they rest on."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.operators import windows as WN
from almoner.plans import contact_planning, modelling, preparation, training
from almoner.plans.common import run_config


@pytest.fixture(scope="module")
def data(data_root):
    return f"{data_root}/sf0.001"


@pytest.fixture(scope="module")
def scored(spark, data):
    return training.score_windows(spark, data).toPandas()


def _log_loss(rows):
    p = np.clip(rows.probability, 1e-15, 1 - 1e-15)
    return float(-np.where(rows.label == 1, np.log(p), np.log(1 - p)).mean())


def test_best_model_has_the_lowest_validation_loss(spark, data, scored):
    found = training.select_best_model(spark, data).toPandas()
    chosen = found[found.chosen]
    assert len(found) == 6 and len(chosen) == 1 and chosen.validation_loss.iloc[0] == found.validation_loss.min()
    held_out = scored[(scored.split == "test") & (scored.is_padded == 0)]
    assert chosen.validation_loss.iloc[0] == pytest.approx(_log_loss(held_out))
    curve = training.learning_curve(spark, data).toPandas()
    row = curve[(curve.split == "validation") & (curve.iteration == chosen.iterations.iloc[0])].iloc[0]
    assert row.loss == pytest.approx(_log_loss(held_out)) and row.accuracy == pytest.approx((held_out.predicted == held_out.label).mean())
    assert sorted(curve.groupby("split").size()) == [6, 6]


def test_training_report_counts_its_rows(spark, data, scored):
    for r in training.train_propensity_model(spark, data).collect():
        own = scored[scored.split == r.split]
        own = own if r.slice == "all" else own[own.is_padded == (r.slice == "padded")]
        recalls = [(part.predicted == label).mean() for label, part in own.groupby("label")]
        assert r.rows == len(own) and r.balanced_accuracy == pytest.approx(np.mean(recalls))


def test_confidence_follows_from_the_last_labelled_months(spark, data):
    run, model = training.prepared_and_trained(spark, data)
    rows = training.history_scores(run, model).filter("pos < 12").select("donor_id", "label", "predicted").toPandas()
    accuracy = (rows.label == rows.predicted).groupby(rows.donor_id).mean().to_dict()
    found = {r.donor_id: r for r in training.history_accuracy(spark, data).collect()}
    assert {k: r.acc for k, r in found.items()} == pytest.approx(accuracy) and all(r.n == 12 for r in found.values())
    for r in training.confidence_score(spark, data).collect():
        assert r.confidence == pytest.approx((round(accuracy[r.donor_id] * 12) + 1) / 16 * (12 / 23) ** 0.4)


def test_trace_shows_whole_windows_in_a_seeded_order(spark, data, scored):
    trace = training.prediction_trace(spark, data).toPandas().sort_values("idx")
    windows = scored[scored.split == "test"].groupby(["donor_id", "window_id"]).ngroups
    assert trace.idx.tolist() == list(range(windows))
    assert (trace.pos == trace.idx % 24).all() and trace.groupby(trace.idx // 24)[["donor_id", "window_id"]].nunique().max().max() == 1
    both = trace.merge(scored, on=["donor_id", "window_id", "pos"])
    assert len(both) == len(trace) and np.allclose(both.probability_x, both.probability_y) and (both.label_x == both.label_y).all()


def test_plans_score_as_the_model_scores_their_exposure(spark, data):
    """Write a plan's exposure into the windows themselves and let the model score them."""
    pl = contact_planning.planning(spark, data)
    donors = [r.donor_id for r in pl.inputs.select("donor_id").orderBy("donor_id").limit(5).collect()]
    plan = [1, 0, 1, 1, 0, 0, 0, 1, 0, 0, 0, 1]
    wanted = F.col("donor_id").isin(donors) & (F.col("contacts") == F.array(*map(F.lit, plan)))
    exposure = {r.donor_id: r.exposure for r in contact_planning.apply_plan(spark, data).filter(wanted).collect()}
    probs = {r.donor_id: r.probs for r in contact_planning.score_plans(spark, data).filter(wanted).collect()}
    goals = {r.donor_id: r for r in contact_planning.horizon_objective(spark, data).filter(wanted).collect()}
    written = []
    for r in pl.deploy.filter(F.col("donor_id").isin(donors) & (F.col("pos") == 12)).collect():
        e = [float(r.exposure)]
        for contacts in plan[1:]:
            e.append(0.9 * e[-1] + contacts)
        assert exposure[r.donor_id] == pytest.approx(e)
        written += [(r.donor_id, 12 + k, x) for k, x in enumerate(e)]
    changed = (pl.deploy.filter(F.col("donor_id").isin(donors))
               .join(spark.createDataFrame(written, "donor_id long, pos int, planned double"), ["donor_id", "pos"], "left")
               .withColumn("exposure", F.coalesce("planned", "exposure")).drop("planned"))
    for donor, own in training.history_scores(pl.run, pl.model, changed).filter("pos >= 12").toPandas().groupby("donor_id"):
        p = own.sort_values("pos").probability.to_numpy()
        assert probs[donor] == pytest.approx(p.tolist())
        assert (goals[donor].mean, goals[donor].rms) == pytest.approx((p.mean(), math.sqrt((p * p).mean())))


def test_segments_and_horizons(spark, data):
    single = {r.donor_id for r in preparation.one_off_donors(spark, data).collect()}
    planned = {r.donor_id for r in modelling.latest_recency(spark, data).collect()}
    found = {(r.segment, r.donor_id) for r in contact_planning.segment_report(spark, data).collect()}
    assert found == {("all", d) for d in planned} | {("one_off" if d in single else "repeat", d) for d in planned}
    whole = {r.donor_id: r for r in contact_planning.plan_contacts(spark, data).collect()}
    rows = contact_planning.plans_by_horizon(spark, data).collect()
    assert {r.horizon for r in rows} == {3, 6, 12} and all(len(r.contacts) == r.horizon for r in rows)
    assert {r.donor_id: (r.rank, r.contacts, r.optimized_rms) for r in rows if r.horizon == 12} == {
        d: (r.rank, r.contacts, r.optimized_rms) for d, r in whole.items()}


def test_shuffled_windows_are_the_same_windows(spark, data):
    plain = {(r.donor_id, r.window_id): (r.x, r.y) for r in modelling.pack_sequences(spark, data).collect()}
    rows = modelling.shuffle_windows(spark, data).orderBy("shuffle_rank").collect()
    assert [r.shuffle_rank for r in rows] == list(range(1, len(plain) + 1))
    assert {(r.donor_id, r.window_id): (r.x, r.y) for r in rows} == plain
    donors = [r.donor_id for r in rows]
    assert donors != sorted(donors) and [r.donor_id for r in modelling.shuffle_windows(spark, data).orderBy("shuffle_rank").collect()] == donors


def test_sampled_donors_keep_all_their_gifts(spark, data):
    cfg = run_config(spark, data, 5)
    clean = preparation.clean_gifts(spark, data).filter("gift_ts < '2025-01-01'").toPandas()  # run 5 differs from run 1 in its cut-off
    drawn = preparation.sample_donors(spark, data).toPandas()
    assert drawn.donor_id.nunique() == round(clean.donor_id.nunique() * cfg.sample_fraction)
    assert sorted(drawn.gift_id) == sorted(clean[clean.donor_id.isin(drawn.donor_id)].gift_id)


def test_approximate_quartiles_are_close(spark, data):
    values = preparation.training_panel(spark, data).toPandas().monetary
    r = modelling.fit_robust_approx(spark, data).first()
    ranks = [(values < q).mean() for q in (r.q1, r.median, r.q3)]
    upper = [(values <= q).mean() for q in (r.q1, r.median, r.q3)]
    assert all(a - 1e-3 <= share <= b + 1e-3 for a, share, b in zip(ranks, (0.25, 0.5, 0.75), upper)) and r.iqr == r.q3 - r.q1


def test_window_matrices_hold_every_donor_once(spark):
    rows = [(d, pos, *(float(d * 100 + pos + k / 8) for k in range(8))) for d in range(100, 123) for pos in range(3)]
    table = spark.createDataFrame(rows, "donor_id long, pos int, " + ", ".join(f"{n} double" for n in WN.FEATURES))
    blocks = WN.window_matrices(table.repartition(5), least=2).collect()
    assert len(blocks) == 2 and sorted(d for b in blocks for d in b.donor_ids) == list(range(100, 123))
    for b in blocks:
        matrix = np.frombuffer(b.matrix, "<f4").reshape(len(b.donor_ids), 3, 8)
        assert b.donor_ids == sorted(b.donor_ids) and 2 <= len(b.donor_ids) <= 20
        assert (matrix == [[[d * 100 + pos + k / 8 for k in range(8)] for pos in range(3)] for d in b.donor_ids]).all()
    assert WN.window_matrices(table.limit(0)).count() == 0
