"""The exact plan search against brute force over every contact vector."""

import itertools
import math
import random

import pytest
from pyspark.sql import functions as F

from almoner.operators import model as M
from almoner.operators import planning as PL


def _inputs(spark, horizon, donors=25, seed=11):
    rnd = random.Random(seed)
    rows = []
    for d in range(donors):
        a = [rnd.uniform(-3, 1) for _ in range(horizon)]
        # Some donors respond to contacts, some are put off by them, one is flat.
        b = [0.0] * horizon if d == 0 else [rnd.uniform(-0.6, 0.8) for _ in range(horizon)]
        rows.append((d, a, b, rnd.uniform(0, 3)))
    return spark.createDataFrame(rows, "donor_id long, a array<double>, b array<double>, e0 double"), rows


def _brute(row, horizon, lower, upper, budget, decay, objective):
    _, a, b, e0 = row
    best = None
    for plan in itertools.product(range(lower, upper + 1), repeat=horizon):
        if sum(plan) > budget:
            continue
        x, probs = e0, []
        for k in range(horizon):
            if k > 0:
                x = decay * x + plan[k]
            probs.append(1 / (1 + math.exp(-(a[k] + b[k] * x))))
        v = sum(probs) / horizon if objective == "mean" else math.sqrt(sum(p * p for p in probs) / horizon)
        key = (round(v, 12), -sum(plan), tuple(-c for c in plan))
        if best is None or key > best[0]:
            best = (key, list(plan), v)
    return best


@pytest.mark.parametrize("horizon,lower,upper,budget,objective", [
    (4, 0, 1, 2, "rms"), (5, 0, 2, 4, "mean"), (3, 1, 2, 5, "rms"), (6, 0, 1, 6, "mean")])
def test_best_plan_equals_brute_force(spark, horizon, lower, upper, budget, objective):
    decay = 0.8
    inputs, rows = _inputs(spark, horizon)
    inputs = PL.spread_for_search(inputs, horizon, lower, upper)
    got = {r.donor_id: r for r in PL.best_plans(inputs, horizon, lower, upper, budget, decay, objective).collect()}
    for row in rows:
        _, plan, v = _brute(row, horizon, lower, upper, budget, decay, objective)
        assert got[row[0]].contacts == plan
        assert got[row[0]].value == pytest.approx(v, abs=1e-12)
    assert got[0].contacts == [lower] * horizon  # flat response: the fewest contacts win ties


def test_plan_count_and_candidates(spark):
    assert PL.plan_count(12, 0, 1, 7) == 3302
    plans = PL.candidate_plans(spark, 12, 0, 1, 7)
    assert plans.count() == 3302
    assert plans.filter(F.col("contacts")[0] == 0).count() == 1816
    assert plans.agg(F.max("n_contacts")).first()[0] == 7


def test_uplift_is_never_negative_with_zero_lower_bound(spark):
    inputs, _ = _inputs(spark, 5, donors=40, seed=5)
    best = PL.best_plans(inputs, 5, 0, 1, 3, 0.9, "rms")
    up = PL.plan_uplift(best, PL.default_plan(inputs, 5, 0.9))
    assert up.filter(F.col("rms_boost") < -1e-12).count() == 0
    assert up.count() == 40


def test_objectives_and_confidence(spark):
    df = spark.range(1).select(F.lit(0.2).alias("p0"), F.lit(0.6).alias("p1"))
    mean, rms = PL._objectives([F.col("p0"), F.col("p1")])
    r = df.select(mean.alias("m"), rms.alias("r")).first()
    assert r.m == pytest.approx(0.4) and r.r == pytest.approx(0.447214, abs=1e-6)
    accs = spark.createDataFrame([(1.0,), (0.75,), (0.0,), (None,)], "acc double")
    got = [x.c for x in accs.select(M.confidence(F.col("acc"), 12, 24).alias("c")).collect()]
    assert got[:3] == pytest.approx([0.626332, 0.481794, 0.048179], abs=1e-6)
    none = spark.range(1).select(M.confidence(F.lit(None).cast("double"), 0, 24).alias("c")).first().c
    assert none == pytest.approx(0.071326, abs=1e-6)


def test_every_plan_is_scored_as_by_brute_force(spark):
    inputs, rows = _inputs(spark, 4, donors=3)
    found = {(r.donor_id, tuple(r.contacts)): r for r in PL.score_all_plans(inputs, 4, 0, 2, 5, 0.8).collect()}
    assert len(found) == 3 * PL.plan_count(4, 0, 2, 5)
    for donor, a, b, x in rows:
        for plan in [(0, 0, 0, 0), (2, 1, 0, 2), (1, 0, 2, 1)]:
            exposure = [x]
            for c in plan[1:]:
                exposure.append(0.8 * exposure[-1] + c)
            probs = [1 / (1 + math.exp(-(a[k] + b[k] * e))) for k, e in enumerate(exposure)]
            row = found[donor, plan]
            assert row.exposure == pytest.approx(exposure) and row.probs == pytest.approx(probs)
            assert row.mean == pytest.approx(sum(probs) / 4)


def test_a_search_never_lists_its_plans_as_rows(spark):
    inputs, _ = _inputs(spark, 6)
    for found in (PL.best_plan_numbers(inputs, 6, 0, 1, 3, 0.8, "rms"), PL.best_by_budget(inputs, 6, 0.8, "rms", 6).filter("budget = 0")):
        assert "explode(sequence(0, " not in found._jdf.queryExecution().toString()
