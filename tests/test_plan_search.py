"""Plans with several contacts a month: numbering, sampling, the exact search and budgets, against listing every plan."""

import itertools
import math
import random

import numpy as np
import pytest
from almoner.operators import planning as PL


def _inputs(spark, horizon, donors=40, seed=6):
    """Made-up donors: some respond to contacts, some are put off by them, one doesn't care."""
    pick = random.Random(seed)
    rows = [(d, [pick.uniform(-3, 1) for _ in range(horizon)], [pick.uniform(-0.6, 0.8) * (d > 0) for _ in range(horizon)], pick.uniform(0, 3))
            for d in range(donors)]
    return spark.createDataFrame(rows, "donor_id long, a array<double>, b array<double>, e0 double"), rows


def _value(row, plan, decay, objective):
    _, a, b, exposure = row
    total = 0.0
    for k, contacts in enumerate(plan):
        exposure = decay * exposure + contacts if k else exposure
        p = 1 / (1 + math.exp(-(a[k] + b[k] * exposure)))
        total += p * p if objective == "rms" else p
    return math.sqrt(total / len(plan)) if objective == "rms" else total / len(plan)


def _best(row, plans, decay, objective):
    return max(plans, key=lambda p: (round(_value(row, p, decay, objective), 12), -sum(p), [-c for c in p]))


def test_plans_are_numbered_in_order(spark):
    for horizon, lower, upper, budget in ((4, 0, 2, 5), (3, 1, 4, 99), (3, 0, 0, 0), (2, 2, 3, 3)):
        plans = [p for p in itertools.product(range(lower, upper + 1), repeat=horizon) if sum(p) <= budget]
        numbers = spark.range(len(plans)).withColumnRenamed("id", "number")
        rows = PL.plans_by_number(numbers, horizon, lower, upper, budget).orderBy("number").collect()
        assert [(tuple(r.contacts), r.n_contacts) for r in rows] == [(p, sum(p)) for p in plans]


def test_a_sample_of_very_many_plans_is_even(spark):
    rows = PL.candidate_plans(spark, 12, 0, 5, 60, limit=6000, seed=9).collect()  # of 6^12 plans
    plans = {tuple(r.contacts) for r in rows}
    assert len(rows) == len(plans) == 6000 and (0,) * 12 in plans
    for k in range(12):
        counts = [sum(p[k] == c for p in plans) for c in range(6)]
        assert all(850 < n < 1150 for n in counts)
    again = PL.candidate_plans(spark, 12, 0, 5, 60, limit=6000, seed=9)
    assert {tuple(r.contacts) for r in again.collect()} == plans
    assert PL.candidate_plans(spark, 3, 0, 1, 3, limit=100).count() == 8


def test_every_budget_gets_its_best_plan(spark):
    inputs, rows = _inputs(spark, 5)
    found = {(r.donor_id, r.budget): r for r in PL.best_by_budget(inputs, 5, 0.8, "rms", 6).collect()}
    assert len(found) == 7 * len(rows)
    for row in rows:
        for budget in range(7):
            best = _best(row, [p for p in itertools.product((0, 1), repeat=5) if sum(p) <= budget], 0.8, "rms")
            assert found[row[0], budget].contacts == sum(best)
            assert found[row[0], budget].value == pytest.approx(_value(row, best, 0.8, "rms"), abs=2e-12)
