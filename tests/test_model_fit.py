"""The propensity model is fitted in a few passes over packed windows."""

import random

import pytest
from pyspark.sql import functions as F

from almoner.operators import model as M


@pytest.fixture(scope="module")
def windows(spark):
    rnd = random.Random(3)
    rows = []
    for donor in range(300):
        for pos in range(6):
            recency, exposure = rnd.random(), rnd.random()
            gave = int(rnd.random() < 0.2 + 0.5 * exposure * (1 - recency))
            rows.append((donor, 0, pos, "train" if donor % 4 else "test", rnd.uniform(-3, 3), rnd.uniform(-3, 3), recency, rnd.random(),
                         rnd.gauss(0, 2), exposure, int(pos == 5 and donor % 3 == 0), int(rnd.random() < 0.3), gave))
    return spark.createDataFrame(rows, "donor_id long, window_id int, pos int, split string, season_1 double, season_2 double, recency double, "
                                       "frequency double, monetary double, exposure double, is_padded int, recent_gift int, label int")


def test_a_few_iterations_reach_the_optimum(spark, windows):
    first, last = M.fit_candidates(M.packed_windows(windows), [1, 50], 2.0)
    assert last.train[0] < first.train[0]
    train = M.with_weights(M.window_features(windows.filter("split = 'train'")), 2.0)
    other = M.Coefficients.of(M.fit(train, 500))
    assert last.coef.intercept == pytest.approx(other.intercept, abs=1e-3)
    assert [last.coef.weights[f] for f in M.MODEL_FEATURES] == pytest.approx([other.weights[f] for f in M.MODEL_FEATURES], abs=1e-3)


def test_quality_is_that_of_the_scored_rows(spark, windows, scratch_dir):
    fit, = M.fit_candidates(M.packed_windows(windows), [2], 2.0)
    fit.coef.save(spark, f"{scratch_dir}/model")
    coef = M.Coefficients.read(spark, f"{scratch_dir}/model")
    assert coef == fit.coef
    scored = M.score(M.with_weights(M.window_features(windows), 2.0), coef)
    train = M.loss_and_accuracy(scored.filter("split = 'train'"), weighted=True).first()
    real = M.loss_and_accuracy(scored.filter((F.col("split") == "test") & (F.col("is_padded") == 0)), weighted=False).first()
    assert fit.train == pytest.approx(tuple(train)) and fit.validation == pytest.approx(tuple(real))
