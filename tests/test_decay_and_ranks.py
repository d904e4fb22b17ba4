"""Decayed running sums against the plain recurrence, and seeded ranks."""

import random

import pytest
from pyspark.sql import functions as F

from almoner.functions.decay import with_decayed_sum
from almoner.functions.ranking import hash_rank, sorted_rank


@pytest.mark.parametrize("decay", [0.0, 0.3, 0.9, 0.999, 1.0])
def test_decayed_sum_matches_recurrence(spark, decay):
    rnd = random.Random(7)
    rows = []
    for donor, n in [(1, 1), (2, 5), (3, 700), (4, 40)]:
        for i in range(n):
            x = None if rnd.random() < 0.1 else rnd.choice([0, 0, 1, 2, 5])
            rows.append((donor, i, x))
    df = spark.createDataFrame(rows, "donor_id long, i long, x long").repartition(3)
    got = {(r.donor_id, r.i): r.v for r in
           with_decayed_sum(df, F.col("x"), F.col("i"), decay, "donor_id", "i", "v").collect()}
    want = {}
    for donor in {r[0] for r in rows}:
        v = 0.0
        for _, i, x in sorted(r for r in rows if r[0] == donor):
            v = decay * v + (x or 0)
            want[(donor, i)] = v
    assert set(got) == set(want)
    for k, v in want.items():
        assert got[k] == pytest.approx(v, rel=1e-9, abs=1e-9)


@pytest.mark.parametrize("decay", [0.0, 0.3, 0.9, 1.0])
def test_decayed_sum_needs_no_rows_where_nothing_is_added(spark, decay):
    rnd = random.Random(9)
    added = {(donor, i): rnd.choice([1, 2, 5]) for donor in range(4) for i in range(900) if rnd.random() < 0.02}
    df = spark.createDataFrame([(*key, x) for key, x in added.items()], "donor_id long, i long, x long").repartition(3)
    got = {(r.donor_id, r.i): r.v for r in with_decayed_sum(df, F.col("x"), F.col("i"), decay, "donor_id", "i", "v").collect()}
    assert set(got) == set(added)
    for donor in range(4):
        v = 0.0
        for i in range(900):
            v = decay * v + added.get((donor, i), 0)
            assert (donor, i) not in got or got[donor, i] == pytest.approx(v, rel=1e-12)


def test_hash_rank_is_a_partition_independent_permutation(spark):
    df = spark.range(5000).withColumnRenamed("id", "donor_id")
    a = {r.donor_id: r["rank"] for r in hash_rank(df.repartition(1), ["donor_id"], 42).collect()}
    b = {r.donor_id: r["rank"] for r in hash_rank(df.repartition(13), ["donor_id"], 42).collect()}
    assert a == b
    assert sorted(a.values()) == list(range(1, 5001))
    c = {r.donor_id: r["rank"] for r in hash_rank(df, ["donor_id"], 43).collect()}
    assert c != a


def test_sorted_rank_matches_sort(spark):
    rnd = random.Random(3)
    rows = [(i, rnd.randint(0, 50), rnd.random()) for i in range(3000)]
    df = spark.createDataFrame(rows, "donor_id long, g long, v double").repartition(7)
    ranked = sorted_rank(df, [F.col("g").desc(), F.col("v").asc(), F.col("donor_id").asc()])
    got = [r.donor_id for r in sorted(ranked.collect(), key=lambda r: r["rank"])]
    want = [r[0] for r in sorted(rows, key=lambda r: (-r[1], r[2], r[0]))]
    assert got == want
    assert sorted(r["rank"] for r in ranked.collect()) == list(range(1, 3001))


def test_exact_quantiles_interpolate(spark):
    from almoner.functions.quantiles import exact_quantiles

    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (100.0,), (None,)], "m double")
    assert exact_quantiles(df, "m", [0.25, 0.5, 0.75]) == [1.75, 3.0, 28.0]
    rnd = random.Random(9)
    vals = [float(rnd.randint(-50, 500)) for _ in range(4001)]
    big = spark.createDataFrame([(v,) for v in vals], "m double").repartition(5)
    s = sorted(vals)

    def interp(q):
        h = (len(s) - 1) * q
        lo = int(h)
        hi = min(lo + 1, len(s) - 1)
        return s[lo] + (h - lo) * (s[hi] - s[lo])

    got = exact_quantiles(big, "m", [0.0, 0.1, 0.25, 0.5, 0.9, 1.0], partitions=7)
    assert got == pytest.approx([interp(q) for q in [0.0, 0.1, 0.25, 0.5, 0.9, 1.0]])
    empty = spark.createDataFrame([(None,)], "m double")
    assert exact_quantiles(empty, "m", [0.5]) == [None]
