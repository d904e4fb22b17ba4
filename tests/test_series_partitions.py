"""Donors with few gifts and long histories are spread by the length of their series."""

from almoner.operators import appeals as A
from almoner.operators import windows as W


def test_partitions_follow_the_length_of_the_series(spark, monkeypatch):
    counts = spark.createDataFrame([(donor, p, 1) for donor in range(60) for p in (0, 99)], "donor_id long, p int, contacts long")
    monkeypatch.setattr(A, "SERIES_ROWS", 300)
    found = A.appeal_exposure(counts, 0.8, "M")
    assert found.count() == 6000
    assert found.rdd.getNumPartitions() == 20


def test_counting_keeps_as_many_partitions_as_shuffles_have(spark):
    appeals = spark.range(50).selectExpr("id donor_id", "timestamp_ntz'2024-05-01 00:00:00' + make_dt_interval(id) appeal_ts", "string(id) appeal")
    counts = A.appeal_counts(appeals, "M")
    assert counts.rdd.getNumPartitions() == int(spark.conf.get("spark.sql.shuffle.partitions")) > 1
    assert counts.count() == 50


def test_padding_keeps_rows_where_they_are(spark):
    panel = spark.createDataFrame([(d, q, 0.0, 1.0, q, 1, 5.0, 1, 0.5, 1) for d in range(5) for q in range(30)],
                                  "donor_id long, q int, season_1 double, season_2 double, recency long, frequency long, monetary double, "
                                  "contacts long, exposure double, label int")
    found = W.deployment_windows(panel, 24, 12, "M")
    assert found.count() == 5 * 24
    assert "Union" not in found._jdf.queryExecution().toString()
