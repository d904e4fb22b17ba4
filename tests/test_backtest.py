"""The backtest ranks donors who then gave, and later gifts change only the outcome."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from almoner.plans import backtest


def test_forecast_knows_no_later_gift(spark, data_root, scratch_dir):
    source = os.path.join(data_root, "sf0.01")
    rows = backtest.backtest_forecast(spark, source).toPandas()
    assert not rows.duplicated(["donor_id", "period"]).any()
    assert rows.period.min() == dt.date(2024, 7, 1) and rows.period.max() == dt.date(2025, 6, 1)
    assert (rows.groupby("donor_id").size() == 12).all()
    top = rows.nlargest(len(rows) // 10, "probability")
    assert top.gave.sum() >= 0.2 * rows.gave.sum() > 0

    for name in ("appeal_log", "gift_export_lines", "run_config"):
        shutil.copy(f"{source}/{name}.parquet", f"{scratch_dir}/{name}.parquet")
    ledger = spark.read.parquet(f"{source}/gift_ledger.parquet")
    ledger.filter(F.col("date").isNull() | (F.col("date") < "2024-07-01")).write.parquet(f"{scratch_dir}/gift_ledger.parquet")
    blind = backtest.backtest_forecast(spark, scratch_dir).toPandas()
    both = rows.merge(blind, on=["donor_id", "period"])
    assert len(both) == len(rows) == len(blind) and blind.gave.sum() == 0
    assert (both.probability_x - both.probability_y).abs().max() < 1e-6
    assert (both.contacts_x == both.contacts_y).all()
