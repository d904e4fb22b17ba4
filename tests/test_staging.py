"""Staged tables follow the data they were made from."""

import datetime as dt
import os
import shutil

from pyspark.sql import functions as F

from almoner.operators import model, windows
from almoner.plans import common, contact_planning, ingest, modelling, preparation, training


def _copy(data_root, folder):
    for name in ("gift_ledger", "appeal_log", "gift_export_lines", "run_config"):
        shutil.copyfile(os.path.join(data_root, "sf0.001", f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
    return folder


def test_changed_ledger_is_read_anew(spark, data_root, scratch_dir):
    data = _copy(data_root, scratch_dir)
    before = modelling.split_donors(spark, data).count()
    planned = contact_planning.plan_contacts(spark, data).count()
    ledger = spark.read.parquet(f"{data}/gift_ledger.parquet").filter("constituent_id % 2 = 0").toPandas()
    ledger.to_parquet(f"{data}/gift_ledger.parquet", coerce_timestamps="us")
    after = modelling.split_donors(spark, data)
    assert 0 < after.count() < before
    assert after.filter("donor_id % 2 = 1").count() == 0
    assert 0 < contact_planning.plan_contacts(spark, data).count() < planned


def test_panel_over_merged_ledger(spark, data_root, scratch_dir):
    data = _copy(data_root, scratch_dir)
    merged = ingest.panel_from_merged_ledger(spark, data)
    assert merged.agg(F.max("period")).first()[0] >= dt.date(2025, 7, 1)
    lines = spark.read.parquet(f"{data}/gift_export_lines.parquet").filter("line_no = 1").toPandas()
    lines["line_no"] = lines["line_no"].astype("int32")
    lines.to_parquet(f"{data}/gift_export_lines.parquet")
    plain = preparation.donor_panel(spark, data)
    same = ingest.panel_from_merged_ledger(spark, data)
    assert same.exceptAll(plain).count() == plain.exceptAll(same).count() == 0


def _shuffles(df):
    """Parts of the plan that deal rows out anew."""
    return [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines() if "Exchange hashpartitioning" in line]


def test_staged_tables_serve_work_by_donor_without_a_shuffle(spark, data_root):
    run = training.prepare(spark, f"{data_root}/sf0.001")
    assert not _shuffles(run.panel.join(run.split, "donor_id"))
    assert not _shuffles(windows.deployment_windows(run.panel, 24, 12, "M"))
    assert not _shuffles(windows.training_windows(run.panel, run.scalers, 24, "M"))
    assert not _shuffles(windows.suffix_windows(run.panel, 24, "M"))
    assert not _shuffles(model.window_features(run.windows))


def test_training_windows_are_kept_once_and_packed(spark, data_root):
    run = training.prepare(spark, f"{data_root}/sf0.001")
    training.train(spark, run)
    staged = os.listdir(run.folder.removeprefix("file:"))
    assert len([name for name in staged if "windows" in name]) == 2  # for training and for planning
    want = windows.training_windows(run.panel.filter("label is not null"), run.scalers, 24, "M").join(run.split, "donor_id")
    found = run.windows.select(*want.columns)
    assert found.exceptAll(want).count() == want.exceptAll(found).count() == 0


def test_plans_are_kept_once_and_ranked_without_them(spark, data_root):
    data = f"{data_root}/sf0.001"
    contact_planning.plan_contacts(spark, data)
    folder = training.prepare(spark, data).folder
    ranked = [name for name in os.listdir(folder.removeprefix("file:")) if name.startswith("report_rank")]
    assert ranked and all("contacts" not in spark.read.parquet(f"{folder}/{name}").columns for name in ranked)


def test_buckets_are_found_again_by_another_session(spark, scratch_dir):
    rows = spark.range(100).selectExpr("id % 7 donor_id", "id n")
    first = common.stage(rows, scratch_dir, "rows", by="donor_id")
    table = first.inputFiles()
    for name in [t.name for t in spark.catalog.listTables() if t.name.startswith("almoner_")]:
        if spark.table(name).inputFiles() == table:
            spark.sql(f"DROP TABLE {name}")  # as a new session would not know it
    again = common.stage(rows.limit(0), scratch_dir, "rows", by="donor_id")
    assert again.count() == 100 and not _shuffles(again.groupBy("donor_id").count())
