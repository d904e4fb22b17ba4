"""Ingest jobs: later gift export files parsed, summarised and merged into
the gift ledger.

Each function takes (spark, data_dir). The quarantine and the merged ledger
are tables in the shared folder, kept under the state of the input files, so
a rerun on the same inputs finds the same tables.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.config import RunConfig
from almoner.functions.money import parse_amount
from almoner.operators import exports as X
from almoner.operators import panel as P
from almoner.plans.common import input_state, run_config, stage, staged_panel, work_dir
from almoner.plans.training import PreparedRun, prepare
from almoner.sources import tables
from almoner.sources.delimited import read_delimited
from almoner.sources.files import read_rows


def _parsed(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    text = X.decode_lines(tables.read_table(spark, data_dir, "gift_export_lines"))
    return text, X.parse_lines(text)


def _folder(spark: SparkSession, data_dir: str) -> str:
    return work_dir(spark, "exports", input_state(spark, data_dir))


def ingest_gift_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid export lines as typed gifts; invalid ones go to the quarantine."""
    _, parsed = _parsed(spark, data_dir)
    stage(X.quarantine(parsed), _folder(spark, data_dir), "quarantine")
    return X.valid_lines(parsed)


def export_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    text, parsed = _parsed(spark, data_dir)
    ledger = tables.read_table(spark, data_dir, "gift_ledger")
    return X.file_summary(text, parsed, ledger)


def merge_gift_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ledger with valid export lines upserted by gift id, newest
    delivery winning; written as a table in the shared folder."""
    valid = ingest_gift_exports(spark, data_dir)
    merged = X.merge_into_ledger(tables.read_table(spark, data_dir, "gift_ledger"), valid)
    return stage(merged, _folder(spark, data_dir), "merged_ledger")


def _merged_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_gift_exports(spark, data_dir).withColumnRenamed("constituent_id", "donor_id")


def merged_run(spark: SparkSession, data_dir: str, run_id: int = 1) -> PreparedRun:
    """A run prepared over the merged ledger, for ``training.train`` and
    ``contact_planning.planning``."""
    return prepare(spark, data_dir, run_id, gifts=_merged_gifts(spark, data_dir), source="merged ledger")


def panel_from_merged_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The monthly donor panel of run 1 over the merged ledger, so that
    corrections and new export gifts count as if they had always been in it."""
    panel = staged_panel(spark, data_dir, run_config(spark, data_dir), _merged_gifts(spark, data_dir), "merged ledger")
    return panel.select(*P.PANEL_COLUMNS)


@dataclass(frozen=True)
class FileColumns:
    """What a user's files call the columns that the panel needs."""

    gift_id: str = "gift_id"
    donor_id: str = "constituent_id"
    gift_date: str = "date"
    appeal_date: str = "date"
    amount: str = "amount"
    gift_type: str = "type"


def import_gift_files(spark: SparkSession, path: str, names: FileColumns = FileColumns(), note: str | None = None) -> DataFrame:
    """The gifts of CSV files as one typed table, a row for every record: gift_id,
    constituent_id, gift_ts, amount, gift_type and, where ``note`` names a column of
    free text, note. Files may order their columns differently and hold others too. An id or
    a time that cannot be read stops the job; so does a file without a named column."""
    columns = {"gift_id": names.gift_id, "constituent_id": names.donor_id, "gift_ts": names.gift_date,
               "amount": names.amount, "gift_type": names.gift_type} | ({"note": note} if note else {})
    rows = read_delimited(spark, path, columns)
    return rows.withColumns({"gift_id": F.col("gift_id").cast("long"), "constituent_id": F.col("constituent_id").cast("long"),
                             "gift_ts": F.col("gift_ts").cast("timestamp_ntz"), "amount": parse_amount(F.col("amount"))})


def panel_from_files(spark: SparkSession, gift_files: str, appeal_files: str, names: FileColumns = FileColumns(),
                     cfg: RunConfig = RunConfig()) -> DataFrame:
    """The donor panel from gift and appeal files, each CSV or workbooks (a path or
    pattern that ends in .csv or .xlsx), under the user's column names."""
    def typed(path: str, columns: dict[str, str]) -> DataFrame:
        rows = read_rows(spark, path, columns)
        return rows.withColumns({name: F.col(name).cast("long") for name in columns if name.endswith("_id")}
                                | {"date": F.col("date").cast("timestamp_ntz")})

    gifts = typed(gift_files, {"gift_id": names.gift_id, "constituent_id": names.donor_id, "date": names.gift_date,
                               "amount": names.amount, "type": names.gift_type})
    appeals = typed(appeal_files, {"constituent_id": names.donor_id, "date": names.appeal_date})
    return P.donor_panel(P.donor_periods(tables.bind_gift_columns(gifts, copies=True), tables.bind_appeal_columns(appeals), cfg, dedupe=True))
