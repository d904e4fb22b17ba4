"""Reading the donor database tables and binding their columns to roles.

Gift and appeal tables name their columns as the exporting system does; the
library works with fixed role names: ``donor_id``, ``gift_ts``, ``amount``,
``gift_type`` for gifts and ``donor_id``, ``appeal_ts`` for appeals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.money import parse_amount

TABLES = ("gift_ledger", "appeal_log", "gift_export_lines", "run_config")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def bind_gift_columns(raw: DataFrame, id_col: str = "constituent_id", date_col: str = "date",
                      amount_col: str = "amount", type_col: str = "type",
                      key_col: str | None = "gift_id", copies: bool = False) -> DataFrame:
    """Bind a gift table's columns to the library's roles and parse amounts.

    With a key column, rows repeating one gift id are copies of one gift and
    count once; with ``copies`` they are left for the caller to remove. Money held as text is
    parsed to an exact decimal.
    """
    amount = F.col(amount_col)
    if dict(raw.dtypes)[amount_col] == "string":
        amount = parse_amount(amount)
    else:
        amount = amount.cast("decimal(18,2)")
    cols = []
    if key_col:
        cols.append(F.col(key_col).alias("gift_id"))
    cols += [
        F.col(id_col).alias("donor_id"),
        F.col(date_col).cast("timestamp_ntz").alias("gift_ts"),
        amount.alias("amount"),
        F.col(type_col).alias("gift_type"),
    ]
    # Copies are equal in every column, and comparing whole rows needs no sort.
    return raw.select(*cols).distinct() if key_col and not copies else raw.select(*cols)


def bind_appeal_columns(raw: DataFrame, id_col: str = "constituent_id",
                        date_col: str = "date") -> DataFrame:
    """Bind an appeal table's id and date; other columns are kept as they are,
    since they alone tell repeated rows from distinct appeals."""
    others = [c for c in raw.columns if c not in (id_col, date_col)]
    return raw.select(F.col(id_col).alias("donor_id"),
                      F.col(date_col).cast("timestamp_ntz").alias("appeal_ts"), *others)


def gifts(spark: SparkSession, data_dir: str, copies: bool = False) -> DataFrame:
    """The gift ledger, one row per gift id unless ``copies`` are kept, columns bound to roles."""
    return bind_gift_columns(read_table(spark, data_dir, "gift_ledger"), copies=copies)


def appeals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The appeal log with its id and date bound to roles."""
    return bind_appeal_columns(read_table(spark, data_dir, "appeal_log"))
