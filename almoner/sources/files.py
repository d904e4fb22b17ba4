"""A user's own gift and appeal files: CSV exports or workbooks, whose columns
carry whatever names the exporting system gave them.

``read_rows`` gives both kinds one shape: the wanted columns under the library's
names, as text, and all other cells of a row as one text, ``others``. Appeals that
agree in donor and date are told apart by it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.sources.delimited import read_delimited
from almoner.sources.workbooks import read_workbooks


def read_rows(spark: SparkSession, path: str, names: dict[str, str]) -> DataFrame:
    """Rows of the files at ``path``, a file or pattern that ends in .csv or .xlsx.
    ``names`` maps the library's column names to those of the files."""
    if path.lower().endswith(".csv"):
        return read_delimited(spark, path, names, others=True)
    if path.lower().endswith(".xlsx"):
        return read_workbooks(spark, path, tuple(names.values()), date_col=None, others=True).select(
            *[F.col(f"`{theirs}`").alias(ours) for ours, theirs in names.items()], "others")
    raise ValueError(f"expected .csv or .xlsx files, got {path}")
