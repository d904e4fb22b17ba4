"""The ranked contact-plan report as CSV files.

One folder per horizon and segment (everyone, one-off donors, repeat
donors), with exactly one CSV file; a segment with no donors gets no folder. Tasks turn
figures into text side by side. One task for each file then only sorts the finished lines
by rank, on disk where they are many, and writes them out.

Columns: the donor id, latest recency and confidence unformatted; the
six objective figures with ten decimals; one column per planned month
(its label) with the contacts to one decimal; one column per planned month,
``<label> probability without and with the plan``, holding
``default ---> optimal`` probabilities with ten decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.functions.ranking import sorted_rank

FIGURES = ["default_mean", "optimized_mean", "mean_boost", "default_rms", "optimized_rms", "rms_boost"]
FIXED = ["donor_id", "latest_recency", "confidence", *FIGURES]


def comparison_name(label: str) -> str:
    return f"{label} probability without and with the plan"


def format_report(report: DataFrame, labels: list[str]) -> DataFrame:
    """Text columns of the report for one horizon; keeps horizon, segment
    and rank for sorting."""
    cols = [F.col("horizon"), F.col("segment"), F.col("donor_id").cast("string").alias("donor_id"),
            F.col("rank"), F.col("latest_recency"), F.col("confidence")]
    cols += [F.format_string("%.10f", F.col(f)).alias(f) for f in FIGURES]
    cols += [F.format_string("%.1f", F.col("contacts")[k].cast("double")).alias(lab) for k, lab in enumerate(labels)]
    cols += [F.format_string("%.10f ---> %.10f", F.col("default_probs")[k], F.col("optimized_probs")[k])
             .alias(comparison_name(lab)) for k, lab in enumerate(labels)]
    return report.select(*cols)


def write_report(report: DataFrame, path: str, labels: list[str]) -> None:
    """Write the report (one horizon; a ``segment`` column) as ranked CSV."""
    # A horizon given as a constant would drop out of the sort that keeps ranks in order, so it is tied to the rank.
    text = format_report(report, labels).withColumn("horizon", F.when(F.col("rank").isNotNull(), F.col("horizon")))
    (text.repartition("horizon", "segment").sortWithinPartitions("horizon", "segment", "rank").drop("rank")
     .write.mode("overwrite").partitionBy("horizon", "segment").option("header", True).csv(path))


def read_report(spark: SparkSession, path: str, labels: list[str]) -> DataFrame:
    """The written report's lines as text: horizon, segment, position (the
    line's place in its file, from 1), the fixed columns, and the contacts
    and comparisons of the planned months as arrays."""
    text = [*FIXED, *labels, *(comparison_name(label) for label in labels)]
    schema = ", ".join(f"`{name}` string" for name in text) + ", horizon int, segment string"
    table = spark.read.schema(schema).option("header", True).csv(path)
    lines = table.select(
        "horizon", "segment", *FIXED, F.array(*[F.col(f"`{label}`") for label in labels]).alias("contacts"),
        F.array(*[F.col(f"`{comparison_name(label)}`") for label in labels]).alias("comparisons"),
        F.col("_metadata.file_name").alias("_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_line"))
    order = [F.col(name) for name in ("horizon", "segment", "_file", "_block", "_line")]
    placed = pin(sorted_rank(lines, order, "_place", keep=pin))
    first = placed.groupBy("horizon", "segment").agg(F.min("_place").alias("_first"))
    return placed.join(F.broadcast(first), ["horizon", "segment"]).select(
        "horizon", "segment", (F.col("_place") - F.col("_first") + 1).cast("int").alias("position"), *FIXED,
        "contacts", "comparisons")
