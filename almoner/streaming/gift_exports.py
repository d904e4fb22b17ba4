"""The gift ledger kept current while export files are delivered.

Export lines land as Parquet files and are read as a stream. The ledger itself is
never rewritten for a delivery: each micro-batch parses its own lines and adds them to
a small table of changes, and ``current_ledger`` lays the newest change of each gift
over the ledger when it is read. Newest means the file whose name sorts last,
whenever it arrives, so a late older file overwrites nothing.

A file may arrive in pieces. Lines that come before their file's header wait and
are parsed with the batch that brings it; lines delivered again are ignored.

Micro-batch ``n`` writes only its own ``batch=n`` folders and reads only those of
earlier batches, so a batch repeated after a stop replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from almoner.operators import exports as X

LINES_SCHEMA = "file_name string, line_no int, raw binary"
_KEY = ["file_name", "line_no"]


def absorb_lines(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Store one micro-batch of export lines and the gifts parsed from them."""
    spark = batch.sparkSession
    new = batch.select(*_KEY, "raw").distinct()
    if batch_id > 0:
        earlier = spark.read.parquet(f"{folder}/lines").filter(F.col("batch") < batch_id)
        new = new.join(earlier.select(*_KEY), _KEY, "left_anti")
    new.write.mode("overwrite").parquet(f"{folder}/lines/batch={batch_id}")

    held = spark.read.parquet(f"{folder}/lines").filter(F.col("batch") <= batch_id)
    headers, data = held.filter("line_no = 1"), held.filter("line_no > 1")
    fresh = F.col("batch") == batch_id
    waiting = data.filter(~fresh).join(headers.filter(fresh).select("file_name"), "file_name", "left_semi")
    ready = data.filter(fresh).unionByName(waiting).join(headers.select("file_name"), "file_name", "left_semi")
    touched = headers.join(ready.select("file_name").distinct(), "file_name", "left_semi")
    parsed = X.parse_lines(X.decode_lines(touched.unionByName(ready)))
    parsed.write.mode("overwrite").parquet(f"{folder}/parsed/batch={batch_id}")


def start_export_merge(spark: SparkSession, source: str, folder: str, files_per_batch: int | None = None,
                       available_now: bool = True) -> StreamingQuery:
    """Start, or resume, the stream from line files under ``source``. Changes and
    progress live under ``folder``, a shared, durable location."""
    reader = spark.readStream.schema(LINES_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", int(files_per_batch))
    writer = (reader.parquet(source).writeStream
              .foreachBatch(lambda lines, batch_id: absorb_lines(lines, batch_id, folder))
              .option("checkpointLocation", f"{folder}/progress"))
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def current_ledger(spark: SparkSession, folder: str, ledger: DataFrame) -> DataFrame:
    """``ledger`` with every valid line delivered so far upserted by gift id."""
    return X.merge_into_ledger(ledger, X.valid_lines(spark.read.parquet(f"{folder}/parsed")))


def quarantined(spark: SparkSession, folder: str) -> DataFrame:
    """Each invalid line delivered so far, once, with its reason."""
    return X.quarantine(spark.read.parquet(f"{folder}/parsed"))
