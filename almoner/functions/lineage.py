"""Pinning an intermediate result that is read more than once.

A reduced table that a job reads twice (once for a small global bound, once
for the rest of the work) is written once as a Parquet table in the
cluster's shared checkpoint folder (``spark.checkpoint.dir``) and read back.
The raw inputs are then scanned once, and a lost executor recomputes from
the written table rather than from the raw scan. (An eager
``DataFrame.checkpoint`` of an unpersisted plan would run the plan twice:
once to count it, once more to write it.) Without a checkpoint folder, in a
bare local session, the table is kept in Spark's block store instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame


def pin(df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        return df.persist()
    path = f"{base.rstrip('/')}/almoner/pinned/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.parquet(path)
