"""Shared plumbing for the jobs: reading inputs, settings and the work folder."""

from __future__ import annotations

import functools
import hashlib
import os
import re

from pyspark.sql import DataFrame, SparkSession

from almoner.config import RunConfig, load_run_config
from almoner.operators.panel import DonorPeriods, donor_periods, panel_partitions, panel_rows
from almoner.sources import tables


def run_config(spark: SparkSession, data_dir: str, run_id: int = 1) -> RunConfig:
    return load_run_config(tables.read_table(spark, data_dir, "run_config"), run_id)


def periods_for_run(spark: SparkSession, data_dir: str, run_id: int = 1,
                    with_appeals: bool = True, cfg: RunConfig | None = None,
                    gifts: DataFrame | None = None) -> DonorPeriods:
    cfg = cfg or run_config(spark, data_dir, run_id)
    appeals = tables.appeals(spark, data_dir) if with_appeals else None
    if gifts is None:
        return donor_periods(tables.gifts(spark, data_dir, copies=True), appeals, cfg, dedupe=True)
    return donor_periods(gifts, appeals, cfg)


def work_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A folder for a job's staged tables inside the cluster's shared
    folder, named by the job and a fingerprint of its inputs, so a rerun on
    the same inputs finds its own earlier output."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return os.path.join(shared_folder(spark), "almoner", f"{job}-{tag}")


def read_sql(name: str) -> str:
    """An SQL statement stating a job's result, stored beside the job modules. A line
    ``@other@`` inside it stands for the statement ``other.sql``, so derived
    statements reuse the panel statement as a subquery."""
    path = os.path.join(os.path.dirname(__file__), f"{name}.sql")
    with open(path) as f:
        text = f.read()
    return re.sub(r"@([a-z_]+)@", lambda m: read_sql(m.group(1)), text)


def shared_folder(spark: SparkSession) -> str:
    """The folder that all machines share for staged tables: the checkpoint
    folder, or the warehouse of a session that names none."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.conf.get("spark.sql.warehouse.dir")
    return base.rstrip("/")


def input_state(spark: SparkSession, data_dir: str) -> str:
    """A fingerprint of the input tables as they are now (path, size and
    modification time of every file) and of this library's code. Staged tables
    and models are kept under it, so changed data or code never meets old ones."""
    found = [data_dir, _code_fingerprint()]
    for name in tables.TABLES:
        path = spark._jvm.org.apache.hadoop.fs.Path(f"{data_dir.rstrip('/')}/{name}.parquet")
        fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        if fs.exists(path):
            files = fs.listFiles(path, True)
            while files.hasNext():
                f = files.next()
                found.append(f"{f.getPath()} {f.getLen()} {f.getModificationTime()}")
    return hashlib.sha1("\n".join(sorted(found)).encode()).hexdigest()


@functools.cache
def _code_fingerprint() -> str:
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    digest = hashlib.sha1()
    for part in ("config.py", "functions", "operators", "plans", "sources"):
        path = os.path.join(root, part)
        for name in sorted(os.listdir(path)) if os.path.isdir(path) else [""]:
            if (name or part).endswith(".py"):
                with open(os.path.join(path, name) if name else path, "rb") as source:
                    digest.update(source.read())
    return digest.hexdigest()


def stage(df: DataFrame, folder: str, name: str, by: str | None = None, buckets: int | None = None) -> DataFrame:
    """Write ``df`` as the staged table ``name`` under ``folder`` and read it
    back, cutting the lineage so a lost executor recomputes from the table,
    not from the raw inputs. A table already complete there (a ``_SUCCESS``
    marker) is reused, so a stopped run resumes from its last staged table.

    With ``by``, the table is kept in ``buckets`` buckets of that column, or in as many as the
    session has shuffle partitions. Joins, windows and groups by it then read the table where it
    lies and need no shuffle. The column must not have values with very many rows."""
    if by:
        return _stage_buckets(df, folder, name, by, buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    path = f"{folder}/{name}"
    spark = df.sparkSession
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _stage_buckets(df: DataFrame, folder: str, name: str, by: str, buckets: int) -> DataFrame:
    spark = df.sparkSession
    path = f"{folder}/{name}-{buckets}-buckets"
    table = f"almoner_{hashlib.sha1(path.encode()).hexdigest()[:16]}"
    marker = spark._jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")
    if not marker.getFileSystem(spark._jsc.hadoopConfiguration()).exists(marker):
        (df.repartition(buckets, by).write.mode("overwrite").format("parquet").option("path", path)
         .bucketBy(buckets, by).sortBy(by).saveAsTable(table))
    elif not spark.catalog.tableExists(table):  # written by an earlier session
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in spark.read.parquet(path).schema)
        spark.sql(f"CREATE TABLE {table} ({columns}) USING parquet CLUSTERED BY ({by}) SORTED BY ({by}) INTO {buckets} BUCKETS "
                  f"LOCATION '{path}'")
    return spark.table(table)


def staged_gifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed gift ledger without copies, for jobs that read it more than once."""
    return stage(tables.gifts(spark, data_dir), work_dir(spark, "ledger", input_state(spark, data_dir)), "gifts")


_PANELS: dict[tuple, DataFrame] = {}


def run_folder(spark: SparkSession, data_dir: str, cfg: RunConfig, source: str = "ledger") -> str:
    """The staged-table folder of one run: its inputs as they are now, its
    settings, and the name of the gift set it works on."""
    return work_dir(spark, "run", input_state(spark, data_dir), cfg.to_json(), source)


def staged_panel(spark: SparkSession, data_dir: str, cfg: RunConfig, gifts: DataFrame | None = None,
                 source: str = "ledger") -> DataFrame:
    """The run's donor panel (with the period ordinal ``q``), built once and
    staged in the run's folder, so every job of the run reads the same table
    instead of rebuilding it from the raw gifts and appeals. ``gifts``, bound
    to roles, replaces the gift ledger; ``source`` then names that gift set."""
    folder = run_folder(spark, data_dir, cfg, source)
    key = (spark.sparkContext.applicationId, folder)
    if key not in _PANELS:
        periods = periods_for_run(spark, data_dir, cfg=cfg, gifts=gifts)
        _PANELS[key] = stage(panel_rows(periods), folder, "panel", by="donor_id", buckets=panel_partitions(periods))
    return _PANELS[key]
