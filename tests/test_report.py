"""The ranked CSV sink: one folder per horizon and segment, rows in rank
order, probabilities to ten places and contacts to one."""

import csv
import glob
import os

from almoner.sources.report import write_report

# Made-up report rows for two donors in the 'all' segment and one repeat donor.
ROWS = [
    (7, 2, 3, 0.5, 0.1, 0.2, 0.1, 0.1, 0.2, 0.1, [0, 1], [0.1, 0.1], [0.1, 0.3], "all"),
    (5, 1, 0, 0.25, 0.2, 0.5, 0.3, 0.2, 0.5, 0.3, [0, 0], [0.2, 0.2], [0.2, 0.8], "all"),
    (5, 1, 0, 0.25, 0.2, 0.5, 0.3, 0.2, 0.5, 0.3, [0, 0], [0.2, 0.2], [0.2, 0.8], "repeat"),
]
SCHEMA = ("donor_id long, rank int, latest_recency long, confidence double, default_mean double, "
          "optimized_mean double, mean_boost double, default_rms double, optimized_rms double, "
          "rms_boost double, contacts array<int>, default_probs array<double>, "
          "optimized_probs array<double>, segment string")


def test_write_report(spark, scratch_dir):
    from pyspark.sql import functions as F

    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("horizon", F.lit(2))
    out = os.path.join(scratch_dir, "report")
    write_report(df, out, ["2025-07", "2025-08"])
    folders = sorted(os.path.relpath(p, out) for p in glob.glob(f"{out}/horizon=*/segment=*"))
    assert folders == ["horizon=2/segment=all", "horizon=2/segment=repeat"]
    rows = []
    for f in sorted(glob.glob(f"{out}/horizon=2/segment=all/*.csv")):
        with open(f, newline="") as fh:
            rows += list(csv.DictReader(fh))
    assert [r["donor_id"] for r in rows] == ["5", "7"]
    first = rows[0]
    assert first["mean_boost"] == "0.3000000000"
    assert first["2025-08"] == "0.0"
    assert first["2025-08 probability without and with the plan"] == "0.2000000000 ---> 0.8000000000"


def test_written_report_reads_back_in_order(spark, scratch_dir):
    from pyspark.sql import functions as F

    from almoner.sources.report import read_report

    df = spark.createDataFrame(ROWS, SCHEMA).withColumn("horizon", F.lit(2))
    out = os.path.join(scratch_dir, "report")
    write_report(df, out, ["2025-07", "2025-08"])
    lines = read_report(spark, out, ["2025-07", "2025-08"]).orderBy("segment", "position").collect()
    assert [(r.segment, r.position, r.donor_id) for r in lines] == [("all", 1, "5"), ("all", 2, "7"), ("repeat", 1, "5")]
    assert lines[1].contacts == ["0.0", "1.0"] and lines[1].latest_recency == "3" and lines[1].confidence == "0.5"
    assert lines[1].comparisons[1] == "0.1000000000 ---> 0.3000000000"


def test_a_segment_is_one_file_however_many_tasks_made_it(spark, scratch_dir):
    from pyspark.sql import functions as F

    many = spark.createDataFrame(ROWS, SCHEMA).crossJoin(spark.range(3000)).withColumn("horizon", F.lit(2))
    many = many.withColumn("rank", (F.col("id") * 2 + F.col("rank")).cast("int")).drop("id").repartition(16)
    write_report(many, f"{scratch_dir}/report", ["2025-07", "2025-08"])
    for segment, n in (("all", 6000), ("repeat", 3000)):
        files = glob.glob(f"{scratch_dir}/report/horizon=2/segment={segment}/*.csv")
        assert len(files) == 1
        with open(files[0]) as file:
            lines = file.read().splitlines()
        assert len(lines) == n + 1 and sum(line.startswith("donor_id") for line in lines) == 1
        assert segment == "repeat" or [line.split(",")[0] for line in lines[1:]] == ["5", "7"] * 3000
