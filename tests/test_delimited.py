"""Parallel reading of quoted CSV files against Python's own reader."""

import csv
import random

import pytest

from almoner.sources.delimited import read_delimited

NAMES = {"id": "No.", "kind": "Gift kind", "note": "Note"}


def _write(path, header, rows, end="\r\n"):
    with open(path, "w", encoding="iso-8859-1", newline="") as out:
        writer = csv.writer(out, lineterminator=end)
        writer.writerow(header)
        writer.writerows([row[name] for name in header] for row in rows)


def _rows(count, seed):
    """Made-up records whose texts hold everything that CSV files have to quote."""
    pick = random.Random(seed)
    parts = ['"', '""', ",", "\n", "\r\n", " ", "é", "\x85", "Donation", "$1,250.00", "\n\n", "x" * 40]
    for k in range(count):
        text = lambda: "".join(pick.choice(parts) for _ in range(pick.randrange(8)))
        yield {"No.": str(1000 * seed + k), "Gift kind": text(), "Note": text(), "Other": text()}


@pytest.mark.parametrize("block", ["200b", "5000b", "1g"])
def test_records_survive_blocks_of_any_size(spark, scratch_dir, block):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    tables = [list(_rows(n, seed)) for seed, n in ((1, 900), (2, 5), (3, 0))]
    tables[0][450]["Note"] = "a long text\n" * 300  # fills whole blocks
    _write(f"{scratch_dir}/a.csv", ["No.", "Note", "Other", "Gift kind"], tables[0])
    _write(f"{scratch_dir}/b.csv", ["Gift kind", "Other", "No.", "Note"], tables[1], end="\n")
    _write(f"{scratch_dir}/c.csv", ["Note", "Gift kind", "No."], tables[2])
    spark.conf.set("spark.sql.files.maxPartitionBytes", block)
    try:
        table = read_delimited(spark, scratch_dir, NAMES, others=True)
        rows = table.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    expected = {r["No."]: (r["Gift kind"] or None, r["Note"] or None) for t in tables for r in t}
    assert len(rows) == len(expected) and {r.id: (r.kind, r.note) for r in rows} == expected
    assert all("Other" in r.others for r in rows)


def test_a_file_without_a_wanted_column_is_named(spark, scratch_dir):
    _write(f"{scratch_dir}/whole.csv", ["No.", "Note", "Gift kind"], [])
    _write(f"{scratch_dir}/short.csv", ["No.", "Note"], [])
    with pytest.raises(ValueError, match="short.csv has no column 'Gift kind'"):
        read_delimited(spark, scratch_dir, NAMES)
