"""Parsing raw export lines: header binding, quoting and the quarantine,
and the upsert of valid lines into the ledger."""

import datetime as dt
import decimal

from pyspark.sql import functions as F

from almoner.operators import exports as X

# Made-up export files; the second uses the other header order.
FILES = {
    "gift_export_20251010_000_0001.csv": [
        "gift_id,constituent_id,date,amount,type",
        '900001,1001,2025-07-03,"$1,250.00",Donation',
        "900002,1002,2025-07-04,25,online donation",
        "900002,1002,2025-07-04,25,online donation",
        "900003,1003,2025-13-01,10,Donation",
        "900004,ID-1004,2025-07-05,10,Donation",
        "900005,1005,2025-07-06,n/a,Donation",
        "900006,1006,2025-07-06,12.50 USD,Donation",
        ",1007,2025-07-06,5,Donation",
        "900008,1008,2025-07-06,5",
        "900009,1009,2025-07-06,5,Donation,extra",
        '900010,1010,2025-07-07,,"Don ""x"" ación"',
        "1,1001,2025-08-01,75.5,Donation",
    ],
    "gift_export_20251011_000_0002.csv": [
        "type,amount,date,constituent_id,gift_id",
        "Pledge,-40.00,2025-08-02,1001,1",
        "Donación en línea,$5,2025-08-03,1011,900011",
    ],
}


def _lines(spark):
    rows = [(f, i + 1, text.encode("iso-8859-1")) for f, lines in FILES.items() for i, text in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, raw binary")


def test_parse_and_quarantine(spark):
    parsed = X.parse_lines(X.decode_lines(_lines(spark)))
    reasons = {(r.file_name[-8:-4], r.line_no): r.reason for r in parsed.collect()}
    bad = {k: v for k, v in reasons.items() if v is not None}
    assert bad == {("0001", 5): "date", ("0001", 6): "constituent_id", ("0001", 7): "amount",
                   ("0001", 8): "amount", ("0001", 9): "gift_id", ("0001", 10): "field count",
                   ("0001", 11): "field count"}
    valid = {(r.file_name[-8:-4], r.line_no): r for r in X.valid_lines(parsed).collect()}
    assert valid[("0001", 2)].amount == decimal.Decimal("1250.00")
    assert valid[("0001", 12)].amount is None and valid[("0001", 12)].gift_type == 'Don "x" ación'
    assert valid[("0002", 3)].gift_type == "Donación en línea"
    assert valid[("0002", 2)].gift_id == 1 and valid[("0002", 2)].amount == decimal.Decimal("-40.00")


def test_merge_newest_delivery_wins(spark):
    parsed = X.parse_lines(X.decode_lines(_lines(spark)))
    ledger = spark.createDataFrame(
        [(1, 1001, dt.datetime(2025, 1, 5), "$10.00", "Donation", dt.datetime(2025, 1, 6)),
         (1, 1001, dt.datetime(2025, 1, 5), "$10.00", "Donation", dt.datetime(2025, 1, 6)),
         (2, 1002, dt.datetime(2025, 2, 5), "20", "Donation", dt.datetime(2025, 2, 6))],
        "gift_id long, constituent_id long, date timestamp_ntz, amount string, type string, "
        "recorded_at timestamp_ntz")
    merged = {r.gift_id: r for r in X.merge_into_ledger(ledger, X.valid_lines(parsed)).collect()}
    assert merged[1].amount == decimal.Decimal("-40.00") and merged[1].gift_type == "Pledge"
    assert merged[2].amount == decimal.Decimal("20.00") and merged[2].source_file is None
    assert 900002 in merged and 900003 not in merged
    assert len(merged) == len(set(merged))


def test_amounts_keep_exact_values_and_quarantine_the_rest(spark):
    from almoner.functions.money import try_parse_amount

    texts = ["12.500", "$1,234.50", "-40.00", ".5", "12.505", "12345678901234567890", "n/a", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(try_parse_amount(F.col("t"))).collect()
    assert [None if r[0] is None else str(r[0]) for r in rows] == ["12.50", "1234.50", "-40.00", "0.50", None, None, None, None]
