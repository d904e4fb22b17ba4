"""Streamed export lines give the ledger that one merge of all lines gives."""

from almoner.operators import exports as X
from almoner.streaming.gift_exports import absorb_lines, current_ledger, quarantined


def test_pieces_repeats_and_late_headers(spark, data_root, scratch_dir):
    lines = spark.read.parquet(f"{data_root}/sf0.001/gift_export_lines.parquet")
    ledger = spark.read.parquet(f"{data_root}/sf0.001/gift_ledger.parquet")
    late, early = lines.filter("line_no % 3 = 1"), lines.filter("line_no % 3 <> 1")  # headers come last
    for batch_id, batch in enumerate([early, late, early.limit(20)]):
        absorb_lines(batch, batch_id, scratch_dir)
    absorb_lines(early.limit(20), 2, scratch_dir)  # repeated after a stop
    parsed = X.parse_lines(X.decode_lines(lines))
    for found, wanted in ((current_ledger(spark, scratch_dir, ledger), X.merge_into_ledger(ledger, X.valid_lines(parsed))),
                          (quarantined(spark, scratch_dir), X.quarantine(parsed))):
        assert found.count() == wanted.count() > 0
        assert found.exceptAll(wanted).count() == 0
