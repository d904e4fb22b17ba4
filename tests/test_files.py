"""Reading a user's CSV files: text comes through unchanged, and the panel takes no other kinds of file."""

import pytest

from almoner.plans.ingest import FileColumns, panel_from_files
from almoner.sources.files import read_rows


def test_csv_text_is_kept(spark, scratch_dir):
    # Made-up gift rows with every character that CSV files have to quote.
    with open(f"{scratch_dir}/gifts.csv", "w", encoding="iso-8859-1", newline="") as out:
        out.write('Kind,No.,Value\r\n" Donación, ""en línea""\nsegunda ",1,"$1,250.00"\r\n,2,\r\n"",3,5\r\n')
    rows = read_rows(spark, f"{scratch_dir}/*.csv", {"id": "No.", "type": "Kind"}).orderBy("id").collect()
    assert [(r.id, r.type) for r in rows] == [("1", ' Donación, "en línea"\nsegunda '), ("2", None), ("3", None)]
    assert "$1,250.00" in rows[0].others and rows[1].others != rows[2].others


def test_other_files_are_refused(spark):
    with pytest.raises(ValueError, match="csv"):
        panel_from_files(spark, "gifts.txt", "appeals.csv", FileColumns())


def test_panel_from_csv_files(spark, scratch_dir):
    with open(f"{scratch_dir}/gifts.csv", "w") as out:
        out.write("who,kind,day,sum,nr\n7,Donation,2025-04-03,10,1\n7,Donation,2025-04-03,10,1\n7,Donation,2025-06-01 10:30:00,$20,2\n")
    with open(f"{scratch_dir}/appeals.csv", "w") as out:
        out.write("sent,who,code\n2025-05-02,7,A\n2025-05-02,7,A\n2025-05-02,7,B\n")
    names = FileColumns(gift_id="nr", donor_id="who", gift_date="day", appeal_date="sent", amount="sum", gift_type="kind")
    panel = panel_from_files(spark, f"{scratch_dir}/gifts.csv", f"{scratch_dir}/appeals.csv", names).orderBy("period").collect()
    assert [(str(r.period), r.frequency, r.contacts, r.label) for r in panel] == [
        ("2025-05-01", 1, 2, 0), ("2025-06-01", 1, 0, 1), ("2025-07-01", 2, 0, None)]
