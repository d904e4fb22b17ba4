"""The workbook reader on a small hand-built workbook with shared strings,
numeric ids, date serials, a text date, an empty row and reordered columns."""

import datetime as dt
import io
import os
import tracemalloc
import zipfile

import pytest

from almoner.sources.workbooks import parse_workbook, read_workbooks, typed_gifts

M = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
R = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Made-up gift rows; columns in a different order from the ledger's.
SHEET = (f'<worksheet xmlns="{M}"><sheetData>'
         '<row r="1"><c r="A1" t="s"><v>0</v></c><c r="B1" t="s"><v>1</v></c><c r="C1" t="s"><v>2</v></c>'
         '<c r="D1" t="s"><v>3</v></c><c r="E1" t="s"><v>4</v></c></row>'
         '<row r="2"><c r="A2"><v>1001</v></c><c r="B2"><v>7</v></c><c r="C2" s="1"><v>45108.5</v></c>'
         '<c r="D2" t="s"><v>5</v></c><c r="E2" t="inlineStr"><is><t>$1,250.00</t></is></c></row>'
         '<row r="3"/>'
         '<row r="4"><c r="A4"><v>1002</v></c><c r="B4"><v>8</v></c><c r="C4" t="str"><v>2023-07-02</v></c>'
         '<c r="E4"><v>25</v></c></row>'
         '</sheetData></worksheet>')
SHARED = (f'<sst xmlns="{M}"><si><t>constituent_id</t></si><si><t>gift_id</t></si><si><t>date</t></si>'
          '<si><t>type</t></si><si><t>amount</t></si><si><r><t>Dona</t></r><r><t>ción</t></r></si></sst>')
WORKBOOK = (f'<workbook xmlns="{M}" xmlns:r="{R}"><sheets><sheet name="S" sheetId="1" r:id="rId1"/></sheets>'
            '</workbook>')
RELS = ('<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
        f'<Relationship Id="rId1" Type="{R}/worksheet" Target="worksheets/data.xml"/></Relationships>')
STYLES = f'<styleSheet xmlns="{M}"><cellXfs count="2"><xf numFmtId="0"/><xf numFmtId="14"/></cellXfs></styleSheet>'


def _write(path):
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("xl/workbook.xml", WORKBOOK)
        z.writestr("xl/_rels/workbook.xml.rels", RELS)
        z.writestr("xl/worksheets/data.xml", SHEET)
        z.writestr("xl/sharedStrings.xml", SHARED)
        z.writestr("xl/styles.xml", STYLES)


def test_parse_workbook(scratch_dir):
    path = os.path.join(scratch_dir, "a.xlsx")
    _write(path)
    with open(path, "rb") as f:
        rows = list(parse_workbook(f.read()))
    assert rows[0] == ["constituent_id", "gift_id", "date", "type", "amount"]
    assert rows[1] == ["1001", "7", "2023-07-01 12:00:00", "Donación", "$1,250.00"]
    assert rows[2] == []
    assert rows[3] == ["1002", "8", "2023-07-02", None, "25"]


def test_read_workbooks_in_parallel(spark, scratch_dir):
    for name in ("a.xlsx", "b.xlsx"):
        _write(os.path.join(scratch_dir, name))
    got = typed_gifts(read_workbooks(spark, scratch_dir)).collect()
    assert len(got) == 4
    r = sorted(got, key=lambda r: (r.file_name, r.row_no))[0]
    assert (r.gift_id, r.constituent_id, r.date, r.amount, r.type) == (
        7, 1001, dt.datetime(2023, 7, 1, 12), "$1,250.00", "Donación")


def test_a_workbook_without_a_wanted_column_is_named(spark, scratch_dir):
    _write(os.path.join(scratch_dir, "a.xlsx"))
    with pytest.raises(Exception, match="a.xlsx has no column 'sum'"):
        read_workbooks(spark, scratch_dir, ("gift_id", "sum"), date_col=None).collect()


def test_memory_stays_flat_as_a_sheet_grows():
    def peak(n):
        rows = "".join(f'<row r="{k}"><c r="A{k}"><v>{k}</v></c><c r="B{k}" t="str"><v>made up {k}</v></c></row>' for k in range(1, n))
        book = io.BytesIO()
        with zipfile.ZipFile(book, "w", zipfile.ZIP_DEFLATED) as z:
            z.writestr("xl/workbook.xml", WORKBOOK)
            z.writestr("xl/worksheets/sheet1.xml", f'<worksheet xmlns="{M}"><sheetData>{rows}</sheetData></worksheet>')
        content = book.getvalue()
        tracemalloc.start()
        assert sum(1 for _ in parse_workbook(content)) == n - 1
        used = tracemalloc.get_traced_memory()[1]
        tracemalloc.stop()
        return used

    assert peak(50_000) < 1.5 * peak(5_000)
