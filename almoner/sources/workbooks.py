"""Spreadsheet workbooks (.xlsx) of gifts or appeals, read in parallel.

Some offices deliver their gift or appeal exports as workbooks rather than
CSV. A workbook is a zip archive of XML parts and cannot be split, so each
file is one unit of work: Spark lists the files as binary records, spreads
them over tasks, and each task opens its files with the standard zip and XML
readers (no spreadsheet library is needed). The first sheet is read; its
first row names the columns.

The result has the same shape as the CSV path (``delimited.read_delimited``):
one text column per requested name, except the date column, which becomes a
timestamp without zone. Spreadsheet dates stored as day serials (days since
1899-12-30) are converted; text dates are parsed by Spark. Numbers stored as
whole values lose their trailing ``.0``, so ids read back as they were
written.
"""

from __future__ import annotations

import datetime as dt
import io
import itertools
import json
import posixpath
import re
import sys
import zipfile
from collections.abc import Iterator
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

GIFT_COLUMNS = ("gift_id", "constituent_id", "date", "amount", "type")
APPEAL_COLUMNS = ("constituent_id", "date", "appeal", "channel")

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main",
       "r": "http://schemas.openxmlformats.org/officeDocument/2006/relationships",
       "rel": "http://schemas.openxmlformats.org/package/2006/relationships"}
BATCH_ROWS = 10_000
_EPOCH = dt.datetime(1899, 12, 30)
_CELL = re.compile(r"([A-Z]+)([0-9]+)")


def _col_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + ord(ch) - 64
    return n - 1


def _text(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _first_sheet(z: zipfile.ZipFile) -> str:
    wb = ET.fromstring(z.read("xl/workbook.xml"))
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_NS['r']}}}id") if sheet is not None else None
    if rid and "xl/_rels/workbook.xml.rels" in z.namelist():
        rels = ET.fromstring(z.read("xl/_rels/workbook.xml.rels"))
        for rel in rels.findall("rel:Relationship", _NS):
            if rel.get("Id") == rid:
                target = rel.get("Target")
                return target.lstrip("/") if target.startswith("/") else posixpath.normpath(
                    posixpath.join("xl", target))
    return "xl/worksheets/sheet1.xml"


def _date_styles(z: zipfile.ZipFile) -> set[int]:
    """Cell style indexes whose number format is a date."""
    if "xl/styles.xml" not in z.namelist():
        return set()
    st = ET.fromstring(z.read("xl/styles.xml"))
    custom = {int(f.get("numFmtId")): f.get("formatCode", "")
              for f in st.findall("m:numFmts/m:numFmt", _NS)}
    out = set()
    xfs = st.find("m:cellXfs", _NS)
    for i, xf in enumerate(xfs.findall("m:xf", _NS) if xfs is not None else []):
        fid = int(xf.get("numFmtId", "0"))
        code = custom.get(fid, "")
        if 14 <= fid <= 22 or (code and re.search(r"[dy]", code.lower()) and "[" not in code):
            out.add(i)
    return out


def _number_text(v: str) -> str:
    try:
        f = float(v)
    except ValueError:
        return v
    return str(int(f)) if f.is_integer() and abs(f) < 2 ** 53 else v


def parse_workbook(content: bytes) -> Iterator[list[str | None]]:
    """The first sheet's rows, one after the other, as lists of cell text (date cells
    as ISO timestamps), header row first. The sheet is never held as a whole."""
    z = zipfile.ZipFile(io.BytesIO(content))
    shared = []
    if "xl/sharedStrings.xml" in z.namelist():
        shared = [_text(si) for si in ET.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS)]
    dates = _date_styles(z)
    table = None
    for event, row in ET.iterparse(z.open(_first_sheet(z)), events=("start", "end")):
        if event == "start" and row.tag == f"{{{_NS['m']}}}sheetData":
            table = row
        if event == "start" or row.tag != f"{{{_NS['m']}}}row":
            continue
        cells: dict[int, str | None] = {}
        for c in row.findall("m:c", _NS):
            m = _CELL.match(c.get("r", ""))
            idx = _col_index(m.group(1)) if m else len(cells)
            kind = c.get("t", "n")
            v = c.find("m:v", _NS)
            if kind == "inlineStr":
                is_ = c.find("m:is", _NS)
                val = _text(is_) if is_ is not None else None
            elif v is None or v.text is None:
                val = None
            elif kind == "s":
                val = shared[int(v.text)]
            elif kind == "b":
                val = "true" if v.text == "1" else "false"
            elif kind == "n" and int(c.get("s", "0")) in dates:
                val = (_EPOCH + dt.timedelta(days=float(v.text))).isoformat(sep=" ")
            elif kind == "n":
                val = _number_text(v.text)
            else:
                val = v.text
            cells[idx] = val
        width = max(cells) + 1 if cells else 0
        yield [cells.get(i) for i in range(width)]
        table.clear()  # forget the rows that were read


def _reader(columns: tuple[str, ...], others: bool = False):
    def rows_of(path: str, content: bytes) -> Iterator[tuple]:
        rows = parse_workbook(content)
        header = [(h or "").strip().lower() for h in next(rows, [])]
        lacking = [name for name in columns if name.strip().lower() not in header]
        if header and lacking:
            raise ValueError(f"{path} has no column {', '.join(map(repr, lacking))}; its header names {header}")
        places = [header.index(name.strip().lower()) for name in columns] if header else []
        rest = [i for i in range(len(header)) if i not in places]
        for number, row in enumerate(rows, start=2):
            if any(v not in (None, "") for v in row):
                cells = [row[p] or None if p < len(row) else None for p in places]
                if others:
                    cells.append(json.dumps([row[i] or None if i < len(row) else None for i in rest]))
                yield (path, number, *cells)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = ["file_name", "row_no", *columns, *(["others"] if others else [])]
        for b in batches:
            for path, content in zip(b["path"], b["content"]):
                rows = rows_of(path, bytes(content))
                while part := list(itertools.islice(rows, BATCH_ROWS)):
                    yield pd.DataFrame(part, columns=names)
    return read


def read_workbooks(spark: SparkSession, path: str, columns: tuple[str, ...] = GIFT_COLUMNS,
                   date_col: str | None = "date", others: bool = False) -> DataFrame:
    """Rows of every ``.xlsx`` workbook under ``path`` (a folder or glob):
    ``file_name``, ``row_no`` and the requested columns as text, the date
    column, if named, as a timestamp. With ``others``, a text of that name holds
    all remaining cells of the row. The scan deals whole files out to tasks by their size, and
    nothing is shuffled. A workbook without a requested column stops the job with its name."""
    # Ship the parser with the task, so executors need not have this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
             .option("recursiveFileLookup", "true").load(path).select("path", "content"))
    schema = T.StructType([T.StructField("file_name", T.StringType()), T.StructField("row_no", T.IntegerType())]
                          + [T.StructField(c, T.StringType()) for c in (*columns, *(["others"] if others else []))])
    rows = files.mapInPandas(_reader(tuple(columns), others), schema)
    return rows if date_col is None else rows.withColumn(date_col, F.to_timestamp_ntz(F.col(date_col)))


def typed_gifts(rows: DataFrame) -> DataFrame:
    """Workbook gift rows with the ledger's types; amounts stay text for
    ``functions.money.parse_amount``."""
    return rows.select(F.col("gift_id").cast("long"), F.col("constituent_id").cast("long"), "date", "amount",
                       "type", "file_name", "row_no")
