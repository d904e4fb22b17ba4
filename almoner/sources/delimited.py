"""Quoted CSV files read in parallel, however large one file is.

Fields in quotes may hold line breaks, so a block of a file does not show whether it
begins inside a field. The number of quotes before it does: it begins inside one exactly
when that number is odd. A first pass counts the quotes of each block and takes each
file's header line; a second one reads all blocks side by side. A record that runs over
the end of a block leaves one piece in each block it touches; these few pieces are put
together afterwards.

The first pass leaves one small row for each file and one for each block that begins inside
a field. Spark's own list of the files and blocks to read, which its driver holds, is larger.
"""

from __future__ import annotations

import csv
import io
import json
import sys
from collections.abc import Iterator

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin

# Workers need not have this library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Where a record that runs over the end of a block lies: the end of one begun earlier, or the start of one.
_ENDS, _STARTS = 0, 1


def _header(line: str | None) -> list[str]:
    return next(csv.reader([line or ""]), [])


def _cells(records: Iterator[list[str]], places: list[int], rest: list[tuple[str, int]] | None) -> Iterator[list[str | None]]:
    """The wanted cells of each record, empty ones null, and with ``rest`` all others as one text."""
    for record in records:
        if record:
            cells = [record[k] or None if k < len(record) else None for k in places]
            if rest is not None:
                cells.append(json.dumps([[name, record[k] if k < len(record) else ""] for name, k in rest], ensure_ascii=False))
            yield cells


def _read_blocks(batches: Iterator[pa.RecordBatch], layout: dict, inside: set, names: list[str]) -> Iterator[pa.RecordBatch]:
    """Records and pieces of records of whole blocks, whose lines arrive in order."""
    csv.field_size_limit(2**31 - 1)
    block, ended, piece, record = None, True, [], []

    def rows(file: str, lines: list[str]) -> list[list]:
        return [[*cells, None, None, None, None] for cells in _cells(csv.reader(lines), *layout[file])]

    def left_over() -> list[list]:
        # A block may end before the record that it began in does, and before its own last one does.
        none = [None] * len(names)
        found = [[*none, *block, _ENDS, "".join(piece)]] if not ended else []
        return found + ([[*none, *block, _STARTS, "".join(record)]] if record else [])

    for batch in batches:
        out, ready = [], []
        for file, start, line in zip(*(column.to_pylist() for column in batch.columns)):
            if (file, start) != block:
                if block:
                    out += rows(block[0], ready) + left_over()
                block, ready, piece, record = (file, start), [], [], []
                ended = block not in inside
                skip = start == 0
            odd, line = line.count('"') % 2 == 1, line + "\n"
            if skip:  # the header
                skip = False
            elif not ended:
                piece.append(line)
                if odd:
                    out.append([*[None] * len(names), *block, _ENDS, "".join(piece)])
                    ended = True
            elif odd or record:
                record.append(line)
                if odd and len(record) > 1:
                    ready += record
                    record = []
            else:
                ready.append(line)
        out += rows(block[0], ready) if block else []
        yield _batch(out, names)
    if block:
        yield _batch(left_over(), names)


def _batch(rows: list[list], names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) if rows else [()] * (len(names) + 4)
    kinds = [pa.string()] * (len(names) + 1) + [pa.int64(), pa.int32(), pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], [*names, "_file", "_block", "_part", "_piece"])


def read_delimited(spark: SparkSession, path: str, names: dict[str, str], others: bool = False, encoding: str = "ISO-8859-1") -> DataFrame:
    """The columns that ``names`` maps from the library's names to the files' own, as text.

    ``path`` is a file, a folder or a pattern. Each file's first line names its columns, in
    any order; a file that lacks a wanted one stops the job with its name. Commas,
    doubled quotes, line breaks and outer spaces of quoted fields stay as they are; an
    empty field is null, and so are cells missing at the end of a record. Quotes stand around
    whole fields only. With ``others``, all other cells of a record are one more text of that
    name. ``encoding`` is one in which commas, quotes and line ends are single bytes.
    """
    value = F.decode(F.col("value").cast("binary"), encoding)
    lines = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), value.alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    place = F.monotonically_increasing_id()
    blocks = pin(lines.withColumn("place", place).groupBy("file", "start").agg(
        F.sum(quotes).alias("quotes"), F.min_by("line", "place").alias("first")))

    layout = {}
    for row in blocks.filter("start = 0").select("file", "first").collect():
        header = _header((row.first or "").removeprefix("\ufeff").removeprefix("\u00ef\u00bb\u00bf").rstrip("\r"))  # byte order marks
        lacking = [name for name in names.values() if name not in header]
        if lacking:
            raise ValueError(f"{row.file} has no column {', '.join(map(repr, lacking))}; its header names {header}")
        rest = sorted((name, k) for k, name in enumerate(header) if name not in names.values())
        layout[row.file] = [header.index(name) for name in names.values()], rest if others else None
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = {(row.file, row.start) for row in blocks.withColumn("before", F.sum("quotes").over(earlier))
              .filter("before % 2 = 1").select("file", "start").collect()}

    columns = [*names, *(["others"] if others else [])]
    text = ", ".join(f"`{name}` string" for name in columns)
    read = lines.mapInArrow(lambda batches: _read_blocks(batches, layout, inside, columns),
                            f"{text}, _file string, _block long, _part int, _piece string")
    if not inside:
        return read.select(*columns)
    read = pin(read)
    pieces = read.filter("_piece is not null")
    order = Window.partitionBy("_file").orderBy("_block", "_part")
    number = F.sum(F.col("_part")).over(order)  # every piece that starts a record opens a new number
    whole = pieces.withColumn("_record", number).groupBy("_file", "_record").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("_block", "_part", "_piece"))), lambda p: p["_piece"]), "").alias("text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        csv.field_size_limit(2**31 - 1)
        for batch in batches:
            rows = [[*cells, None, None, None, None] for file, text in zip(*(c.to_pylist() for c in batch.columns))
                    for cells in _cells(csv.reader(io.StringIO(text, newline="\n")), *layout[file])]
            yield _batch(rows, columns).select(columns)

    joined = whole.select("_file", "text").mapInArrow(parse, text)
    return read.filter("_file is null").select(*columns).unionByName(joined)
