"""Stretches of a text that repeat a phrase over and over, and the text without the repeats.

Words are read as a stream. For every power of two there are catchers, each over a
completed block of that many words, with a new block every half length. A catcher waits
for its block to come again after at least half and less than a whole block length: that
is a square, the same words twice in a row. Each appended word ends one suffix for each
block size, and only one catcher can have that suffix as its repeat, so a word costs one
comparison for each size. A square that no known run holds is widened word by word to the
run around it; later words widen runs that still touch the end of the stream.

Blocks are compared by rolling sums first and then word by word, so results are exact.
Sizes go upwards, and a square inside a run of a shorter period is dropped, so each run
has its smallest period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.bytetext import slices, span_hashes, words
from almoner.llm.shipping import ship

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"


def _powers(base: int, size: int) -> np.ndarray:
    table = np.full(size, base, np.uint64)
    table[:1] = 1
    return np.cumprod(table)


class SquareCatcher:
    """Runs of a growing stream of word codes; equal words have equal codes."""

    def __init__(self) -> None:
        self.codes = np.zeros(0, np.uint64)
        self.sums = np.zeros(1, np.uint64)
        self.runs = np.zeros((0, 3), np.int64)  # start, end, period

    def append(self, codes: np.ndarray, longest: int | None = None) -> None:
        """Add words to the end. ``longest`` bounds the length of any run, where known."""
        before, size = len(self.codes), len(self.codes) + len(codes)
        self.codes = np.concatenate([self.codes, codes.astype(np.uint64)])
        terms = self.codes[before:] * _powers(_BASE, size)[before:]
        self.sums = np.concatenate([self.sums, self.sums[-1] + np.cumsum(terms, dtype=np.uint64)])
        undo = _powers(_INVERSE, size)

        for k in np.flatnonzero(self.runs[:, 1] == before):
            self.runs[k, 1] = self._right(before, int(self.runs[k, 2]))
        block = 2
        while block + block // 2 <= min(size, longest or size):
            self._catch(block, max(block // 2, before - block + 1), size - block + 1, undo)
            block *= 2

    def _catch(self, block: int, first: int, last: int, undo: np.ndarray) -> None:
        """Squares whose repeated block starts in [first, last)."""
        at = np.arange(first, last)
        source = (at // (block // 2) - 1) * (block // 2)
        hit = ((self.sums[first + block:last + block] - self.sums[first:last]) * undo[first:last]
               == (self.sums[source + block] - self.sums[source]) * undo[source])
        at, source = at[hit], source[hit]
        known = self.runs[self.runs[:, 2] < block]
        if len(at) and len(known):
            known = known[np.argsort(known[:, 0], kind="stable")]
            reach = np.concatenate([[-1], np.maximum.accumulate(known[:, 1])])
            held = reach[np.searchsorted(known[:, 0], source, "right")] >= at + block
            at, source = at[~held], source[~held]
        period = at - source
        order = np.lexsort((source, period))
        source, period = source[order], period[order]
        found, k = [], 0
        keys = period * (len(self.codes) + 1) + source
        while k < len(source):
            b, q = int(source[k]), int(period[k])
            start, end = self._left(b, q), self._right(b + q, q)
            k += 1
            if end - b - q >= block:
                found.append((start, end, q))
                k = max(k, int(np.searchsorted(keys, q * (len(self.codes) + 1) + end - q - block, "right")))
        if found:
            self.runs = np.concatenate([self.runs, np.array(found, np.int64)])

    def _right(self, end: int, period: int) -> int:
        """The first place from ``end`` on whose word differs from the one a period before."""
        step = 16
        while end < len(self.codes):
            stop = min(end + step, len(self.codes))
            differ = np.flatnonzero(self.codes[end:stop] != self.codes[end - period:stop - period])
            if len(differ):
                return end + int(differ[0])
            end, step = stop, step * 2
        return end

    def _left(self, start: int, period: int) -> int:
        """The smallest start from which every word up to ``start`` equals the one a period later."""
        step = 16
        while start:
            stop = max(start - step, 0)
            differ = np.flatnonzero(self.codes[stop:start] != self.codes[stop + period:start + period])
            if len(differ):
                return stop + int(differ[-1]) + 1
            start, step = stop, step * 2
        return 0

    def long_runs(self, least: int, repeats: int) -> np.ndarray:
        """(start, end, period) of the runs with at least ``least`` words and ``repeats`` periods, by start and period."""
        length = self.runs[:, 1] - self.runs[:, 0]
        kept = self.runs[length >= np.maximum(least, repeats * self.runs[:, 2])]
        return kept[np.lexsort((kept[:, 2], kept[:, 0]))]


def _strings(data: np.ndarray, lengths: np.ndarray) -> pa.Array:
    offsets = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int64)
    return pa.Array.from_buffers(pa.large_string(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def collapse_slice(data: np.ndarray, offsets: np.ndarray, least: int, repeats: int) -> tuple[pa.Array, pa.Array]:
    """The runs of some consecutive texts, and the texts with every run cut to its first period."""
    starts, ends, counts = words(data, offsets)
    n, texts = len(starts), len(counts)
    text = np.repeat(np.arange(texts), counts)
    # A mark of its own after each text keeps runs from crossing into the next one.
    stream = np.empty(n + texts, np.uint64)
    place = np.arange(n) + text
    marks = np.cumsum(counts) + np.arange(texts)
    stream[place], stream[marks] = span_hashes(data, starts, ends), np.arange(1, texts + 1, dtype=np.uint64)
    catcher = SquareCatcher()
    catcher.append(stream, longest=int(counts.max(initial=0)))
    runs = catcher.long_runs(least, repeats)

    owner = np.searchsorted(marks, runs[:, 0])
    first = marks - counts
    per_text = np.concatenate([[0], np.cumsum(np.bincount(owner, minlength=texts))]).astype(np.int32)
    listed = pa.ListArray.from_arrays(pa.array(per_text), pa.StructArray.from_arrays(
        [pa.array(runs[:, 0] - first[owner]), pa.array(runs[:, 1] - runs[:, 0]), pa.array(runs[:, 2])], ["start", "length", "period"]))

    repeated = np.zeros(n + texts + 1, np.int64)
    np.add.at(repeated, runs[:, 0] + runs[:, 2], 1)
    np.add.at(repeated, runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(repeated)[place] == 0)
    # A kept word takes the white space byte after it along, unless it is the last of its text.
    more = np.append(text[kept][1:] == text[kept][:-1], False)[:len(kept)]
    stops = ends[kept] + more
    edge = np.zeros(len(data) + 1, np.int8)
    edge[starts[kept]] += 1
    np.add.at(edge, stops, -1)
    out = data.copy()
    out[ends[kept][more]] = 0x20
    return listed, _strings(out[np.cumsum(edge[:-1], dtype=np.int8) > 0],
                            np.bincount(text[kept], weights=stops - starts[kept], minlength=texts))


def find_runs(docs: DataFrame, least: int = 6, repeats: int = 4, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, runs and collapsed.

    Words are what stands between white space, compared as they are. A run is a
    stretch of at least ``least`` words and ``repeats`` (four or more) times its smallest
    period that no neighbouring word continues; ``runs`` lists start (word number from 0),
    length and period, by start and then period. ``collapsed`` is the text's words, joined by one
    space, without those that a run holds after its first period. A null, empty or
    blank text has no runs and collapses to an empty one. Repeated rows are
    treated alike, other columns are ignored, and an empty table gives no rows.
    """
    if repeats < 4:
        raise ValueError("catchers find every run of four periods or more, not shorter ones")
    ship(docs.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                runs, collapsed = collapse_slice(data, offsets, least, repeats)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), runs, collapsed.cast(pa.string())],
                                                 [id_col, "runs", "collapsed"])

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col), F.col(text_col)).mapInArrow(collapse, f"`{id_col}` {kind}, runs {RUNS}, collapsed string")
