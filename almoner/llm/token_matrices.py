"""Token ids of a corpus as packed rows of fixed width, ready to be read as a matrix.

Documents are encoded and cut into pieces no longer than a row. Each task
packs the pieces of its own documents, some thousands of rows at a time, so
nothing is shuffled: longest piece first, each into the fullest row that still
has room. A segment tree over the possible free places finds that row in a
fixed number of steps. Every row comes with the cumulative lengths of its
segments and with positions that start anew in each, so that attention can
stay within documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from almoner.llm.packing import cut_documents
from almoner.llm.shipping import ship

GROUP_TOKENS = 1 << 22


class FreeRoom:
    """Rows by their free places: a segment tree whose leaves are 0, 1, ... free places."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.open = [0] * (2 * self.leaves)  # rows below each tree node
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def add(self, row: int, free: int) -> None:
        self.rows[free].append(row)
        node = self.leaves + free
        while node:
            self.open[node] += 1
            node >>= 1

    def take_tightest(self, length: int) -> tuple[int, int] | None:
        """(row, free places) of a row with the least room that is at least ``length``."""
        node = self.leaves + length
        while not self.open[node]:
            while node & 1:  # a right child: go up until there is a larger neighbour
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node if self.open[2 * node] else 2 * node + 1
        free = node - self.leaves
        while node:
            self.open[node] -= 1
            node >>= 1
        return self.rows[free].pop(), free


def best_fit(lengths: np.ndarray, width: int) -> list[list[int]]:
    """Items in each row, packed longest first into the tightest row that fits."""
    room, rows = FreeRoom(width), []
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        found = room.take_tightest(length)
        if found is None:
            found = len(rows), width
            rows.append([])
        rows[found[0]].append(item)
        room.add(found[0], found[1] - length)
    return rows


def token_matrices(docs: DataFrame, definition: str, end_id: int, width: int = 2048, pad_id: int = 0,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per matrix row: row_id, length, ids and positions (``width``
    little-endian unsigned 32-bit and 16-bit numbers), segment_ends (0 and the
    cumulative segment lengths), and each segment's doc_ids and doc_starts.

    ``definition`` is the JSON text of a tokenizer that drops white space and
    lower-cases; ``end_id`` follows every document. A null or empty text is its
    end token alone; repeated rows are written each; other columns are
    ignored; an empty table gives no rows.
    """
    ship(docs.sparkSession)
    pieces = cut_documents(docs, definition, width, end_id, True, id_col, text_col)
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        next_row, held, tokens = TaskContext.get().partitionId() << 40, [], 0

        def packed(table: pa.Table) -> pa.RecordBatch:
            lists = table.column("ids").combine_chunks()
            ids, bounds = lists.flatten().to_numpy(), lists.offsets.to_numpy() - lists.offsets[0].as_py()
            lengths = np.diff(bounds)
            rows = best_fit(lengths, width)
            matrix = np.full((len(rows), width), pad_id, "<u4")
            positions = np.zeros((len(rows), width), "<u2")
            ends = []
            for k, items in enumerate(rows):
                ends.append([0, *np.cumsum(lengths[items]).tolist()])
                for item, at in zip(items, ends[-1]):
                    matrix[k, at:at + lengths[item]] = ids[bounds[item]:bounds[item + 1]]
                    positions[k, at:at + lengths[item]] = np.arange(lengths[item])
            order = pa.array([item for items in rows for item in items])
            splits = pa.array(np.append(0, np.cumsum([len(items) for items in rows])), pa.int32())
            return pa.RecordBatch.from_arrays([
                pa.array(np.arange(next_row, next_row + len(rows))), pa.array([e[-1] for e in ends], pa.int32()),
                pa.array([r.tobytes() for r in matrix], pa.binary()), pa.array([r.tobytes() for r in positions], pa.binary()),
                pa.array(ends, pa.list_(pa.int32())),
                pa.ListArray.from_arrays(splits, table.column("id").combine_chunks().take(order)),
                pa.ListArray.from_arrays(splits, table.column("start").combine_chunks().take(order))],
                ["row_id", "length", "ids", "positions", "segment_ends", "doc_ids", "doc_starts"])

        for batch in batches:
            held.append(batch)
            tokens += len(batch.column("ids").flatten())
            if tokens >= GROUP_TOKENS:
                out = packed(pa.Table.from_batches(held))
                next_row, held, tokens = next_row + len(out), [], 0
                yield out
        if tokens:
            yield packed(pa.Table.from_batches(held))

    return pieces.select("id", "start", "ids").mapInArrow(
        write, "row_id long, length int, ids binary, positions binary, segment_ends array<int>, "
               f"doc_ids array<{kind}>, doc_starts array<long>")
