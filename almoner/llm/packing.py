"""Packing tokenized documents into fixed windows with little padding.

Documents are encoded with an end token and cut into whole windows plus one
remainder, so every token lies in exactly one piece. How the remainders share
windows is planned on their histogram alone: remainders fall into length classes,
one for each length where they are short and wider ones beyond. Combinations of two or
three classes that fill a window are the columns of a matrix, and non-negative least
squares finds how often to repeat each one. Rounded-down repeats are taken as they are;
what they leave over, and all short pieces, are packed greedily, longest first. The plan
has a size bound by the number of classes, whatever the number of documents.

Pieces are numbered by length as they are written. Sorted by length, they then have places
that follow from the plan and the histogram alone, offsets included, so the tokens
themselves are never shuffled.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm.bytetext import slices, span_hashes
from almoner.llm.piece_cache import solid_pieces, worker_cache
from almoner.llm.shipping import ship


def cut_documents(docs: DataFrame, definition: str, window: int, end_id: int, keep_ids: bool,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Pieces of at most ``window`` tokens of every document, in order:
    id, start, length, checksum of the ids, the document's tokens, with ``keep_ids``
    the ids themselves, and the number of the piece among those of its length in its part of the table."""
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache = worker_cache(shared.value)
        part, numbers = TaskContext.get().partitionId(), np.zeros(window + 1, np.int64)
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                starts, ends, per_text = solid_pieces(data, offsets)
                # The tokenizer lower-cases, so spellings share an entry, except where special tokens may occur.
                hashes = span_hashes(data, starts, ends, lower=b"<|" not in data.tobytes())
                at, length = cache.spans(hashes, data, starts, ends)
                ids = cache.ids(at, length).astype("<u4")
                total = np.append(0, np.cumsum(length, dtype=np.int64))
                last = np.cumsum(per_text)
                rows = []
                for k, (a, b) in enumerate(zip(total[last - per_text].tolist(), total[last].tolist())):
                    own = np.append(ids[a:b], np.uint32(end_id))
                    rows += [(i + k, s, own[s:s + window], len(own)) for s in range(0, len(own), window)]
                row, start, parts, tokens = zip(*rows)
                columns = [batch.column(0).take(pa.array(row)), pa.array(start, pa.int64()),
                           pa.array([len(p) for p in parts], pa.int64()),
                           pa.array([zlib.crc32(p.tobytes()) for p in parts], pa.int64()), pa.array(tokens, pa.int64())]
                names = ["id", "start", "length", "ids_crc32", "doc_tokens"]
                number = []
                for p in parts:
                    number.append(numbers[len(p)])
                    numbers[len(p)] += 1
                columns, names = [*columns, pa.array([part] * len(parts), pa.int32()), pa.array(number, pa.int64())], [*names, "part", "number"]
                if keep_ids:
                    columns, names = [*columns, pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32()))], [*names, "ids"]
                yield pa.RecordBatch.from_arrays(columns, names)

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(cut, f"id {kind}, start long, length long, ids_crc32 long, doc_tokens long, part int, number long"
                             + (", ids array<int>" if keep_ids else "")))


def class_sizes(window: int) -> np.ndarray:
    """The longest piece of each length class, ascending: every length below a 32nd of the
    window, steps of a 512th up to an eighth, and of a 256th up to the whole window."""
    unit = max(1, -(-window // 256))
    short = np.arange(1, min(8 * unit, window))
    middle = np.arange(8 * unit, min(32 * unit, window), max(1, unit // 2))
    return np.concatenate([short, middle, np.arange(32 * unit, window, unit), [window]]).astype(np.int64)


def combinations(sizes: np.ndarray, window: int) -> np.ndarray:
    """Ways to fill a window with two or three classes of at least a 32nd of it, as rows of class counts."""
    unit = max(1, -(-window // 256))
    whole = [k for k in range(8 * unit, window, unit)]
    found = {(a, window - a) for a in whole if 2 * a <= window and window - a >= 8 * unit}
    found |= {(a, b, window - a - b) for a in whole for b in whole if a <= b <= window - a - b}
    counts = np.zeros((len(found), len(sizes)))
    for row, lengths in enumerate(sorted(found)):
        np.add.at(counts[row], np.searchsorted(sizes, lengths), 1)
    return counts


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that brings a @ x closest to b, by the active-set method: let in
    the column that helps most, solve for the columns let in, and step back
    to the border when a value would turn negative."""
    x, free = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[free] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= 1e-9 * max(1.0, np.abs(b).max()):
            break
        free[best] = True
        while free.any():
            solved = np.zeros_like(x)
            solved[free] = np.linalg.lstsq(a[:, free], b, rcond=None)[0]
            low = free & (solved <= 1e-12)
            if not low.any():
                x = solved
                break
            step = np.min(x[low] / np.maximum(x[low] - solved[low], 1e-300))
            x += step * (solved - x)
            free &= x > 1e-12
            x[~free] = 0
    return x


def plan_windows(pieces: np.ndarray, sizes: np.ndarray) -> list[tuple[np.ndarray, int]]:
    """Windows of the last size for ``pieces[c]`` pieces of each class c, as (count of
    each class in a window, repeats). Every piece is planned exactly once."""
    left, window = pieces.astype(np.int64).copy(), int(sizes[-1])
    plan = []

    def take(filled: np.ndarray, most: int) -> None:
        used = filled > 0
        repeats = min(most, int((left[used] // filled[used]).min()))
        if repeats > 0:
            left[used] -= repeats * filled[used]
            plan.append((filled, repeats))

    whole = np.zeros(len(sizes), np.int64)
    whole[-1] = 1
    take(whole, int(left[-1]))
    fills = combinations(sizes, window)
    if len(fills) and left.any():
        repeats = nonnegative_least_squares(fills.T, np.where(fills.any(axis=0), left, 0).astype(float))
        for k in np.argsort(-repeats, kind="stable")[:np.count_nonzero(repeats)]:
            take(fills[k].astype(np.int64), int(repeats[k] + 1e-6))
    while left.any():
        filled, room = np.zeros(len(sizes), np.int64), window
        while len(fits := np.flatnonzero((sizes <= room) & (left > filled))):
            c = int(fits[-1])
            n = min(room // int(sizes[c]), int(left[c] - filled[c]))
            filled[c] += n
            room -= n * int(sizes[c])
        take(filled, int(left.max()))
    return plan


class Places:
    """Where each piece goes, for pieces ranked by length over the whole table.

    ``pieces[n]`` is the number of pieces of length n. Each class that a planned window
    holds takes the next ranks of its class, as many at a time as a window holds of it."""

    def __init__(self, pieces: np.ndarray) -> None:
        lengths = np.arange(len(pieces))
        self.ranks = np.concatenate([[0], np.cumsum(pieces)])  # rank of the first piece of each length
        self.tokens = np.concatenate([[0], np.cumsum(pieces * lengths)])  # tokens of all shorter pieces
        sizes = class_sizes(len(pieces) - 1)
        next_rank = self.ranks[np.concatenate([[0], sizes[:-1]]) + 1].copy()
        by_class = self.ranks[sizes + 1] - next_rank
        rows, sequence = [], 0
        for filled, repeats in plan_windows(by_class, sizes):
            before = -1
            for c in np.flatnonzero(filled)[::-1]:
                rows.append((next_rank[c], filled[c], sequence, before))
                before = len(rows) - 1
                next_rank[c] += filled[c] * repeats
            sequence += repeats
        table = np.array(rows, np.int64).reshape(-1, 4)
        self.first, self.each, self.sequence, self.before = table.T
        self.order = np.argsort(self.first)

    def _tokens_before(self, rank: np.ndarray) -> np.ndarray:
        length = np.searchsorted(self.ranks, rank, "right") - 1
        return self.tokens[length] + (rank - self.ranks[length]) * length

    def find(self, length: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of pieces given by length and by number among those of their length."""
        rank = self.ranks[length] + number
        at = self.order[np.searchsorted(self.first[self.order], rank, "right") - 1]
        repeat = (rank - self.first[at]) // self.each[at]
        offset = self._tokens_before(rank) - self._tokens_before(self.first[at] + repeat * self.each[at])
        sequence, at = self.sequence[at] + repeat, self.before[at]
        while (more := np.flatnonzero(at >= 0)).size:  # the classes that lie before this one in the window
            start = self.first[at[more]] + repeat[more] * self.each[at[more]]
            offset[more] += self._tokens_before(start + self.each[at[more]]) - self._tokens_before(start)
            at[more] = self.before[at[more]]
        return sequence, offset


def pack(docs: DataFrame, definition: str, window: int = 2048, end_id: int = 1, keep_ids: bool = True,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: id, start, length, ids_crc32, doc_tokens,
    [ids,] sequence_id and offset, where pieces of a sequence lie without gaps.

    ``definition`` is the JSON text of a tokenizer that drops white space and
    lower-cases; ``end_id`` follows every document. A null or empty text is
    its end token alone; repeated rows are packed each; other columns are
    ignored; an empty table gives no rows. Rows come in the order of the documents, not of
    the sequences.
    """
    spark = docs.sparkSession
    ship(spark)
    pieces = pin(cut_documents(docs, definition, window, end_id, keep_ids, id_col, text_col))
    counts = pin(pieces.groupBy("length", "part").agg(F.count("*").alias("n")))
    by_length = np.zeros(window + 1, np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():  # at most one row for each length
        by_length[row.length] = row.n
    places = spark.sparkContext.broadcast(Places(by_length))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    firsts = pin(counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first")))

    def place(length: pa.Array, number: pa.Array) -> pa.Array:
        sequence, offset = places.value.find(length.to_numpy(), number.to_numpy(zero_copy_only=False))
        return pa.StructArray.from_arrays([pa.array(sequence), pa.array(offset)], ["sequence_id", "offset"])

    # The table of first numbers is small beside the pieces; Spark broadcasts it where its size allows.
    placed = pieces.join(firsts, ["length", "part"]).withColumn(
        "place", F.arrow_udf(place, "struct<sequence_id:bigint,offset:bigint>")("length", F.col("first") + F.col("number")))
    return placed.select(F.col("id").alias(id_col), "start", "length", "ids_crc32", "doc_tokens", *(["ids"] if keep_ids else []), "place.*")
