"""Scoring texts by prediction by partial matching, beside a word-count base.

The model is a trie of byte contexts: how often each byte followed each
context of up to five bytes in the training texts. A byte is predicted from
the longest context seen; where it never followed that context, the model pays
for an escape (half a count for each distinct byte seen), drops the context's
first byte and goes on, leaving out the bytes that the longer context had
ruled out. The base score is that of single words with
add-one smoothing.

All counts come from one pass over the training texts, summed by a shuffle.
The trie holds every string of the training texts, so it is dealt over the
cluster by the last bytes of the context: each task has all strings of its
contexts, and the few short strings that all contexts share are broadcast.
Every distinct string of the texts to score is scored there once. Texts then
look up words and strings in two ways: frequent ones in a broadcast table of
fixed size, and the others by a join, which frequent ones can no longer skew.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm.bytetext import LOWER, slices, span_hashes, sums_by_text, words
from almoner.llm.shipping import ship

ORDER = 5
START, END = 0xFE, 0xFF  # bytes that UTF-8 never uses
SHORT = 3  # bytes of the longest strings that every task has
TASK_STRINGS = 500_000
FREQUENT_STRINGS = 1 << 20
FREQUENT_WORDS = 1 << 18
END_WORD = 1


def context_keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte of each text, and its end, with the bytes before it as one number."""
    n = len(offsets) - 1
    padded = np.full(len(data) + (ORDER + 1) * n, START, np.uint64)
    text = np.repeat(np.arange(n), np.diff(offsets))
    padded[np.arange(len(data)) + (ORDER + 1) * text + ORDER] = LOWER[data]
    padded[offsets[1:] + (ORDER + 1) * np.arange(1, n + 1) - 1] = END
    keys = padded[ORDER:].copy()
    for k in range(1, ORDER + 1):
        keys |= padded[ORDER - k:len(padded) - k] << np.uint64(8 * k)
    return keys[padded[ORDER:] != START]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    found: dict[int, list] = {0: [], 1: []}

    def summed(kind: int) -> None:
        keys, counts = (np.concatenate(x) for x in zip(*found[kind]))
        keys, which = np.unique(keys, return_inverse=True)
        found[kind] = [(keys, np.bincount(which, counts).astype(np.int64))]

    for batch in batches:
        for i, j, data, offsets in slices(batch.column(0), 1 << 20):
            starts, ends, _ = words(data, offsets)
            found[0].append(np.unique(context_keys(data, offsets), return_counts=True))
            found[1].append(np.unique(span_hashes(data, starts, ends, lower=True), return_counts=True))
            found[1].append((np.array([END_WORD], np.uint64), np.array([j - i])))
            if len(found[0]) > 8:
                summed(0), summed(1)
    for kind in (0, 1):
        if found[kind]:
            summed(kind)
            keys, counts = found[kind][0]
            for first in range(0, len(keys), 100_000):
                part = slice(first, first + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(keys[part]), kind, np.int8)), pa.array(keys[part].view(np.int64)),
                                                  pa.array(counts[part])], ["kind", "key", "n"])


class Trie:
    """Probabilities of bytes after contexts. ``keys`` are strings of ORDER + 1
    bytes as numbers, ``counts`` how often each occurred. If they are only those
    of some contexts of SHORT bytes, ``short`` has the keys and counts of all
    strings of SHORT bytes."""

    def __init__(self, keys: np.ndarray, counts: np.ndarray, short: tuple[np.ndarray, np.ndarray] | None = None):
        self.levels = []  # for contexts of 0, 1, ... bytes: strings, their counts, contexts, and each context's (sum, distinct)
        for order in range(ORDER + 1):
            longer, times = short if short and order < SHORT else (keys, counts)
            strings, which = np.unique(longer & np.uint64((1 << (8 * (order + 1))) - 1), return_inverse=True)
            seen = np.bincount(which, times, len(strings))
            contexts, of = np.unique(strings >> np.uint64(8), return_inverse=True)
            self.levels.append([strings, seen, contexts, np.bincount(of, seen, len(contexts)), np.bincount(of, minlength=len(contexts)).astype(float)])
        for order in range(ORDER, 0, -1):  # what is left of the next shorter context without the bytes seen after this one
            strings, _, contexts, _, distinct = self.levels[order]
            shorter = self.levels[order - 1]
            taken = shorter[1][np.searchsorted(shorter[0], strings & np.uint64((1 << (8 * order)) - 1))]
            of = np.searchsorted(contexts, strings >> np.uint64(8))
            parent = np.searchsorted(shorter[2], contexts & np.uint64((1 << (8 * (order - 1))) - 1))
            self.levels[order] += [shorter[3][parent] - np.bincount(of, taken, len(contexts)), shorter[4][parent] - distinct]

    @staticmethod
    def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at = np.minimum(np.searchsorted(table, keys), max(len(table) - 1, 0))
        return at, table[at] == keys if len(table) else np.zeros(len(keys), bool)

    def log10(self, keys: np.ndarray) -> np.ndarray:
        """log10 of the probability of each string's last byte after the bytes before it."""
        result, open_ = np.zeros(len(keys)), np.ones(len(keys), bool)
        total, distinct = np.full(len(keys), -1.0), np.zeros(len(keys))  # after exclusion; -1: nothing excluded yet
        for order in range(ORDER, -1, -1):
            strings, seen, contexts, sums, kinds, *left = self.levels[order]
            own = keys & np.uint64((1 << (8 * (order + 1))) - 1)
            context, known = self._find(contexts, own >> np.uint64(8))
            string, hit = self._find(strings, own)
            if not len(contexts):
                continue
            fresh = total < 0
            n, d = np.where(fresh, sums[context], total), np.where(fresh, kinds[context], distinct)
            use = open_ & known
            found = use & hit
            result[found] += np.log10((seen[string[found]] - 0.5) / n[found])
            open_ &= ~found
            escape = use & ~hit & (n > 0)
            result[escape] += np.log10(d[escape] / (2 * n[escape]))
            if left:
                total, distinct = np.where(known, left[0][context], total), np.where(known, left[1][context], distinct)
        unseen = 256 - len(self.levels[0][0])
        result[open_] -= np.log10(max(1, unseen))
        return result


class Slots:
    """Finds keys in a sorted table. Most have a slot to themselves, where one look is enough; only those that share one are searched for."""

    def __init__(self, table: np.ndarray):
        self.table = table
        bits = (4 * len(table) + 1).bit_length()
        self.shift = np.uint64(64 - bits)
        self.at = np.full(1 << bits, -1, np.int32)
        self.at[self._slot(table)] = np.arange(len(table))

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15)) >> self.shift

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each key's place in the table, and whether it is there."""
        if not len(self.table):
            return np.zeros(len(keys), np.int32), np.zeros(len(keys), bool)
        at = self.at[self._slot(keys)]
        known = self.table[at] == keys
        shared = np.flatnonzero(~known & (at >= 0))
        at[shared], known[shared] = Trie._find(self.table, keys[shared])
        return at, known


def _string_scores(counts: DataFrame, uses: DataFrame) -> DataFrame:
    """(key, n, value) for each string of ``uses`` (key, n): log10 of its
    probability by all strings of ``counts`` (key, n)."""
    spark = counts.sparkSession
    short = (counts.groupBy(F.col("key").bitwiseAND((1 << (8 * SHORT)) - 1).alias("key")).agg(F.sum("n").alias("n"))
             .toArrow())  # at most 256 ** SHORT, however many texts there are
    shared = spark.sparkContext.broadcast((short.column("key").to_numpy().view(np.uint64), short.column("n").to_numpy()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = [[column.to_numpy(zero_copy_only=False) for column in batch.columns] for batch in batches]
        keys, n, used = map(np.concatenate, zip(*columns)) if columns else [np.zeros(0, bool)] * 3
        if used.any():
            strings = keys.view(np.uint64)
            value = Trie(strings[~used], n[~used], shared.value).log10(strings[used])
            for first in range(0, len(value), 100_000):
                part = slice(first, first + 100_000)
                yield pa.RecordBatch.from_arrays([pa.array(keys[used][part]), pa.array(n[used][part]), pa.array(value[part])], ["key", "n", "value"])

    strings = counts.select("key", "n", F.lit(False).alias("used")).union(uses.select("key", "n", F.lit(True)))
    tasks = max(spark.sparkContext.defaultParallelism, strings.count() // TASK_STRINGS + 1)
    context = F.shiftright("key", 8).bitwiseAND((1 << (8 * SHORT)) - 1)
    return strings.repartition(tasks, context).mapInArrow(score, "key long, n long, value double")


def _most_frequent(rows: DataFrame, room: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Keys and values of all ``rows`` (key, n, value) with at least the n that
    leaves no more than ``room`` of them, sorted by key, and that n (0 if all fit)."""
    least = 0
    if rows.count() > room:
        by_count = rows.groupBy("n").agg(F.count("*").alias("keys")).toArrow().to_pandas().sort_values("n", ascending=False)
        fits = by_count[by_count["keys"].cumsum() <= room]
        least = int(fits["n"].min()) if len(fits) else int(by_count["n"].max()) + 1
    table = rows.filter(F.col("n") >= least).select("key", "value").toArrow()
    keys = table.column("key").to_numpy().view(np.uint64)
    order = np.argsort(keys)
    return keys[order], table.column("value").to_numpy()[order], least


def score_texts(docs: DataFrame, training: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_tokens (words and one end), n_known
    (tokens that occur in training), train_tokens, base_score and score, both
    log10 probabilities of the lower-cased text.

    A null text counts as empty, in ``training`` too; repeated rows are scored
    and counted each; other columns are ignored. Without training texts every
    token is unknown and every byte as likely as any other.
    """
    spark = docs.sparkSession
    ship(spark)
    counted = lambda texts: pin(texts.select(F.col(text_col).alias("text")).mapInArrow(_count, "kind byte, key long, n long")
                                .groupBy("kind", "key").agg(F.sum("n").alias("n")))
    counts = counted(training)
    sums = counts.filter("kind = 1").agg(F.sum("n").alias("n"), F.count("*").alias("kinds")).first()
    tokens, kinds = sums.n or 0, sums.kinds
    all_words = counts.filter("kind = 1").select("key", "n", F.log10(F.col("n") + 1).alias("value"))
    all_strings = pin(_string_scores(counts.filter("kind = 0").select("key", "n"), counted(docs).filter("kind = 0").select("key", "n")))
    *frequent_words, least_word = _most_frequent(all_words, FREQUENT_WORDS)
    *frequent_strings, least_string = _most_frequent(all_strings, FREQUENT_STRINGS)
    shared = spark.sparkContext.broadcast((frequent_words, frequent_strings))

    def looked_up(slots: Slots, found: np.ndarray, keys: np.ndarray, per_text: np.ndarray, complete: bool) -> tuple:
        """Each text's number of keys in the table, the sum of their values, and its other keys unless the table has all there are."""
        at, known = slots.find(keys)
        values = np.where(known, found[at], 0.0) if len(found) else np.zeros(len(keys))
        rare = ~known if not complete else np.zeros(len(keys), bool)
        ends = np.append(0, np.cumsum(sums_by_text(rare.astype(np.int64), per_text)))
        return (pa.array(sums_by_text(known.astype(np.int64), per_text)), pa.array(sums_by_text(values, per_text)),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[rare].view(np.int64))))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_words, frequent_strings = ((Slots(keys), values) for keys, values in shared.value)
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for i, j, data, offsets in slices(batch.column(1)):
                starts, ends, per_text = words(data, offsets)
                hashes = np.insert(span_hashes(data, starts, ends, lower=True), np.cumsum(per_text), np.uint64(END_WORD))
                known, logs, rare_words = looked_up(*frequent_words, hashes, per_text + 1, not least_word)
                _, value, rare_strings = looked_up(*frequent_strings, context_keys(data, offsets), np.diff(offsets) + 1, not least_string)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.arange(row, row + j - i)), batch.column(0).slice(i, j - i), pa.array(per_text.astype(np.int64) + 1),
                     known, logs, value, rare_words, rare_strings],
                    ["row", "id", "n_tokens", "n_known", "logs", "score", "rare_words", "rare_strings"])
                row += j - i

    kind = docs.schema[id_col].dataType.simpleString()
    scored = pin(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(
        score, f"row long, id {kind}, n_tokens long, n_known long, logs double, score double, rare_words array<long>, rare_strings array<long>"))

    def rare(column: str, table: DataFrame, least: int) -> DataFrame:
        return (scored.select("row", F.explode(column).alias("key")).join(table.filter(F.col("n") < least).select("key", "value"), "key")
                .groupBy("row").agg(F.count("*").alias(f"{column}_known"), F.sum("value").alias(f"{column}_logs")))

    each = float(np.log10(tokens + kinds + 1))
    sum_of = lambda column, more: F.col(column) + F.coalesce(more, F.lit(0))
    return (scored.join(rare("rare_words", all_words, least_word), "row", "left")
            .join(rare("rare_strings", all_strings, least_string), "row", "left").select(
                F.col("id").alias(id_col), "n_tokens", sum_of("n_known", "rare_words_known").alias("n_known"),
                F.lit(tokens).cast("long").alias("train_tokens"),
                (sum_of("logs", "rare_words_logs") - F.col("n_tokens") * each).alias("base_score"),
                sum_of("score", "rare_strings_logs").alias("score")))
