"""Hard negatives: rows of another label that score high, but well below an anchor's positives.

Rows are sorted by length into buckets. A bucket holds its rows' directions as one sorted
list for each coordinate. A search that needs a score of at least ``low`` needs a cosine of
at least ``low / (own length x longest row)`` there; where that is above 1, the bucket is
passed over. Otherwise the cosine bounds every coordinate of a row's direction to a range
around the anchor's own. The ranges of the anchor's largest coordinates are looked up in the
sorted lists and intersected, and only rows inside all of them are scored.

Searches first see the bucket of the longest rows. What they find there raises ``low`` for
all others. Buckets and searches meet in a sorted stream, so a task holds one bucket at a
time, whatever the size of the table. Scores are whole numbers and exact, and so are the
results.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.functions.ranking import sorted_rank
from almoner.llm.shipping import ship

BUCKET_ROWS = 4096
MOST_TASKS = 10_000
FOCUS = 3
LEAST, MOST = -(2**63), 2**63 - 1
SLACK = 1e-5  # more than the rounding of coordinates held in single precision


class Bucket:
    """Rows of similar length, with each coordinate of their directions as a sorted list."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        self.ids, self.labels, self.vectors = ids, labels, vectors
        # Products below 2^53 are exact in doubles, which multiply much faster than whole numbers.
        self.largest = float(np.abs(vectors.astype(np.float64)).max(initial=0))
        self.as_double = vectors.astype(np.float64)
        lengths = np.sqrt((self.as_double ** 2).sum(axis=1))
        self.longest = float(lengths.max(initial=0))
        self.directions = (self.as_double / np.maximum(lengths, 1e-300)[:, None]).astype(np.float32).T.copy()
        self.order = np.argsort(self.directions, axis=1, kind="stable")
        self.sorted = np.take_along_axis(self.directions, self.order, axis=1)

    def candidates(self, vector: np.ndarray, low: int) -> np.ndarray | None:
        """Rows that may score ``low`` or more with ``vector``; None for all."""
        if low <= 0:
            return None
        own = float(np.sqrt((vector.astype(np.float64) ** 2).sum()))
        cosine = low / (own * self.longest) if own * self.longest else np.inf
        if cosine > 1 + SLACK:
            return np.zeros(0, np.int64)
        spread = np.arccos(min(cosine, 1.0))
        direction = vector / own
        focus = np.argsort(-np.abs(direction), kind="stable")[:FOCUS]
        angle = np.arccos(np.clip(direction[focus], -1, 1))
        least = np.cos(np.minimum(np.pi, angle + spread)) - SLACK
        most = np.cos(np.maximum(0, angle - spread)) + SLACK
        edges = [(int(np.searchsorted(self.sorted[c], a, "left")), int(np.searchsorted(self.sorted[c], b, "right")))
                 for c, a, b in zip(focus, least, most)]
        first = min(range(len(edges)), key=lambda k: edges[k][1] - edges[k][0])
        rows = self.order[focus[first], slice(*edges[first])]
        for k, c in enumerate(focus):
            if k != first:
                values = self.directions[c, rows]
                rows = rows[(values >= least[k]) & (values <= most[k])]
        return rows

    def scores(self, vector: np.ndarray, low: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and scores of at least all rows that score ``low`` or more with ``vector``."""
        rows = self.candidates(vector, low)
        every = rows is None or 4 * len(rows) > len(self.ids)  # picking out so many rows costs more than scoring the rest
        rows = np.arange(len(self.ids)) if every else rows
        if self.largest * np.abs(vector.astype(np.float64)).max(initial=0) * max(1, len(vector)) < 2**53:
            table = self.as_double if every else self.as_double[rows]
            return rows, (table @ vector.astype(np.float64)).astype(np.int64)
        return rows, self.vectors[rows] @ vector

    def best(self, anchor: int, label: int, vector: np.ndarray, lows: np.ndarray, highs: np.ndarray, same: bool,
             count: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each pair of bounds, ids and scores of the first ``count`` other rows of the same, or of another, label within them."""
        rows, scores = self.scores(vector, int(lows.min()))
        fitting = np.flatnonzero(((self.labels[rows] == label) == same) & (self.ids[rows] != anchor) & (scores >= lows.min()))
        ids, scores = self.ids[rows[fitting]], scores[fitting]
        for low, high in zip(lows, highs):
            inside = np.flatnonzero((scores >= low) & (scores <= high))
            if len(inside) > count:
                own = scores[inside]
                inside = inside[own >= np.partition(own, -count)[-count]]
            inside = inside[np.lexsort((ids[inside], -scores[inside]))[:count]]
            yield ids[inside], scores[inside]


_COLUMNS = ("bucket", "anchor", "goal", "label", "low", "high", "vector")
_FOUND = "anchor long, goal long, id long, score long"


def _walk(batches: Iterator[pa.RecordBatch], same: bool, count: int) -> Iterator[pa.RecordBatch]:
    """A stream of buckets, each as its rows (anchor null, goal the row's id) and then the searches that visit it."""
    at, parts, bucket = None, [], None
    for batch in batches:
        numbers, anchors, goals, labels, lows, highs = (batch.column(k).fill_null(0).to_numpy() for k in range(6))
        vectors = batch.column(6).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
        is_row = np.asarray(batch.column(1).is_null())
        found = []
        for number in np.unique(numbers):
            here = numbers == number
            if number != at:
                at, parts, bucket = number, [], None
            if (here & is_row).any():
                parts.append((goals[here & is_row], labels[here & is_row], vectors[here & is_row]))
            visits = np.flatnonzero(here & ~is_row) if parts else np.zeros(0, np.int64)
            for own in np.split(visits, np.flatnonzero(np.diff(anchors[visits])) + 1) if len(visits) else []:
                bucket = bucket or Bucket(*map(np.concatenate, zip(*parts)))
                anchor, label = int(anchors[own[0]]), int(labels[own[0]])
                for k, (ids, scores) in zip(own, bucket.best(anchor, label, vectors[own[0]], lows[own], highs[own], same, count)):
                    found.append(np.stack([np.full(len(ids), anchor), np.full(len(ids), goals[k]), ids, scores]))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(found, axis=1)], ["anchor", "goal", "id", "score"])


def _nearest(buckets: DataFrame, last: int, searches: DataFrame, same: bool, count: int) -> DataFrame:
    """(anchor, goal, id, score, rank): each search's first ``count`` rows of all buckets, numbered 0 to ``last``."""
    rows = buckets.select("bucket", F.lit(None).cast("long").alias("anchor"), F.col("id").alias("goal"), "label",
                          F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), "vector")

    def visit(rows: DataFrame, searches: DataFrame, parts: int) -> DataFrame:
        stream = rows.unionByName(searches.select(*_COLUMNS))
        return pin(stream.repartition(parts, "bucket").sortWithinPartitions("bucket", F.asc_nulls_first("anchor"))
                   .mapInArrow(lambda batches: _walk(batches, same, count), _FOUND))

    found = visit(rows.filter("bucket = 0"), searches.withColumn("bucket", F.lit(0).cast("long")), 1)
    if last:
        known = found.groupBy("anchor", "goal").agg(F.when(F.count("*") >= count, F.min("score")).alias("known"))
        others = (searches.join(known, ["anchor", "goal"], "left").withColumn("low", F.greatest("low", "known"))
                  .withColumn("bucket", F.explode(F.sequence(F.lit(1), F.lit(last)).cast("array<long>"))))
        found = found.union(visit(rows.filter("bucket > 0"), others, min(last, MOST_TASKS)))
    order = Window.partitionBy("anchor", "goal").orderBy(F.desc("score"), "id")
    return pin(found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= count))


def hard_negatives(rows: DataFrame, is_anchor: Callable[[Column], Column], positives: int = 5, negatives: int = 3,
                   least_percent: int = 50, most_percent: int = 95, scale: int = 256, id_col: str = "vec_id",
                   label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    Components become whole numbers, floor(``scale`` x component), and a score is the
    product of two such vectors. Anchors are the rows whose id ``is_anchor`` accepts. An
    anchor's positives are its ``positives`` highest-scoring other rows of its label; for
    each of them, the ``negatives`` highest-scoring rows of other labels are returned
    whose score lies between the two percentages of the positive's. Ties go to smaller
    ids. A positive with a negative score has no negatives.

    Rows with a null id, label or vector, a null or non-finite component, or another
    number of components than most take no part. Rows that repeat an id count
    once, with their smallest label and vector. Other columns are ignored; an empty table
    gives no rows. Ids and labels are whole numbers.
    """
    spark = rows.sparkSession
    ship(spark)
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long"))
    usable = (rows.filter(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & finite)
              .groupBy(F.col(id_col).cast("long").alias("id"))
              .agg(F.min(F.struct(F.col(label_col).cast("long").alias("label"), whole.alias("vector"))).alias("row"))
              .select("id", "row.*"))
    lengths = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    usable = usable.filter(F.size("vector") == (lengths.n if lengths else 0))
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    ranked = sorted_rank(usable.withColumn("length", length), [F.desc("length"), F.col("id")], "place", keep=pin)
    buckets = pin(ranked.select("id", "label", "vector", F.floor((F.col("place") - 1) / BUCKET_ROWS).alias("bucket")))
    last = buckets.agg(F.max("bucket")).first()[0] or 0

    anchors = buckets.filter(is_anchor(F.col("id"))).select(F.col("id").alias("anchor"), "label", "vector")
    every = anchors.select("*", F.col("anchor").alias("goal"), F.lit(LEAST).alias("low"), F.lit(MOST).alias("high"))
    found = _nearest(buckets, last, every, True, positives).select("anchor", F.col("id").alias("goal"), F.col("score").alias("positive_score"))
    bounds = found.filter("positive_score >= 0").join(anchors, "anchor").withColumns({
        "low": F.expr(f"(positive_score * {int(least_percent)} + 99) div 100"), "high": F.expr(f"positive_score * {int(most_percent)} div 100")})
    chosen = _nearest(buckets, last, bounds, False, negatives)
    return chosen.join(found, ["anchor", "goal"]).select(
        F.col("anchor").alias("anchor_id"), F.col("goal").alias("positive_id"), "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
