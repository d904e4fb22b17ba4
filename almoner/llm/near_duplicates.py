"""Near-duplicate documents by sketches of their word shingles.

A document is the set of its distinct runs of a few words. Its sketch fills a
fixed number of coordinates in rounds: a round throws every shingle into one
hashed bin, the first round to reach a bin decides it, and after as many
rounds as bins each bin left over gets a round of its own, so that every
coordinate is filled whatever the size of the set. Two sketches agree in a
coordinate as often as their sets are similar. Documents that agree in a
whole band of coordinates share a bucket; similarity is then computed exactly
on the full sets.

Large groups stay linear. Documents with equal sets are one node. In a bucket
every document is first compared with a leader alone, and once the verified
links have joined the bucket into one component no pair is left to compare.
Only documents of a bucket that are still in different components are
compared with each other, so no link between components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm.bytetext import mix, slices, span_hashes, words
from almoner.llm.components import connected_components
from almoner.llm.shipping import ship

#: At a similarity of 0.8, 32 bands of 5 miss a pair with a chance of 3 in a million.
BANDS, ROWS = 32, 5
BINS = BANDS * ROWS
ROUND_SHINGLES = 1024
BLOCK_DOCUMENTS = 256
MATRIX_COLUMNS = 4096

_SEEDS = np.random.default_rng(11).integers(1, 2**63, 2 * BINS, dtype=np.uint64)
_ODD = np.random.default_rng(12).integers(1, 2**62, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def shingle_sets(data: np.ndarray, offsets: np.ndarray, width: int) -> Iterator[np.ndarray]:
    """For each text, sorted hashes of its distinct runs of ``width`` words
    (of all its words, if it has fewer; none without words)."""
    starts, ends, counts = words(data, offsets)
    hashes = span_hashes(data, starts, ends, lower=True)
    runs = np.zeros(max(0, len(hashes) - width + 1), np.uint64)
    for k in range(width):
        runs += hashes[k:k + len(runs)] * _ODD[k]
    runs = mix(runs)
    first = 0
    for n in counts.tolist():
        if n >= width:
            yield np.unique(runs[first:first + n - width + 1])
        elif n:
            yield mix((hashes[first:first + n] * _ODD[width:width + n]).sum(keepdims=True))
        else:
            yield hashes[:0]
        first += n


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The filled coordinates of a non-empty set: round and hash of the first shingle in each bin."""
    filled = np.full(BINS, np.iinfo(np.uint64).max, np.uint64)
    step = max(1, ROUND_SHINGLES // len(shingles))
    for first in range(0, BINS, step):
        rounds = np.arange(first, min(first + step, BINS), dtype=np.uint64)
        thrown = mix((shingles[None, :] ^ _SEEDS[rounds][:, None]) * _ODD[60])
        bins = ((thrown >> _HALF) * np.uint64(BINS)) >> _HALF
        np.minimum.at(filled, bins.ravel().astype(np.int64), ((rounds[:, None] << _HALF) | (thrown & _LOW)).ravel())
        empty = np.flatnonzero(filled == np.iinfo(np.uint64).max)
        if not len(empty):
            return filled
    for b in empty:
        filled[b] = (np.uint64(BINS + b) << _HALF) | (mix((shingles ^ _SEEDS[BINS + b]) * _ODD[60]) & _LOW).min()
    return filled


def _sketches(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in slices(batch.column(1)):
            sizes, digests, bands = [], [], []
            for own in shingle_sets(data, offsets, width):
                sizes.append(len(own))
                digests.append((int((own * _ODD[61]).sum()), int((mix(own ^ _ODD[62]) * _ODD[63]).sum())))
                if len(own):
                    rows = sketch(own).reshape(BANDS, ROWS)
                    bands.append(mix((rows * _ODD[:ROWS]).sum(axis=1) + _SEEDS[:BANDS]).view(np.int64))
                else:
                    bands.append(np.zeros(0, np.int64))
            digests = np.array(digests, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(i, j - i), pa.array(sizes, pa.int64()), pa.array(digests[:, 0].copy()), pa.array(digests[:, 1].copy()),
                 pa.array(bands, pa.list_(pa.int64()))], ["id", "size", "digest", "digest2", "bands"])


def _sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i, j, data, offsets in slices(batch.column(1)):
            sets = [own.tobytes() for own in shingle_sets(data, offsets, width)]
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(i, j - i), pa.array(sets, pa.binary())], ["id", "shingles"])


def _verified(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are at least ``percent`` % similar."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = []
            for left, right in zip(batch.column(2), batch.column(3)):
                a, b = np.frombuffer(left.as_buffer(), np.uint64), np.frombuffer(right.as_buffer(), np.uint64)
                shared = len(np.intersect1d(a, b, assume_unique=True))
                kept.append(100 * shared >= percent * (len(a) + len(b) - shared))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1)], ["a", "b"]).filter(pa.array(kept, pa.bool_()))

    left = sets.select(F.col("id").alias("a"), F.col("shingles").alias("shingles_a"))
    right = sets.select(F.col("id").alias("b"), F.col("shingles").alias("shingles_b"))
    return (pairs.join(left, "a").join(right, "b").select("a", "b", "shingles_a", "shingles_b")
            .mapInArrow(verify, "a long, b long"))


def linked_components(ids: np.ndarray, components: np.ndarray, blocks: np.ndarray, sets: list[np.ndarray],
                      percent: int) -> tuple[np.ndarray, np.ndarray]:
    """One link for each two components that similar documents join. All sets
    are compared at once: a matrix of documents by shingles, times itself,
    counts what each two have in common. With two blocks, only pairs between
    them are compared."""
    sizes = np.array([len(own) for own in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, uses = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    renumbered = np.cumsum(uses > 1) - 1
    owner, column = owner[uses[column] > 1], renumbered[column[uses[column] > 1]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, MATRIX_COLUMNS):
        a, b = np.searchsorted(column, [first, first + MATRIX_COLUMNS])
        held = np.zeros((len(sets), MATRIX_COLUMNS), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        shared += held @ held.T
    alike = 100.0 * shared >= percent * (sizes[:, None] + sizes[None, :] - shared.astype(np.float64))
    alike &= components[:, None] < components[None, :]
    if blocks.min() != blocks.max():
        alike &= blocks[:, None] != blocks[None, :]
    a, b = np.nonzero(alike)
    _, first = np.unique(np.stack([components[a], components[b]]), axis=1, return_index=True)
    return ids[a[first]], ids[b[first]]


def _links_between_components(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between documents of one bucket that are in different components.
    ``members``: bucket, id, component and members of the bucket. Large buckets
    are cut into blocks, and every two blocks are a task of their own."""
    def compare(group: pa.Table) -> pa.Table:
        a, b = linked_components(*(group.column(n).to_numpy() for n in ("id", "component", "block")),
                                 [np.frombuffer(x.as_buffer(), np.uint64) for x in group.column("shingles")], percent)
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    blocks = F.ceil(F.col("members") / BLOCK_DOCUMENTS).cast("int")
    every = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    pairs = (members.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
             .select("bucket", "id", "component", "block", every.alias("other"))
             .withColumns({"low": F.least("block", "other"), "high": F.greatest("block", "other")}))
    return (pairs.join(sets, "id").select("bucket", "low", "high", "id", "component", "block", "shingles")
            .groupBy("bucket", "low", "high").applyInArrow(compare, "a long, b long"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_shingles, component_id and kept.

    Documents link when their sets share at least ``percent`` % of their
    union. component_id is the smallest id reachable over links; kept marks
    the document that has it. Ids are integers. A text without words, or null,
    has no shingles and is linked with nothing; repeated rows link like other
    copies; other columns are ignored; an empty table gives no rows.
    """
    ship(docs.sparkSession)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = pin(texts.mapInArrow(lambda batches: _sketches(batches, width),
                                    "id long, size long, digest long, digest2 long, bands array<long>"))
    full = sketches.filter("size > 0")
    # Equal sets are one node, named by the smallest id among them.
    nodes = pin(full.groupBy("digest", "digest2", "size").agg(F.min("id").alias("node")))
    banded = (full.join(nodes.select(F.col("node").alias("id"), "digest"), ["id", "digest"], "left_semi")
              .select("id", "size", F.explode("bands").alias("bucket")))
    shared = pin(banded.groupBy("bucket").agg(F.min("id").alias("least"), F.max("id").alias("most")).filter("least < most"))
    members = pin(banded.join(shared.select("bucket", F.col("least").alias("leader")), "bucket"))
    sets = pin(texts.join(members.select("id").distinct(), "id", "left_semi")
               .mapInArrow(lambda batches: _sets(batches, width), "id long, shingles binary"))

    alike = lambda a, b: 100 * F.least(a, b) >= percent * F.greatest(a, b)
    sizes = members.select(F.col("id").alias("leader"), F.col("size").alias("leader_size")).distinct()
    led = (members.filter("id <> leader").select("id", "size", "leader").distinct().join(sizes, "leader")
           .filter(alike(F.col("size"), F.col("leader_size"))).select(F.col("leader").alias("a"), F.col("id").alias("b")))
    links = pin(_verified(led, sets, percent))
    component = connected_components(links)

    # What leaders did not join: buckets that still hold several components. In a pair, the leader was compared.
    labelled = pin(members.drop("leader").join(component, "id", "left").withColumn("component", F.coalesce("component", "id")))
    mixed = (labelled.groupBy("bucket").agg(F.min("component").alias("least"), F.max("component").alias("most"), F.count("*").alias("members"))
             .filter("least < most and members > 2").select("bucket", "members"))
    more = pin(_links_between_components(labelled.join(pin(mixed), "bucket"), sets, percent))
    if more.head(1):
        component = connected_components(links.union(more))

    names = pin(nodes.join(component.withColumnRenamed("id", "node"), "node", "left")
                .select("digest", "digest2", "size", F.coalesce("component", "node").alias("component_id")))
    return (sketches.select("id", "size", "digest", "digest2").join(names, ["digest", "digest2", "size"], "left")
            .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
