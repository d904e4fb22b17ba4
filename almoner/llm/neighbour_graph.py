"""Approximate nearest neighbours by a neighbour graph and greedy search.

The graph starts from neighbours within random cells and improves by
NN-descent: neighbours of a vector are likely neighbours of each other, so in
every round each vector's neighbours, in both directions, are compared with one
another and each keeps the best it has seen. A query then walks the graph:
it keeps a beam of the nearest vectors found, opens the neighbours of
those not yet opened, and stops when its beam has nothing left to open.

Rounds and steps are joins and groupings of bounded lists. A vector with very
many followers takes part with a random few of them in each round, which is
the method's own sampling; equal vectors are one node. The graph compares
half-precision copies; answers are ranked by the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm.shipping import ship
from almoner.llm.vectors import unit_matrix, usable_vectors

NEIGHBOURS = 24
FOLLOWERS = 12
PARTNERS = 8
CELL_VECTORS = 1024
CELLINGS = 3
ROUNDS = 5
BEAM = 256
STEPS = 12


def _halves(vectors: pa.Array) -> pa.Array:
    return pa.array([row.tobytes() for row in unit_matrix(vectors).astype(np.float16)], pa.binary())


def _unit(codes: pa.Array) -> np.ndarray:
    """Half-precision vectors as a matrix."""
    data = b"".join(codes.to_pylist())
    return np.frombuffer(data, np.float16).reshape(len(codes), -1).astype(np.float32)


def _best(cosines: np.ndarray, count: int) -> np.ndarray:
    """The columns of the ``count`` largest values of each row."""
    count = min(count, cosines.shape[-1])
    return np.argpartition(-cosines, count - 1, axis=-1)[..., :count]


def _edges(node, other, cosine) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(node, pa.int64()), pa.array(other, pa.int64()), pa.array(cosine, pa.float32())], ["node", "other", "cosine"])


def _cell_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbours among each thousand or so rows that follow each other."""
    held: list[pa.RecordBatch] = []

    def compare(table: pa.Table) -> Iterator[pa.RecordBatch]:
        ids, vectors = table.column("node").to_numpy(), _unit(table.column("code").combine_chunks())
        cells = max(1, round(len(ids) / CELL_VECTORS))
        for part in np.array_split(np.arange(len(ids)), cells):
            if len(part) > 1:
                cosines = vectors[part] @ vectors[part].T
                np.fill_diagonal(cosines, -2)
                best = _best(cosines, min(NEIGHBOURS, len(part) - 1))
                yield _edges(np.repeat(ids[part], best.shape[1]), ids[part][best].ravel(), np.take_along_axis(cosines, best, 1).ravel())

    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= 8 * CELL_VECTORS:
            yield from compare(pa.Table.from_batches(held))
            held = []
    if held:
        yield from compare(pa.Table.from_batches(held))


def _introduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each list of neighbours, the pairs that are better than what one of the two has."""
    for batch in batches:
        for lists in (batch.slice(k, 1024).column(0) for k in range(0, len(batch), 1024)):
            members, sizes = lists.flatten(), np.diff(lists.offsets.to_numpy())
            ids, worst = members.field("member").to_numpy(), members.field("worst").to_numpy()
            vectors = _unit(members.field("code"))
            found, first = [], 0
            for size in sizes.tolist():
                own = slice(first, first + size)
                first += size
                if size > 1:
                    cosines = vectors[own] @ vectors[own].T
                    np.fill_diagonal(cosines, -2)
                    best = _best(cosines, PARTNERS)
                    value = np.take_along_axis(cosines, best, 1)
                    a, b = np.nonzero((value > worst[own][:, None]) & (ids[own][best] != ids[own][:, None]))
                    found.append((ids[own][a], ids[own][best[a, b]], value[a, b]))
            if found:
                a, b, value = (np.concatenate(x) for x in zip(*found))
                order = np.lexsort((b, a))
                new = np.ones(len(order), bool)
                new[1:] = (np.diff(a[order]) != 0) | (np.diff(b[order]) != 0)
                yield _edges(a[order][new], b[order][new], value[order][new])


def _keep_best(edges: DataFrame) -> DataFrame:
    """Each node's list of its best neighbours, from (node, other, cosine)."""
    listed = edges.groupBy("node").agg(F.collect_set(F.struct("cosine", "other")).alias("near"))
    return listed.select("node", F.slice(F.sort_array("near", asc=False), 1, NEIGHBOURS).alias("near"))


def _circles(graph: DataFrame, codes: DataFrame, seed: int) -> DataFrame:
    """Each node with its neighbours and some of its followers: (node, circle of (member, code, worst))."""
    ahead = graph.select("node", F.explode("near.other").alias("member"))
    slot = F.pmod(F.xxhash64("node", F.lit(seed)), F.lit(FOLLOWERS))
    behind = (ahead.groupBy(F.col("member").alias("to"), slot.alias("slot")).agg(F.min_by("node", F.xxhash64("node", F.lit(-seed))).alias("member"))
              .select(F.col("to").alias("node"), "member"))
    worst = F.when(F.size("near") < NEIGHBOURS, F.lit(-2.0)).otherwise(F.element_at("near", -1)["cosine"])
    known = codes.join(graph.select("node", worst.cast("float").alias("worst")), "node").withColumnRenamed("node", "member")
    return (ahead.union(behind).distinct().join(known, "member")
            .groupBy("node").agg(F.collect_list(F.struct("member", "code", "worst")).alias("circle")))


def build_graph(codes: DataFrame) -> DataFrame:
    """(node, near) with the best neighbours found, for ``codes`` of (node, code)."""
    spark = codes.sparkSession
    size = len(codes.first().code) // 2
    bits = max(1, int(np.ceil(np.log2(max(2, codes.count() / CELL_VECTORS)))) + 2)
    edges = None
    for seed in range(CELLINGS):
        planes = np.random.default_rng(seed).normal(size=(size, min(bits, 62))).astype(np.float32)

        def cell(codes: pa.Array, planes=planes) -> pa.Array:
            return pa.array(((_unit(codes) @ planes) > 0) @ (1 << np.arange(planes.shape[1], dtype=np.int64)))

        ordered = codes.withColumn("cell", F.arrow_udf(lambda c, f=cell: f(c), "long")(F.col("code")))
        found = ordered.repartitionByRange("cell", F.xxhash64("node")).sortWithinPartitions("cell", F.xxhash64("node"))
        found = found.select("node", "code").mapInArrow(_cell_neighbours, "node long, other long, cosine float")
        edges = found if edges is None else edges.union(found)
    graph = pin(_keep_best(edges))
    for seed in range(1, ROUNDS + 1):
        better = _circles(graph, codes, seed).select("circle").mapInArrow(_introduce, "node long, other long, cosine float")
        known = graph.select("node", F.explode("near").alias("n")).select("node", "n.other", "n.cosine")
        graph = pin(_keep_best(known.union(better)))
    return graph


def _open(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cosines of a query to the circle of a node, where they are better than the end of its beam."""
    for batch in batches:
        for k in range(0, len(batch), 512):
            part = batch.slice(k, 512)
            circles = part.column(3)
            of = np.repeat(np.arange(len(part)), np.diff(circles.offsets.to_numpy()))
            members = circles.flatten()
            cosines = np.einsum("ij,ij->i", _unit(members.field("code")), _unit(part.column(1))[of])
            keep = cosines > part.column(2).to_numpy()[of]
            yield _edges(part.column(0).to_numpy()[of[keep]], members.field("member").to_numpy()[keep], cosines[keep])


def search_graph(circles: DataFrame, queries: DataFrame) -> DataFrame:
    """(query, node) in each query's final beam. ``queries``: query, code and the node where it starts."""
    start = queries.select("query", F.col("start").alias("node"), F.lit(1.0).cast("float").alias("cosine"), F.lit(False).alias("opened"))
    beam, codes = pin(start), queries.select("query", "code")
    for _ in range(STEPS):
        ends = beam.groupBy("query").agg(F.count("*").alias("n"), F.min("cosine").alias("least"))
        ends = ends.select("query", F.when(F.col("n") < BEAM, F.lit(-2.0)).otherwise(F.col("least")).cast("float").alias("least"))
        opening = beam.filter(~F.col("opened")).join(ends, "query").join(codes, "query").join(circles, "node")
        found = (opening.select("query", "code", "least", "circle").mapInArrow(_open, "node long, other long, cosine float")
                 .select(F.col("node").alias("query"), F.col("other").alias("node"), "cosine", F.lit(False).alias("opened")))
        merged = (beam.withColumn("opened", F.lit(True)).union(found).groupBy("query", "node")
                  .agg(F.max("cosine").alias("cosine"), F.max("opened").alias("opened")))
        place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("cosine"), "node"))
        beam = pin(merged.withColumn("place", place).filter(F.col("place") <= BEAM).drop("place"))
        if not beam.filter(~F.col("opened")).head(1):
            break
    return beam.select("query", "node")


def nearest_rows(rows: DataFrame, is_query, count: int = 5, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each row of ``rows`` where ``is_query`` holds, the ``count`` nearest
    other rows found: query_id, rank (from 1), id and score, the cosine in
    double precision. Ties go to the smaller id.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components neither ask nor answer. Rows with equal vectors
    are neighbours with score 1. Repeated ids count once. An empty table gives
    no rows.
    """
    spark = rows.sparkSession
    ship(spark)
    usable = usable_vectors(rows, id_col, vector_col)
    keep = count + 1

    def smallest_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, seen, kept = batch.column(0).to_numpy(), {}, []
            keys = batch.column(1).to_pylist()
            for k in np.argsort(ids, kind="stable").tolist():
                key = tuple(keys[k])
                seen[key] = seen.get(key, 0) + 1
                if seen[key] <= keep:
                    kept.append(k)
            yield batch.take(pa.array(kept, pa.int64()))

    few = usable.distinct().mapInArrow(smallest_ids, usable.schema)
    nodes = pin(few.groupBy("vector").agg(F.slice(F.array_sort(F.collect_set("id")), 1, keep).alias("ids"))
                .select(F.col("ids")[0].alias("node"), "ids", "vector"))
    result = "query_id long, rank int, id long, score double"
    if not nodes.head(1):
        return spark.createDataFrame([], result).withColumnRenamed("id", id_col)
    codes = pin(nodes.select("node", F.arrow_udf(_halves, "binary")("vector").alias("code")))
    circles = pin(_circles(build_graph(codes), codes, ROUNDS + 1).select(
        "node", F.transform("circle", lambda m: F.struct(m["member"].alias("member"), m["code"].alias("code"))).alias("circle")))
    asking = (usable.filter(is_query(F.col("id"))).dropDuplicates(["id"]).join(nodes.select("vector", "node"), "vector"))
    queries = pin(asking.join(codes, "node").select(F.col("id").alias("query"), "code", F.col("node").alias("start"), "vector"))
    found = search_graph(circles, queries) if circles.head(1) else queries.select("query", F.col("start").alias("node"))

    def cosines(a: pa.Array, b: pa.Array) -> pa.Array:
        return pa.array(np.einsum("ij,ij->i", unit_matrix(a), unit_matrix(b)))

    scored = (found.join(queries.select("query", F.col("vector").alias("asked")), "query").join(nodes, "node")
              .select("query", "ids", F.arrow_udf(cosines, "double")("asked", "vector").alias("score"))
              .select("query", F.explode("ids").alias("id"), "score").filter("id <> query"))
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "id"))
    return (scored.withColumn("rank", rank).filter(F.col("rank") <= count)
            .select(F.col("query").alias("query_id"), "rank", F.col("id").alias(id_col), "score"))
