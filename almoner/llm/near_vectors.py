"""Groups of near-duplicate embeddings: every pair above a cosine, exactly.

Equal vectors are compared once. The others fall to the nearest of some pivots
and are cut into blocks of bounded size, each a cover tree. Blocks whose covers
are too far apart never meet; the trees of every other two are walked together.
Blocks are shared out to tasks by groups, each task taking two groups, so that a
block is sent once for each group and not once for each block it meets. A task returns counts and a spanning set of links, never all
pairs of a group, so large groups of copies stay linear.

Where vectors are spread evenly in many dimensions, no exact method can rule
out most pairs of blocks, and work grows with the square of the distinct
vectors. It stays spread over the cluster.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm import cover_tree
from almoner.llm.components import connected_components
from almoner.llm.shipping import ship
from almoner.llm.vectors import distinct_vectors, unit_matrix, usable_vectors

BLOCK_VECTORS = 4096
PIVOTS = 1024
# Groups of blocks, and the most vectors that one holds before there are more groups.
GROUPS = 12
GROUP_VECTORS = 500_000

_TREE = ", ".join(f"{n} binary" for n in cover_tree.Tree.names())


def _block_row(group: pa.Table) -> pa.Table:
    vectors, copies = unit_matrix(group.column("vector")), group.column("copies").to_numpy()
    tree, tops = cover_tree.build(vectors, copies)
    given = group.column("vector").combine_chunks().flatten()
    given = given.to_numpy(zero_copy_only=False).astype(np.float32 if pa.types.is_float32(given.type) else np.float64)
    row = {"block": [group.column("block")[0].as_py()], "tops": [tops], "ids": [group.column("node").to_numpy().tobytes()], "vectors": [given.tobytes()]}
    return pa.table(row | {n: [getattr(tree, n).tobytes()] for n in tree.names()},
                    schema=pa.schema([("block", pa.int32()), ("tops", pa.int64()), ("ids", pa.binary()), ("vectors", pa.binary()),
                                      *((n, pa.binary()) for n in tree.names())]))


def _read_block(blocks: pa.Table, k: int, kind: pa.DataType) -> tuple[np.ndarray, tuple]:
    row = blocks.slice(k, 1).to_pylist()[0]
    ids = np.frombuffer(row["ids"], np.int64)
    tree = cover_tree.Tree(*(np.frombuffer(row[n], np.float64 if n == "radius" else np.int64) for n in cover_tree.Tree.names()))
    given = np.frombuffer(row["vectors"], kind.to_pandas_dtype())
    vectors = unit_matrix(pa.FixedSizeListArray.from_arrays(pa.array(given), len(given) // len(ids)))
    return ids, (tree, vectors, row["tops"])


def _links(one: tuple[np.ndarray, tuple], two: tuple[np.ndarray, tuple], cosine: float, same: bool) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    (left, a), (right, b) = one, two
    counts, links, tied = cover_tree.near_pairs(*a, *b, cosine, same)
    sides = (left, right)
    ends = [(left[links[:, 0]], right[links[:, 1]])] + [(sides[s][tied[tied[:, 0] == s, 1]], sides[s][tied[tied[:, 0] == s, 2]]) for s in (0, 1)]
    yield from ((x, y, np.zeros(len(x), np.int64)) for x, y in ends)
    yield from ((ids[c > 0], ids[c > 0], c[c > 0]) for ids, c in zip(sides, counts))


def near_vectors(rows: DataFrame, cosine: float = 0.9, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """One row per row of ``rows``: id, n_links (other vectors with at least
    ``cosine``), component_id (smallest id reachable over links) and kept.

    Vectors that are null, zero, of another length than most, or hold null or
    non-finite components link with nothing. Rows with equal vectors link with
    each other, repeated rows included. Other columns are ignored; an empty
    table gives no rows.
    """
    spark = rows.sparkSession
    ship(spark)
    usable = usable_vectors(rows, id_col, vector_col)
    nodes = distinct_vectors(usable)
    n = nodes.count()
    wanted = max(1, min(PIVOTS, -(-n // BLOCK_VECTORS)))
    pivots = [r.vector for r in nodes.orderBy(F.xxhash64("node"), "node").limit(wanted).collect()]  # at most PIVOTS
    centres = unit_matrix(pa.array(pivots)) if pivots else np.zeros((1, 1))

    def nearest(vectors: pa.Array) -> pa.Array:
        cosines = unit_matrix(vectors) @ centres.T
        best = cosines.argmax(axis=1)
        angles = np.arccos(np.clip(cosines[np.arange(len(best)), best], -1, 1))
        return pa.array([{"pivot": int(p), "angle": float(x)} for p, x in zip(best, angles)], pa.struct([("pivot", pa.int32()), ("angle", pa.float64())]))

    assigned = pin(nodes.withColumn("near", F.arrow_udf(nearest, "struct<pivot:int,angle:double>")("vector")).select("node", "copies", "vector", "near.*"))
    cells = assigned.groupBy("pivot").agg(F.count("*").alias("n"), F.max("angle").alias("radius")).orderBy("pivot").collect()
    first, layout, owner = 0, [], []
    for cell in cells:
        parts = -(-cell.n // BLOCK_VECTORS)
        layout.append((cell.pivot, first, parts))
        owner += [(cell.pivot, cell.radius)] * parts
        first += parts
    places = spark.createDataFrame(layout or [(0, 0, 1)], "pivot int, first int, parts int")  # one row for each pivot
    blocks = pin(assigned.join(F.broadcast(places), "pivot")
                 .withColumn("block", (F.col("first") + F.pmod(F.xxhash64("node"), "parts")).cast("int"))
                 .select("block", "node", "copies", "vector").groupBy("block")
                 .applyInArrow(_block_row, f"block int, tops long, ids binary, vectors binary, {_TREE}"))

    reach = float(np.arccos(cosine)) + 1e-6
    middle, radius = centres[[p for p, _ in owner]], np.array([r for _, r in owner])
    groups = max(1, min(len(owner), max(GROUPS, -(-n // GROUP_VECTORS))))
    group_of = np.arange(len(owner)) * groups // max(1, len(owner))  # blocks of a pivot stay together

    def meets(i: int) -> np.ndarray:
        """The blocks that may hold a vector near one of block ``i``."""
        return np.flatnonzero(np.arccos(np.clip(middle @ middle[i], -1, 1)) <= reach + radius + radius[i])

    kind = pa.float32() if nodes.schema["vector"].dataType.elementType.simpleString() == "float" else pa.float64()

    def walk(task: pa.Table) -> pa.Table:
        places = {block: k for k, block in enumerate(task.column("block").to_pylist())}
        low, high = (task.column(n)[0].as_py() for n in ("low", "high"))
        found = [(np.zeros(0, np.int64),) * 3]
        for i in sorted(block for block in places if group_of[block] == low):
            one = _read_block(task, places[i], kind)
            for j in meets(i):
                if j >= i and group_of[j] == high:
                    found += _links(one, one if i == j else _read_block(task, places[j], kind), cosine, bool(i == j))
        return pa.table([pa.array(np.concatenate(x)) for x in zip(*found)], ["a", "b", "n"])

    tasks = [(i, *sorted((int(group_of[i]), int(h)))) for i in range(len(owner)) for h in np.unique(group_of[meets(i)])]
    tasks = F.broadcast(spark.createDataFrame(tasks or [(-1, 0, 0)], "block int, low int, high int"))  # a few short rows for each block
    found = pin(blocks.join(tasks, "block").repartition(2 * groups * (groups + 1), "low", "high")
                .groupBy("low", "high").applyInArrow(walk, "a long, b long, n long"))

    links = found.filter("a <> b").select("a", "b")
    counts = found.filter("a = b").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("near"))
    known = pin(nodes.join(counts, "node", "left").join(connected_components(links).withColumnRenamed("id", "node"), "node", "left")
                .select(F.col("vector").alias("equal"), (F.col("near") - 1).alias("n_links"), F.coalesce("component", "node").alias("component")))
    every = rows.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).alias("vector"))
    return (every.join(known, F.col("vector") == F.col("equal"), "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
