"""Mixing sources to target weights, repeating or thinning each source.

Every source's documents fall into blocks by a seeded hash, which is a random
permutation that needs no shuffle. A source's target says how many whole
passes over its blocks the mix takes and how many blocks of one more pass.
The last of those gives whole documents only, up to the one that ends nearest to
the target. The blocks are shared among output shards by a splitting tree: each
half of the shards gets a draw without replacement from the block quotas of
all sources (a multivariate hypergeometric draw), down to single shards. So
quotas hold exactly over the whole mix, and every shard resembles it.

The plan has one row per source and block. Only it and the block sizes pass
through the driver; documents are read, never collected or moved by source.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from almoner.llm.bytetext import slices, words
from almoner.llm.shipping import ship

BLOCKS = 1024
BROADCAST_ROWS = 200_000


def word_counts(texts: pa.Array) -> pa.Array:
    counts = [np.zeros(0, np.int64)]
    for _, _, data, offsets in slices(texts):
        counts.append(words(data, offsets)[2])
    return pa.array(np.concatenate(counts), pa.int64())


def targets(sizes: np.ndarray, weights: np.ndarray, share: float, most: float) -> np.ndarray:
    """Words wanted from each source: ``share`` of all words by weight, where no
    source gives more than ``most`` times its own and others take the excess."""
    caps, wanted = sizes * most, np.zeros(len(sizes))
    open_, rest = np.ones(len(sizes), bool), float(sizes.sum()) * share
    while open_.any():
        wanted[open_] = rest * weights[open_] / weights[open_].sum()
        full = open_ & (wanted >= caps)
        if not full.any():
            break
        wanted[full], open_ = caps[full], open_ & ~full
        rest = max(0.0, float(sizes.sum()) * share - wanted[~open_].sum())
    return wanted


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source for each shard: quotas are halved by draws without replacement."""
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.concatenate([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def draw(docs: DataFrame, weight_of: Callable[[int], float], share: float, most: float = 2.0, shards: int = 64,
         seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """``docs`` with the columns mix_size (words), mix_source_size, mix_target,
    mix_order and mix_takes: an array of (shard, words), one for each time
    that the mix takes the document.

    ``weight_of(k)`` is the weight of the k-th source in code-point order, null
    last. A null text has size 0. Copies of a row are drawn alike. Reruns
    agree. Columns of ``docs`` named mix_... are replaced. An empty table
    gives no rows. The number of sources times 1024 must fit the driver.
    """
    spark = docs.sparkSession
    ship(spark)
    count = F.arrow_udf(word_counts, "long")
    hashed = F.xxhash64(F.col(id_col), F.lit(seed))
    rows = (docs.withColumn("mix_size", count(F.col(text_col))).withColumn("mix_order", hashed)
            .withColumn("mix_block", F.pmod(hashed, F.lit(BLOCKS)).cast("int")))
    blocks = (rows.groupBy(F.col(source_col).alias("source"), F.col("mix_block").alias("block"))
              .agg(F.sum("mix_size").alias("words")).toArrow().to_pandas())
    names = sorted(blocks["source"].dropna().unique()) + ([None] if blocks["source"].isna().any() else [])
    if not names:
        return rows.withColumns({"mix_source_size": F.lit(0).cast("long"), "mix_target": F.lit(0.0),
                                 "mix_takes": F.array().cast("array<struct<shard:int,words:bigint>>")}).drop("mix_block")
    number = {name: k for k, name in enumerate(names)}
    by_block = np.zeros((len(names), BLOCKS), np.int64)
    at = [number[None if pd.isna(s) else s] for s in blocks["source"]]
    by_block[at, blocks["block"].to_numpy(int)] = blocks["words"].to_numpy(np.int64)
    sizes = by_block.sum(axis=1)
    wanted = targets(sizes, np.array([weight_of(k) for k in range(len(names))], float), share, most)

    rng = np.random.default_rng(seed)
    takes, edge_words, quotas = [], np.full((len(names), BLOCKS), -1, np.int64), np.zeros(len(names), np.int64)
    for k, size in enumerate(sizes):
        passes, rest = divmod(int(round(wanted[k])), int(size)) if size else (0, 0)
        drawn = [b for _ in range(passes) for b in rng.permutation(BLOCKS)]
        order = rng.permutation(BLOCKS)
        before = np.cumsum(by_block[k, order]) - by_block[k, order]
        extra = order[(before < rest) & (by_block[k, order] > 0)]
        if len(extra):
            edge_words[k, extra[-1]] = rest - before[np.flatnonzero(order == extra[-1])[0]]
        takes.append(np.array([*drawn, *extra], np.int64))
        quotas[k] = len(takes[k])
    shares = split_quotas(quotas, shards, rng)
    plan = []
    for k, name in enumerate(names):
        to = np.repeat(np.arange(shards), shares[:, k])
        whole = [[] for _ in range(BLOCKS)]
        for b, shard in zip(takes[k].tolist(), to.tolist()):
            whole[b].append(shard)
        plan += [(name, b, int(sizes[k]), float(wanted[k]), whole[b], int(edge_words[k, b])) for b in range(BLOCKS)]
    plan = spark.createDataFrame(plan, "s string, b int, mix_source_size long, mix_target double, shards array<int>, edge_words long")
    if len(names) * BLOCKS <= BROADCAST_ROWS:
        plan = F.broadcast(plan)

    joined = rows.join(plan, F.col(source_col).eqNullSafe(F.col("s")) & (F.col("mix_block") == F.col("b")), "left")
    running = Window.partitionBy("s").orderBy("mix_order", "mix_id").rowsBetween(Window.unboundedPreceding, -1)
    edges = (joined.filter("edge_words >= 0")
             .select("s", F.col(id_col).alias("mix_id"), "mix_order", "mix_size", "edge_words")
             .withColumn("left", F.col("edge_words") - F.coalesce(F.sum("mix_size").over(running), F.lit(0)))
             .filter("left > 0").groupBy("s").agg(F.max(F.struct("mix_order", "mix_id", "left")).alias("last")))
    cuts = {row.s: row.last for row in edges.collect()}  # one row for each source
    cuts = spark.createDataFrame([(name, c["mix_order"], c["left"]) for name, c in cuts.items()] or [(None, 0, 0)],
                                 "cut_source string, cut_order long, cut_left long")
    if len(names) <= BROADCAST_ROWS:
        cuts = F.broadcast(cuts)
    joined = joined.join(cuts, F.col("s").eqNullSafe(F.col("cut_source")) & (F.col("edge_words") >= 0), "left")
    nearer = 2 * F.col("cut_left") >= F.col("mix_size")
    last: Column = F.when((F.col("mix_order") < F.col("cut_order")) | (F.col("mix_order") == F.col("cut_order")) & nearer, F.col("mix_size")).otherwise(0)
    edge = F.col("edge_words") >= 0
    taken = F.transform("shards", lambda shard, i: F.struct(
        shard.alias("shard"), F.when(edge & (i == F.size("shards") - 1), last).otherwise(F.col("mix_size")).alias("words")))
    return (joined.withColumn("mix_takes", F.filter(taken, lambda take: take["words"] > 0))
            .drop("s", "b", "shards", "edge_words", "mix_block", "cut_source", "cut_order", "cut_left"))


def mix(docs: DataFrame, weight_of: Callable[[int], float], share: float, most: float = 2.0, shards: int = 64,
        seed: int = 7, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """The mix itself: the columns of ``docs``, a row for each time a document
    is taken, whole, in shuffled order within output shards. Rows without words are left out."""
    rows = draw(docs, weight_of, share, most, shards, seed, id_col, text_col, source_col)
    taken = rows.withColumn("mix_take", F.explode("mix_takes"))
    order = F.xxhash64("mix_order", F.col("mix_take.shard"), F.lit(seed))
    return (taken.withColumn("mix_order", order)
            .repartitionByRange("mix_take.shard", "mix_order").sortWithinPartitions("mix_take.shard", "mix_order")
            .select(*docs.columns))
