"""From raw documents to packed training windows.

``STAGES`` lists the steps in order. Each takes (spark, docs, data_dir) and
returns the documents that go on, with the columns of ``docs``; the last one
returns the token ids of every piece of text and where it lies in the training windows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.functions.lineage import pin
from almoner.llm import jobs, languages, mixing, near_duplicates, packing


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose text is mostly in one of the labelled languages. Texts
    that are null or have no letters go, and so do mixtures without a majority."""
    model = languages.fit(docs)
    if not model[0]:
        return docs
    found = languages.identify(docs.withColumn("lang_text", F.col("text")), model, text_col="lang_text")
    known = (F.col("lang_pred") != languages.UNDETERMINED) & (F.col("lang_shares")[0]["share"] >= 0.5)
    return found.filter(known).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of each group that shares 80% of its runs of five words: the one
    with the smallest id. Rows are told apart by a number of their own, since
    ids may be null or repeated."""
    rows = pin(docs.withColumn("copy_row", F.monotonically_increasing_id()))
    groups = near_duplicates.near_duplicates(rows, width=5, percent=80, id_col="copy_row").select("copy_row", "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "copy_row"))
    kept = rows.select("copy_row", "doc_id").join(groups, "copy_row").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.copy_row"), "copy_row", "left_semi").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents drawn so that sources have their target weights, some of them twice."""
    return mixing.mix(docs, jobs.source_weight, share=1.5, most=2.0)


def pack_windows(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every piece of every document, with its place in a window of 2048 tokens."""
    return packing.pack(docs, jobs.tokenizer_definition("word_bpe_49k.json"), window=2048, end_id=1)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_copies),
    ("source_mix", mix_sources),
    ("packing", pack_windows),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages on the documents of ``data_dir``, each stage's result written before the next begins."""
    docs = jobs.documents(spark, data_dir)
    for _, stage in STAGES[:-1]:
        docs = pin(stage(spark, docs, data_dir))
    return STAGES[-1][1](spark, docs, data_dir)
