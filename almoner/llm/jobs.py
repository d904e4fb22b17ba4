"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir), reads the whole table it is for and
returns one row per document, vector, query result or piece. Tokenizer files
are read from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from almoner.llm import languages, licenses, mixing, near_duplicates, near_vectors, neighbour_graph, packing, text_model, token_counts, token_matrices


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def tokenizer_definition(name: str) -> str:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, to budget training runs."""
    return token_counts.count_tokens(documents(spark, data_dir), tokenizer_definition("byte_bpe_50k.json"), limit=512)


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where every piece of every document lies in training windows of 2048 tokens."""
    return packing.pack(documents(spark, data_dir), tokenizer_definition("word_bpe_49k.json"),
                        window=2048, end_id=1, keep_ids=False)


def source_weight(k: int) -> float:
    """Weights 3, 1 and 2, repeating over the sources in code-point order."""
    return (3.0, 1.0, 2.0)[k % 3]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of every document a mix of 150% of all words takes, in all and for each output shard."""
    drawn = mixing.draw(documents(spark, data_dir), source_weight, share=1.5, most=2.0)
    taken = F.aggregate("mix_takes", F.lit(0).cast("long"), lambda total, take: total + take["words"])
    return drawn.select("doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
                        F.col("mix_target").alias("target"), taken.alias("taken"), F.col("mix_takes").alias("takes"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents: at least 80% of their runs of four words in common."""
    return near_duplicates.near_duplicates(documents(spark, data_dir), width=4, percent=80)


def remainder(divisor: int):
    """A document's fixed share for holding out: the checksum of its id, modulo ``divisor``."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the labelled ones."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(remainder(4) == 2, F.lit(False))
    model = languages.fit(docs.filter(~held_out))
    found = languages.identify(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"), "lang_shares")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is, by words and by a byte model, learned from six sevenths of them."""
    docs = documents(spark, data_dir)
    held_out = F.coalesce(remainder(7) == 2, F.lit(False))
    scores = text_model.score_texts(docs, docs.filter(~held_out))
    return scores.select("doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def license_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence and rights phrases in every document, with their places."""
    return licenses.scan_licenses(documents(spark, data_dir)).drop("places")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def embedding_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings linked by a cosine of at least 0.9."""
    return near_vectors.near_vectors(embeddings(spark, data_dir), cosine=0.9)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five nearest other embeddings of every fiftieth one."""
    return neighbour_graph.nearest_rows(embeddings(spark, data_dir), lambda vec_id: vec_id % 50 == 0, count=5)


def token_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token ids of all documents in packed rows of 2048, with segment ends and positions."""
    return token_matrices.token_matrices(documents(spark, data_dir), tokenizer_definition("word_bpe_49k.json"), end_id=49407)
