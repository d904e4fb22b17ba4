"""Stages of the corpus pipeline on small made-up texts."""

import zlib

import numpy as np

import corpus_pipeline


def test_one_row_of_each_group_of_copies_stays(spark):
    one, two, three = (" ".join(f"{name}{k}" for k in range(40)) for name in "abc")
    rows = [(5, one), (5, one), (2, one), (2, two), (None, two), (None, three), (None, three), (7, None), (7, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(r) for r in corpus_pipeline.drop_near_copies(spark, docs, "").collect()]
    assert sorted(kept, key=str) == sorted([(2, one), (2, two), (None, three), (7, None), (7, "")], key=str)


def test_windows_hold_the_token_ids(spark):
    docs = spark.createDataFrame([(1, "a short text"), (2, "word " * 5000), (3, None)], "doc_id long, text string")
    rows = corpus_pipeline.pack_windows(spark, docs, "").collect()
    assert {r.doc_id for r in rows} == {1, 2, 3}
    for r in rows:
        assert len(r.ids) == r.length and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
