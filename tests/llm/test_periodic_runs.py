"""Runs of repeated phrases against a search of every period."""

import random
import re

import numpy as np

from almoner.llm import periodic_runs


def _runs(words, least, repeats):
    """Every run by trying each period at each place."""
    found = []
    for q in range(1, len(words) // repeats + 1):
        i = 0
        while i + q < len(words):
            j = i
            while j + q < len(words) and words[j] == words[j + q]:
                j += 1
            smallest = not any(all(words[x] == words[x + p] for x in range(i, j + q - p)) for p in range(1, q))
            if j + q - i >= max(least, repeats * q) and smallest:
                found.append((i, j + q - i, q))
            i = max(i + 1, j)
    return sorted(found, key=lambda run: (run[0], run[2]))


def _texts(count, seed):
    """Made-up word lists in which phrases repeat, overlap and nest."""
    pick = random.Random(seed)
    for _ in range(count):
        words = []
        for _ in range(pick.randrange(6)):
            phrase = [pick.choice("ab" if pick.random() < 0.5 else "abcdefgh") for _ in range(pick.randrange(1, 9))]
            words += (phrase * 9)[:pick.randrange(60)]
        yield words


def test_words_may_arrive_in_any_portions():
    pick = random.Random(8)
    for words in _texts(150, 1):
        codes = np.array([ord(w) for w in words], np.uint64)
        expected = _runs(words, 6, 4)
        whole, portions = periodic_runs.SquareCatcher(), periodic_runs.SquareCatcher()
        whole.append(codes)
        while len(codes):
            size = pick.choice([1, 1, 2, 9, 40])
            portions.append(codes[:size])
            codes = codes[size:]
        for catcher in (whole, portions):
            assert [(a, b - a, q) for a, b, q in catcher.long_runs(6, 4).tolist()] == expected


def test_runs_and_collapsed_texts_equal_brute_force(spark, odd_documents):
    made = [(100 + k, (" ", "\n", " \t ")[k % 3].join(words)) for k, words in enumerate(_texts(200, 2))]
    docs = odd_documents.select("doc_id", "text", "size", "length").unionByName(
        spark.createDataFrame(made, "doc_id long, text string"), allowMissingColumns=True)
    texts = {r.doc_id: re.findall(r"[^\x20\x09-\x0D]+", r.text or "") for r in docs.collect()}
    rows = periodic_runs.find_runs(docs).collect()
    assert len(rows) == len(texts)
    for r in rows:
        words = texts[r.doc_id]
        expected = [(0, len(words), 1)] if len(words) > 9999 else _runs(words, 6, 4)  # the long odd text repeats one word
        assert [tuple(run) for run in r.runs] == expected
        dropped = {k for start, length, period in expected for k in range(start + period, start + length)}
        assert r.collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)
    assert periodic_runs.find_runs(docs.limit(0)).count() == 0
