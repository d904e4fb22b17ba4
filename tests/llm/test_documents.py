"""Document operators against brute force on small made-up texts."""

import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from almoner.llm import components, languages, licenses, mixing, near_duplicates, text_model
from almoner.llm.license_texts import KEY_PHRASES, LICENSE_TEXTS


def _words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(100, 160)] + [(5, k) for k in range(6, 40)] + [(7, 7), (None, 3), (160, 100), (161, 162)]
    found = {r.id: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {k: 100 for k in range(101, 161)} | {k: 5 for k in range(6, 40)} | {162: 161}


def test_near_duplicates_equal_brute_force(spark, odd_documents):
    pick = random.Random(3)
    base = [[f"w{pick.randrange(400)}" for _ in range(80)] for _ in range(8)]
    texts = [" ".join(pick.choice(base)) for _ in range(10)]
    for _ in range(150):  # copies with up to four changed words
        own = list(pick.choice(base))
        for _ in range(pick.randrange(5)):
            own[pick.randrange(len(own))] = f"n{pick.randrange(10 ** 6)}"
        texts.append(" ".join(own))
    docs = odd_documents.select("doc_id", "text").union(spark.createDataFrame([(100 + k, t) for k, t in enumerate(texts)], "doc_id long, text string"))
    rows = docs.collect()
    sets = {}
    for r in rows:
        w = _words(r.text)
        sets[r.doc_id] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {k: k for k in sets}
    for _ in range(len(sets)):
        before = dict(group)
        for a in sets:
            for b in sets:
                if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
        if group == before:
            break
    found = near_duplicates.near_duplicates(docs.withColumn("size", F.lit("x"))).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {k: (len(sets[k]), g, k == g) for k, g in group.items()}
    assert near_duplicates.near_duplicates(docs.limit(0)).count() == 0


def test_mix_meets_targets_and_agrees_with_itself(spark, odd_documents):
    docs = spark.range(600).select(F.col("id").alias("doc_id"), F.repeat(F.lit("w "), (F.col("id") % 37 + 1).cast("int")).alias("text"),
                                   F.when(F.col("id") % 3 == 0, "a").when(F.col("id") % 7 == 0, None).otherwise("b").alias("source"))
    weight = lambda k: (3.0, 1.0, 2.0)[k]
    drawn = mixing.draw(docs, weight, share=1.5)
    rows = drawn.collect()
    assert rows == drawn.collect() or sorted(rows) == sorted(drawn.collect())
    taken, target = {}, {}
    for r in rows:
        own = sum(t.words for t in r.mix_takes)
        assert own <= 2 * r.mix_size and all(t.words == r.mix_size for t in r.mix_takes)
        taken[r.source], target[r.source] = taken.get(r.source, 0) + own, r.mix_target
    assert all(abs(taken[s] - target[s]) <= 37 / 2 + 1 for s in target)  # half the longest document
    mixed = mixing.mix(docs, weight, share=1.5)
    assert mixed.join(docs, ["doc_id", "text"], "left_anti").count() == 0  # every text is whole
    assert mixed.columns == docs.columns and mixed.select(F.sum(F.size(F.split(F.trim("text"), " ")))).first()[0] == sum(taken.values())
    assert mixing.mix(odd_documents, lambda k: 1.0, share=1.0).columns == odd_documents.columns
    assert mixing.mix(docs.limit(0), weight, share=1.5).count() == 0


def test_shards_share_every_source():
    quotas = np.array([1000, 37, 0, 5000])
    shares = mixing.split_quotas(quotas, 10, np.random.default_rng(1))
    assert shares.shape == (10, 4) and (shares.sum(axis=0) == quotas).all() and (shares >= 0).all()
    assert np.ptp(shares.sum(axis=1)) <= 4  # shards are equally long
    assert (abs(shares[:, 0] - 100) < 40).all() and (abs(shares[:, 3] - 500) < 60).all()


def test_languages_of_held_out_and_mixed_texts(spark, odd_documents):
    pick = random.Random(5)
    words = {"en": "the of and thing other with from that".split(), "de": "der und schön ist nicht über ein für".split()}
    text = lambda lang, n: " ".join(pick.choice(words[lang]) for _ in range(n))
    docs = spark.createDataFrame([(text(lang, 40), lang) for lang in words for _ in range(40)] + [(None, "en"), ("the", None)], "text string, lang string")
    model = languages.fit(docs)
    test = spark.createDataFrame([(text("en", 9),), (text("de", 9),), (text("en", 90) + " " + text("de", 60),), ("123 ...",), (None,)], "text string")
    rows = languages.identify(test, model).collect()
    assert [r.lang_pred for r in rows] == ["en", "de", "en", "und", "und"]
    assert {s.lang: round(s.share, 1) for s in rows[2].lang_shares} == {"en": 0.6, "de": 0.4}
    assert all(0 <= r.lang_score <= 1 for r in languages.identify(odd_documents, model).collect())
    assert {r.lang_pred for r in languages.identify(test, languages.fit(docs.limit(0))).collect()} == {"und"}


def test_license_places(spark, odd_documents):
    text = "ALL rights reserved; all Rights-reserved. Released under the MIT License, or CC BY."
    docs = spark.createDataFrame([(1, text), (2, "all rights are reserved, worK"), (3, None)], "doc_id long, text string")
    one, two, three = licenses.scan_licenses(docs).orderBy("doc_id").collect()
    assert (one.n_words, one.n_base, one.first_word, one.last_word) == (14, 3, 0, 12)
    assert (one.base_labels, one.labels) == ("cc-by,reserved", "cc-by,mit,reserved") and 0 < one.score <= 1
    assert (two.n_words, two.n_base, two.first_word, two.labels, two.score) == (5, 0, None, "", 0) and three.n_words == 0
    assert licenses.scan_licenses(odd_documents).count() == odd_documents.count()


def test_license_texts_are_found_by_their_rare_words(spark):
    isc, mit = (" ".join(LICENSE_TEXTS[k].split()) for k in ("isc", "mit"))
    cut = isc.replace("with or without fee", "without fee")  # lacks the key phrase
    texts = {  # made up for the test around the licences' own words
        "isc": "some code here # " + isc.replace("THE AUTHOR DISCLAIMS", "JOAN DOE AND HER FRIENDS DISCLAIM"),
        "mit": "/* Copyright 2001 A. Person */ " + mit.replace(" the ", "\n * the ") + " int main() {}",
        "isc,mit": isc + " word" * 5000 + " " + mit,
        "": cut,
    }
    alone = KEY_PHRASES["mit"] + " word" * 50 + " " + " ".join(sorted(mit.lower().split()))  # the words, out of order
    rows = [(k, text) for k, text in enumerate([*texts.values(), alone, KEY_PHRASES["isc"]])]
    found = licenses.scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r.labels for r in found] == [*texts, "", ""]
    assert all(r.n_base == 0 and r.base_labels == "" for r in found)


def test_license_phrases_equal_a_plain_search(spark):
    import random
    import re

    draw = random.Random(3)
    words = "all rights reserved cc by general public license GPL Cc-By ALL é".split()
    texts = [" ".join(draw.choice(words) for _ in range(draw.randrange(60))) for _ in range(200)]  # made up for the test
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    phrases = {"cc-by": ["cc", "by"], "gpl": ["general", "public", "license"], "reserved": ["all", "rights", "reserved"]}
    for row in licenses.scan_licenses(docs).collect():
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].lower())
        hits = [(k, label) for label, p in phrases.items() for k in range(len(own)) if own[k:k + len(p)] == p]
        starts = [k for k, _ in hits]
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (
            len(own), len(hits), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in hits})))
    assert licenses.scan_licenses(docs.limit(0)).count() == 0


def test_text_scores(spark, odd_documents):
    import math
    from collections import Counter

    train = spark.createDataFrame([("The cat sat on the mat",), ("the cat ran",), (None,)], "text string")
    counts = Counter(w for r in train.collect() for w in [*_words(r.text), None])
    total, kinds = sum(counts.values()), len(counts)
    docs = spark.createDataFrame([(1, "the cat"), (2, "xq zzz"), (3, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in text_model.score_texts(docs, train).collect()}
    for doc, text in ((1, "the cat"), (2, "xq zzz"), (3, "")):
        tokens = [*_words(text), None]
        assert rows[doc].base_score == pytest.approx(sum(math.log10((counts[t] + 1) / (total + kinds + 1)) for t in tokens))
        assert rows[doc].n_known == sum(t in counts for t in tokens) and rows[doc].train_tokens == total
    assert rows[1].score > rows[2].score
    assert text_model.score_texts(odd_documents, odd_documents.limit(0)).count() == odd_documents.count()


def test_text_scores_use_every_string_of_the_training_texts(spark):
    """Random letters made up for the test: more distinct strings than a table of frequent ones may hold."""
    rng = np.random.default_rng(3)
    texts = [bytes(rng.integers(97, 123, 40_000, dtype=np.uint8)).decode() for _ in range(30)] + ["aaaa bbbb " * 50, "aaaa cccc"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    keys = [text_model.context_keys(np.frombuffer(t.encode(), np.uint8), np.array([0, len(t)])) for t in texts]
    strings, counts = np.unique(np.concatenate(keys[1:]), return_counts=True)
    assert len(strings) > 1 << 20
    whole = text_model.Trie(strings, counts)
    for row in text_model.score_texts(docs, docs.filter("doc_id > 0")).collect():
        assert row.score == pytest.approx(whole.log10(keys[row.doc_id]).sum(), rel=1e-6)


def test_slots_find_what_a_search_finds():
    rng = np.random.default_rng(1)
    table = np.unique(rng.integers(0, 1 << 48, 5000).astype(np.uint64))
    keys = np.concatenate([table[::3], rng.integers(0, 1 << 48, 5000).astype(np.uint64), table[-1:]])
    at, known = text_model.Slots(table).find(keys)
    assert (known == np.isin(keys, table)).all() and (table[at[known]] == keys[known]).all()
    assert not text_model.Slots(table[:0]).find(keys)[1].any()
