"""Finding licences in texts with a positional index of rare words.

A first pass over the texts counts in how many of them every licence word
occurs. The words of each whole licence text that are rarest there form an
index: word, licence, place. The second pass looks up the places of these words
in a text. Each proposes where a licence would begin, and where enough
different words propose the same beginning, give or take a few words, the
licence's mandatory key phrase must stand at its own place. Shorter phrases,
which are exact or nothing, are looked up from their rarest word on.

Everything is expressed with Spark's own functions, and a text is scanned where
it is read: nothing is shuffled but the counts.
"""

from __future__ import annotations

import json
import math
import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from almoner.llm.license_texts import KEY_PHRASES, LICENSE_TEXTS

#: label: mandatory phrases, each consecutive words.
BASE_PHRASES = {
    "cc-by": ["cc by"],
    "gpl": ["general public license"],
    "reserved": ["all rights reserved"],
}
TEMPLATE_PHRASES = {
    "agpl": ["affero general public license"],
    "apache": ["apache license"],
    "bsd": ["bsd license"],
    "cc0": ["cc0", "creative commons zero"],
    "creative-commons": ["creative commons attribution"],
    "isc": ["isc license"],
    "lgpl": ["lesser general public license"],
    "mit": ["mit license"],
    "mpl": ["mozilla public license"],
    "public-domain": ["released into the public domain"],
    "unlicense": ["unlicense"],
}
#: Words that often stand near a licence phrase and confirm it.
CONTEXT_WORDS = ("licensed", "released", "under", "version", "terms", "copyright", "conditions", "work")
CONTEXT_REACH = 8

#: A licence is proposed where NEEDED of its RARE_WORDS agree on a beginning within SHIFT words.
RARE_WORDS = 12
NEEDED = 8
SHIFT = 16

#: What lies between words of lower-cased text.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: str) -> Column:
    """The words of a text in order. Lower-casing would turn one character
    beyond ASCII, the Kelvin sign, into a letter, so that one is replaced."""
    lowered = F.lower(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _text_words(text: str) -> list[str]:
    return [word for word in re.split(BETWEEN_WORDS, text.lower()) if word]


def _known(lexicon: list[str]) -> Column:
    """The words of a text that are in ``lexicon``, each once."""
    return F.array_distinct(F.filter("words", lambda word: word.isin(lexicon)))


def _rarity(words: DataFrame, lexicon: list[str]) -> dict[str, float]:
    """The inverse document frequency of every licence word."""
    seen = (words.select(F.explode(_known(lexicon)).alias("word"))
            .groupBy("word").count().collect())  # at most one row for each licence word
    frequency, texts = {row["word"]: row["count"] for row in seen}, words.count()
    return {word: math.log((texts + 1) / (frequency.get(word, 0) + 0.5)) for word in lexicon}


def _rare_word_index(rarity: dict[str, float]) -> dict[str, list[dict[str, int]]]:
    """word: its number, licence and place for the rarest words of each licence text."""
    index: dict[str, list[dict[str, int]]] = {}
    for licence, text in enumerate(LICENSE_TEXTS.values()):
        words = _text_words(text)
        rarest = sorted(set(words), key=lambda word: (-rarity[word], word))[:RARE_WORDS]
        for place, word in enumerate(words):
            if word in rarest:
                index.setdefault(word, []).append({"word": rarest.index(word), "licence": licence, "place": place})
    return index


def _beginning(licence: Column, start: Column) -> Column:
    """A licence and the stretch of SHIFT words in which it would begin, as one number."""
    return licence * (1 << 32) + F.floor((start + (1 << 16)) / SHIFT)


def _proposed(places: str, index: dict[str, list[dict[str, int]]]) -> Column:
    """The beginnings on which at least NEEDED different rare words agree. A word speaks for
    two neighbouring stretches, so that any two beginnings within SHIFT words meet in one."""
    postings = F.from_json(F.lit(json.dumps(index)), "map<string,array<struct<word:bigint,licence:bigint,place:bigint>>>")

    def votes(place: Column) -> Column:
        def vote(posting: Column) -> Column:
            begins = _beginning(posting["licence"], place["at"] - posting["place"])
            return F.array(begins * RARE_WORDS + posting["word"], (begins + 1) * RARE_WORDS + posting["word"])

        return F.flatten(F.transform(postings[place["word"]], vote))

    rare = F.filter(places, lambda p: p["word"].isin(list(index)))
    each = F.array_distinct(F.flatten(F.transform(rare, votes)))
    every = F.array_sort(F.transform(each, lambda vote: F.floor(vote / RARE_WORDS)))
    agreed = F.transform(F.array(every), lambda all_: F.filter(all_, lambda b, i: F.get(all_, i + (NEEDED - 1)) == b))
    return F.array_distinct(F.flatten(agreed))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: id, n_words, n_base, first_word, last_word,
    base_labels, labels, score and places (label and start of every phrase).

    Words are runs of ASCII letters and digits and of all characters beyond
    ASCII; A-Z are lower-cased. n_base counts all places of base phrases, and
    first_word and last_word are their smallest and largest start (null
    without any). Labels are distinct, sorted and comma-joined, or empty; a
    whole licence text has its label without being named. The score is the
    share of a phrase's rarity that usual words near it also confirm. A
    null text is an empty one; repeated rows are scanned each; other columns
    are ignored; an empty table gives no rows.
    """
    phrases = [(label, phrase.split(), base) for group, base in ((BASE_PHRASES, True), (TEMPLATE_PHRASES, False))
               for label, found in group.items() for phrase in found]
    keys = {label: phrase.split() for label, phrase in KEY_PHRASES.items()}
    read = docs.select(F.col(id_col).alias("id"), _words(text_col).alias("words"))
    rarity = _rarity(read, sorted({w for _, words, _ in phrases for w in words} | set(CONTEXT_WORDS)
                                  | {w for text in LICENSE_TEXTS.values() for w in _text_words(text)}))
    index = _rare_word_index(rarity)

    # Places are noted where all words of some phrase occur; no other text can have one.
    exact = [words for _, words, _ in phrases] + list(keys.values())
    lexicon = sorted({w for words in exact for w in words} | set(CONTEXT_WORDS) | set(index))
    possible = [reduce(Column.__and__, (F.array_contains("present", word) for word in sorted(set(words), key=lambda w: (-rarity[w], w))))
                for words in exact]
    places = F.filter(F.transform("words", lambda w, i: F.struct(i.cast("long").alias("at"), w.alias("word"))),
                      lambda p: p["word"].isin(lexicon))
    none = F.array().cast("array<struct<at:bigint,word:string>>")
    found = (read.withColumn("present", _known(lexicon))
             .select("id", F.size("words").cast("long").alias("n_words"),
                     F.when(reduce(Column.__or__, possible), places).otherwise(none).alias("places")))

    def starts(words: list[str]) -> Column:
        """Where all words of a phrase stand at their relative places, looked up from the rarest word on."""
        def begins(k: int) -> Column:
            return F.transform(F.filter("places", lambda p: p["word"] == words[k]), lambda p: p["at"] - k)

        return reduce(F.array_intersect, map(begins, sorted(range(len(words)), key=lambda k: (-rarity[words[k]], k))))

    def labelled(label: str, base: bool, words: list[str], at: Column) -> Column:
        return F.transform(at, lambda a: F.struct(
            F.lit(label).alias("label"), F.lit(base).alias("base"), a.alias("at"), F.lit(len(words)).alias("words"),
            F.lit(sum(rarity[w] for w in words)).alias("rarity")))

    def verified(number: int, label: str) -> Column:
        """The places of a licence's key phrase that fit a proposed beginning."""
        words, key = _text_words(LICENSE_TEXTS[label]), keys[label]
        before = next(k for k in range(len(words)) if words[k:k + len(key)] == key)
        return F.filter(starts(key), lambda at: F.array_contains("proposed", _beginning(F.lit(number).cast("long"), at - before))
                        | F.array_contains("proposed", _beginning(F.lit(number).cast("long"), at - before) + 1))

    hits = F.concat(*(labelled(label, base, words, starts(words)) for label, words, base in phrases),
                    *(labelled(label, False, keys[label], verified(n, label)) for n, label in enumerate(LICENSE_TEXTS)))
    some = F.size("places") > 0
    found = (found.withColumn("proposed", F.when(some, _proposed("places", index)))
             .withColumn("hits", F.when(some, hits).otherwise(F.array())))

    context = F.create_map(*(x for w in CONTEXT_WORDS for x in (F.lit(w), F.lit(rarity[w]))))
    near = lambda hit: F.aggregate(F.array_distinct(F.transform(F.filter("places", lambda p: p["word"].isin(*CONTEXT_WORDS) & p["at"].between(
        hit["at"] - CONTEXT_REACH, hit["at"] + hit["words"] + CONTEXT_REACH)), lambda p: p["word"])), F.lit(0.0), lambda s, w: s + context[w])
    confirmed = F.transform("hits", lambda hit: (hit["rarity"] + near(hit)) / (hit["rarity"] + sum(rarity[w] for w in CONTEXT_WORDS)))
    names = lambda hits: F.array_join(F.array_sort(F.array_distinct(F.transform(hits, lambda hit: hit["label"]))), ",")
    return found.withColumn("base", F.filter("hits", lambda hit: hit["base"])).select(
        F.col("id").alias(id_col), "n_words", F.size("base").cast("long").alias("n_base"),
        F.array_min("base.at").alias("first_word"), F.array_max("base.at").alias("last_word"),
        names("base").alias("base_labels"), names("hits").alias("labels"),
        F.coalesce(F.array_max(confirmed), F.lit(0.0)).alias("score"),
        F.transform("hits", lambda hit: F.struct(hit["label"].alias("label"), hit["at"].alias("at"))).alias("places"))
