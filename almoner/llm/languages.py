"""Language identification for documents that may mix languages.

Training counts hashed runs of four bytes by language over all labelled texts.
A document is a mixture: each stretch of text comes from one of its
languages, and expectation-maximisation finds the proportions from the
stretches' likelihoods. Which languages a document has is chosen by
likelihood less a cost for every further language. The model is one matrix
of languages by 65,536 runs, whatever the size of the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.bytetext import LOWER, SPACE, slices
from almoner.llm.shipping import ship

RUN = 4
RUNS = 1 << 16
STRETCH = 24
UNDETERMINED = "und"

_PLAIN = np.where(SPACE, np.uint8(32), LOWER)


def run_codes(data: np.ndarray) -> np.ndarray:
    """The hashed code of every run of four bytes, white space counted as a space."""
    plain = _PLAIN[data].astype(np.uint32)
    if len(plain) < RUN:
        return plain[:0]
    joined = (plain[:-3] << 24) | (plain[1:-2] << 16) | (plain[2:-1] << 8) | plain[3:]
    return (joined * np.uint32(2654435761)) >> np.uint32(16)


def fit(docs: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[list[str], np.ndarray]:
    """(languages, log-likelihood of each run by language) from all rows with a text and a label."""
    ship(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            labels = batch.column(1).to_pylist()
            for i, j, data, offsets in slices(batch.column(0)):
                codes = np.append(run_codes(data), np.zeros(min(RUN - 1, len(data)), np.uint32))
                inside = np.ones(len(data), bool)
                for k in range(1, RUN):
                    inside[np.maximum(offsets[1:] - k, 0)[offsets[1:] > 0]] = False
                label = np.array(labels[i:j])
                each = np.repeat(np.arange(j - i), np.diff(offsets))
                for name in set(labels[i:j]):
                    own = codes[inside & (label == name)[each]]
                    counts[name] = counts.get(name, 0) + np.bincount(own, minlength=RUNS)
        for name, found in counts.items():
            seen = np.flatnonzero(found)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(seen), pa.string()), pa.array(seen, pa.int32()),
                                              pa.array(found[seen], pa.int64())], ["lang", "run", "n"])

    labelled = docs.select(F.col(text_col).alias("text"), F.col(lang_col).alias("lang")).dropna()
    counts = (labelled.mapInArrow(count, "lang string, run int, n long")
              .groupBy("lang", "run").agg(F.sum("n").alias("n")).toArrow().to_pandas())  # at most RUNS for each language
    names = sorted(counts["lang"].unique())
    table = np.full((RUNS, len(names)), 0.1)
    table[counts["run"].to_numpy(int), np.searchsorted(names, counts["lang"].to_numpy(str)) if names else []] += counts["n"].to_numpy(float)
    # Runs overlap, so each byte is seen RUN times; the division keeps likelihoods honest.
    return names, (np.log(table / table.sum(axis=0)) / RUN).astype(np.float32)


def proportions(likelihood: np.ndarray, rounds: int = 40) -> tuple[np.ndarray, float]:
    """Maximum-likelihood shares of the columns over the rows, and their log-likelihood."""
    shares = np.full(likelihood.shape[1], 1.0 / likelihood.shape[1])
    top = likelihood.max(axis=1, keepdims=True)
    scaled = np.exp(likelihood - top)
    for _ in range(rounds):
        weighted = scaled * shares
        total = weighted.sum(axis=1, keepdims=True)
        new = (weighted / total).mean(axis=0)
        done = np.abs(new - shares).max() < 1e-4
        shares = new
        if done:
            break
    return shares, float((np.log((scaled * shares).sum(axis=1, keepdims=True)) + top).sum())


def mixture(likelihood: np.ndarray, cost: float) -> dict[int, float]:
    """Shares of the languages whose mixture has the best likelihood after
    paying ``cost`` and half the log of the stretches for each beyond the first."""
    alone = likelihood.sum(axis=0)
    best, chosen = int(np.argmax(alone)), float(alone.max())
    shares = {best: 1.0}
    price = cost + 0.5 * np.log(len(likelihood))
    if likelihood.max(axis=1).sum() - chosen <= price:  # no mixture can earn its price
        return shares
    order = np.argsort(-proportions(likelihood)[0], kind="stable")
    for k in range(2, len(order) + 1):
        found, value = proportions(likelihood[:, order[:k]])
        if value - price * (k - 1) > chosen:
            chosen, shares = value - price * (k - 1), dict(zip(order[:k].tolist(), found.tolist()))
    return shares


def identify(docs: DataFrame, model: tuple[list[str], np.ndarray], cost: float = 8.0,
             text_col: str = "text") -> DataFrame:
    """``docs`` with lang_pred, lang_score (0 to 1), and lang_shares, the share
    of each language found.

    lang_pred has the largest share, and lang_score is that share times the
    chance that no other language alone explains the text better. A text that
    is null or has no letter is ``und`` with score 0, and so are all texts for
    a model without languages. Columns of those names are replaced."""
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        names, table = shared.value
        found = []
        for text in texts:
            text = text.as_py()
            if not names or text is None or not any(map(str.isalpha, text)):
                found.append({"lang": UNDETERMINED, "score": 0.0, "shares": []})
                continue
            data = np.frombuffer(b"  " + text.encode() + b"  ", np.uint8)
            parts = []
            for first in range(0, len(data), 1 << 18):
                codes = run_codes(data[first:first + (1 << 18) + RUN - 1])
                if len(codes):
                    parts.append(np.add.reduceat(table[codes], np.arange(0, len(codes), STRETCH), axis=0))
            likelihood = np.concatenate(parts).astype(np.float64)
            shares = mixture(likelihood, cost)
            best = max(shares, key=shares.get)
            alone = likelihood.sum(axis=0)
            sure = 1.0 if len(shares) > 1 else 1.0 / np.exp(np.clip(alone - alone[best], -700, 0)).sum()
            found.append({"lang": names[best], "score": min(1.0, shares[best] * float(sure)),
                          "shares": [{"lang": names[k], "share": s} for k, s in sorted(shares.items(), key=lambda x: -x[1])]})
        return pa.array(found, pa.struct([("lang", pa.string()), ("score", pa.float64()), (
            "shares", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))]))

    kind = "struct<lang:string,score:double,shares:array<struct<lang:string,share:double>>>"
    return (docs.withColumn("lang_found", F.arrow_udf(predict, kind)(F.col(text_col)))
            .withColumns({"lang_pred": F.col("lang_found.lang"), "lang_score": F.col("lang_found.score"),
                          "lang_shares": F.col("lang_found.shares")}).drop("lang_found"))
