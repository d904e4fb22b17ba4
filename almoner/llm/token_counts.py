"""Token counts of documents without encoding every document.

Each text is cut where a byte-level tokenizer always starts a new pre-token.
The pieces are looked up in two tiers inside the task: first in a broadcast
table of frequent pre-tokens, then in a cache that the worker keeps. Only
pieces that neither tier knows are encoded, so pre-tokens are never shuffled
and the counts equal those of the tokenizer library on the whole text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almoner.llm.bytetext import slices, span_hashes
from almoner.llm.piece_cache import load_tokenizer, spaced_pieces, worker_cache
from almoner.llm.shipping import ship

FREQUENT_SLOTS = 1 << 17


def frequent_lengths(definition: str) -> tuple[np.ndarray, np.ndarray]:
    """(hash, number of tokens) in a table of fixed size for the pre-tokens in
    the tokenizer's own vocabulary, which training filled with the most
    frequent ones."""
    tokenizer = load_tokenizer(definition)
    known = [t for t in tokenizer.decode_batch([[i] for i in range(tokenizer.get_vocab_size())]) if t and "�" not in t]
    raw = [t.encode() for t in known]
    ends = np.cumsum([len(x) for x in raw])
    starts = ends - [len(x) for x in raw]
    hashes = span_hashes(np.frombuffer(b"".join(raw), np.uint8), starts, ends)
    lengths = [len(e.ids) for e in tokenizer.encode_batch_fast(known, add_special_tokens=False)]
    keys, counts = np.zeros(FREQUENT_SLOTS, np.uint64), np.zeros(FREQUENT_SLOTS, np.int32)
    slot = (hashes & np.uint64(FREQUENT_SLOTS - 1)).astype(np.int64)
    keys[slot], counts[slot] = hashes, lengths
    return keys, counts


def count_tokens(docs: DataFrame, definition: str, limit: int = 512,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, UTF-8 bytes, tokens and whether it has
    more than ``limit`` tokens.

    ``definition`` is the JSON text of a byte-level BPE tokenizer. Begin and
    end tokens are not added. A null or empty text has 0 bytes and 0 tokens;
    repeated rows are counted each; other columns of ``docs`` are ignored; an
    empty table gives no rows.
    """
    ship(docs.sparkSession)
    shared = docs.sparkSession.sparkContext.broadcast((definition, *frequent_lengths(definition)))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        definition, keys, counts = shared.value
        cache = worker_cache(definition)
        for batch in batches:
            n_bytes, n_tokens = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for i, j, data, offsets in slices(batch.column(1)):
                starts, ends, per_text = spaced_pieces(data, offsets)
                hashes = span_hashes(data, starts, ends)
                slot = (hashes & np.uint64(len(keys) - 1)).astype(np.int64)
                tokens = counts[slot].astype(np.int64)
                rare = np.flatnonzero(keys[slot] != hashes)
                tokens[rare] = cache.spans(hashes[rare], data, starts[rare], ends[rare])[1]
                total = np.append(0, np.cumsum(tokens))
                last = np.cumsum(per_text)
                n_bytes[i:j], n_tokens[i:j] = np.diff(offsets), total[last] - total[last - per_text]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n_bytes), pa.array(n_tokens), pa.array(n_tokens > limit)],
                ["id", "n_bytes", "n_tokens", "over_limit"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(count, f"id {kind}, n_bytes long, n_tokens long, over_limit boolean")
            .withColumnRenamed("id", id_col))
