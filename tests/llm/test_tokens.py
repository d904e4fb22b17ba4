"""Token counts, packed windows and token matrices against the tokenizer library."""

import zlib

import numpy as np

from almoner.llm import packing, token_counts, token_matrices
from almoner.llm.piece_cache import load_tokenizer


def _encoded(docs, definition):
    tokenizer = load_tokenizer(definition)
    return {r.doc_id: tokenizer.encode(r.text or "", add_special_tokens=False).ids for r in docs.select("doc_id", "text").collect()}


def test_counts_equal_the_library(odd_documents, tokenizer_definition):
    definition = tokenizer_definition("byte_bpe_50k.json")
    expected = _encoded(odd_documents, definition)
    rows = token_counts.count_tokens(odd_documents, definition, limit=20).collect()
    assert {r.doc_id: r.n_tokens for r in rows} == {k: len(v) for k, v in expected.items()}
    assert all(r.over_limit == (r.n_tokens > 20) for r in rows) and len(rows) == len(expected)
    assert token_counts.count_tokens(odd_documents.limit(0), definition).count() == 0


def test_packed_windows_hold_every_token_once(odd_documents, tokenizer_definition):
    definition = tokenizer_definition("word_bpe_49k.json")
    ids = {k: np.array([*v, 1], "<u4") for k, v in _encoded(odd_documents, definition).items()}
    rows = packing.pack(odd_documents, definition, window=2048, end_id=1).collect()
    for r in rows:
        part = ids[r.doc_id][r.start:r.start + r.length]
        assert r.ids == part.tolist() and r.ids_crc32 == zlib.crc32(part.tobytes()) and r.doc_tokens == len(ids[r.doc_id])
    assert sum(r.length for r in rows) == sum(map(len, ids.values()))
    by_sequence = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == by_sequence.get(r.sequence_id, 0)
        by_sequence[r.sequence_id] = r.offset + r.length
    assert max(by_sequence.values()) <= 2048 and sorted(by_sequence) == list(range(len(by_sequence)))
    assert packing.pack(odd_documents.limit(0), definition).count() == 0


def test_plan_uses_each_piece_once_and_fills_windows():
    sizes = packing.class_sizes(2048)
    pieces = np.random.default_rng(1).integers(0, 500, len(sizes))
    plan = packing.plan_windows(pieces, sizes)
    assert (sum(window * repeats for window, repeats in plan) == pieces).all()
    assert all(window @ sizes <= 2048 for window, _ in plan)
    # No plan has fewer windows than the pieces fill, or than there are pieces over half a window.
    least = max(pieces @ sizes / 2048, pieces[sizes > 1024].sum())
    assert sum(repeats for _, repeats in plan) <= 1.05 * least


def test_places_lie_side_by_side():
    pick = np.random.default_rng(2)
    tables = [np.bincount(pick.integers(1, 2049, 5000), minlength=2049), np.bincount(pick.integers(1, 300, 5000), minlength=2049),
              np.bincount([2] * 100_000, minlength=2049), np.bincount([70] * 5000 + [2048] * 3 + [1], minlength=2049), np.zeros(2049, np.int64)]
    for pieces in tables:
        length = np.repeat(np.arange(2049), pieces)
        number = np.concatenate([np.arange(n) for n in pieces]).astype(np.int64)
        sequence, offset = packing.Places(pieces).find(length, number)
        order = np.lexsort((offset, sequence))
        ends = (offset + length)[order]
        new = np.append(True, sequence[order][1:] != sequence[order][:-1])[:len(order)]
        assert (offset[order] == np.where(new, 0, np.append(0, ends[:-1])[:len(order)])).all() and (ends <= 2048).all()
        windows = len(np.unique(sequence))
        assert windows == (sequence.max() + 1 if len(sequence) else 0)
        assert windows <= 1.05 * max(length.sum() / 2048, (length > 1024).sum()) + 1


def test_least_squares_is_never_negative_and_exact_where_possible():
    a = np.array([[1.0, 1, 0], [0, 1, 1], [0, 0, 1]])
    assert np.allclose(packing.nonnegative_least_squares(a, a @ [2.0, 0, 3]), [2, 0, 3])
    assert (packing.nonnegative_least_squares(a, np.array([-1.0, 2, -1])) >= 0).all()


def test_best_fit_takes_the_tightest_row():
    rows = token_matrices.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert rows == [[0, 2], [1, 3, 4]]


def test_matrices_round_trip(odd_documents, tokenizer_definition):
    definition = tokenizer_definition("word_bpe_49k.json")
    expected = {k: [*v, 7] for k, v in _encoded(odd_documents, definition).items()}
    found = {k: [None] * len(v) for k, v in expected.items()}
    for r in token_matrices.token_matrices(odd_documents, definition, end_id=7, width=64).collect():
        ids, positions = np.frombuffer(r.ids, "<u4"), np.frombuffer(r.positions, "<u2")
        for doc, start, a, b in zip(r.doc_ids, r.doc_starts, r.segment_ends, r.segment_ends[1:]):
            found[doc][start:start + b - a] = ids[a:b].tolist()
            assert positions[a:b].tolist() == list(range(b - a))
    assert found == expected
