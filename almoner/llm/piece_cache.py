"""Token ids of text pieces, looked up by hash before a tokenizer is asked.

Byte-pair tokenizers never join tokens across certain borders, such as the
white space before a word. A text cut only there can be encoded piece by
piece with the same result, and since pieces repeat, most of them need one
table lookup instead of an encoding. Tables are direct-mapped: a piece's hash
names its only slot, a newer piece replaces an older one, and memory stays
fixed whatever the texts hold.
"""

from __future__ import annotations

import os

import numpy as np

from almoner.llm.bytetext import SPACE

POOL_IDS = 1 << 23

_WORD = np.zeros(256, bool)
_WORD[[*range(48, 58), *range(65, 91), *range(97, 123)]] = True
#: Marks that are a pre-token class of their own beside ASCII letters and
#: digits. The apostrophe begins contractions, and <, | and > write special tokens.
_MARK = np.zeros(256, bool)
_MARK[[ord(c) for c in '!"#$%&()*+,-./:;=?@[]^_`{}~']] = True
#: Bytes that show a printable, non-space character when they follow a space.
#: The lead bytes 0xC2, 0xE1, 0xE2 and 0xE3 may begin Unicode white space.
_SOLID = np.zeros(256, bool)
_SOLID[0x21:0x7F] = True
_SOLID[0xC3:0xF5] = True
_SOLID[[0xE1, 0xE2, 0xE3]] = False


def _borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places where a text begins or marks meet letters or digits; one more than bytes."""
    border = np.zeros(len(data) + 1, bool)
    word, mark = _WORD[data], _MARK[data]
    border[1:-1] = (word[:-1] & mark[1:]) | (mark[:-1] & word[1:])
    border[offsets] = True
    return border


def spaced_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and count by text of pieces for tokenizers that keep white
    space and join one space to the word after it."""
    cut = _borders(data, offsets)[:-1]
    cut[:-1] |= (data[:-1] == 0x20) & _SOLID[data[1:]]
    starts = np.flatnonzero(cut)
    return starts, np.append(starts[1:], len(data)) if len(starts) else starts, np.diff(np.searchsorted(starts, offsets))


def solid_pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Starts, ends and count by text of pieces for tokenizers that drop white space."""
    border, solid = _borders(data, offsets), np.zeros(len(data) + 2, bool)
    solid[1:-1] = ~SPACE[data]
    starts = np.flatnonzero(solid[1:-1] & (~solid[:-2] | border[:-1]))
    ends = np.flatnonzero(solid[1:-1] & (~solid[2:] | border[1:])) + 1
    return starts, ends, np.diff(np.searchsorted(starts, offsets))


def load_tokenizer(definition: str):
    """A tokenizer from its JSON text, working on the calling thread only.
    Special strings inside texts are handled as the library does by default."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCache:
    """Ids of pieces by hash: ``spans`` gives where each piece's ids lie in ``pool``."""

    def __init__(self, tokenizer, slots: int = 1 << 21):
        self.tokenizer, self.mask = tokenizer, np.uint64(slots - 1)
        self.keys = np.zeros(slots, np.uint64)
        self.starts, self.lengths = np.zeros(slots, np.int64), np.zeros(slots, np.int32)
        self.pool, self.used = np.zeros(1 << 20, np.int32), 0

    def _keep(self, ids: np.ndarray) -> int:
        while self.used + len(ids) > len(self.pool):
            self.pool = np.concatenate([self.pool, np.zeros_like(self.pool)])
        self.pool[self.used:self.used + len(ids)] = ids
        self.used += len(ids)
        return self.used - len(ids)

    def spans(self, hashes: np.ndarray, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start in ``pool``, number of ids) of each piece ``data[start:end]``."""
        if self.used > POOL_IDS:
            self.keys[:], self.used = 0, 0
        slot = (hashes & self.mask).astype(np.int64)
        at, length = self.starts[slot], self.lengths[slot]
        missed = np.flatnonzero(self.keys[slot] != hashes)
        if len(missed):
            new, first, which = np.unique(hashes[missed], return_index=True, return_inverse=True)
            raw = data.tobytes()
            bounds = zip(starts[missed[first]].tolist(), ends[missed[first]].tolist())
            encoded = self.tokenizer.encode_batch_fast([raw[a:b].decode() for a, b in bounds], add_special_tokens=False)
            ids = [e.ids for e in encoded]
            sizes = np.fromiter(map(len, ids), np.int64, len(ids))
            begin = self._keep(np.fromiter((i for x in ids for i in x), np.int32, int(sizes.sum())))
            places = begin + np.cumsum(sizes) - sizes
            at[missed], length[missed] = places[which], sizes[which]
            slot = (new & self.mask).astype(np.int64)
            self.keys[slot], self.starts[slot], self.lengths[slot] = new, places, sizes
        return at, length

    def ids(self, at: np.ndarray, length: np.ndarray) -> np.ndarray:
        """The ids of all pieces, one after another."""
        ends = np.cumsum(length, dtype=np.int64)
        total = int(ends[-1]) if len(ends) else 0
        return self.pool[np.repeat(at - (ends - length), length) + np.arange(total)]


_kept: dict[str, PieceCache] = {}


def worker_cache(definition: str) -> PieceCache:
    """The cache for a tokenizer that this worker keeps from task to task."""
    if definition not in _kept:
        _kept.clear()
        _kept[definition] = PieceCache(load_tokenizer(definition))
    return _kept[definition]
