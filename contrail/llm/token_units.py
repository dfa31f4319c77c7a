"""Byte-level BPE token ids for whole batches of texts, encoding each distinct piece once.

A byte-level tokenizer with the usual split pattern never joins a visible
character and the white space after it into one token.  Texts are cut there, which
is safe at any length, and most pieces (a space and a word) recur all the time: each
is encoded once and remembered, and texts are put together from the remembered ids.
"""

from __future__ import annotations

import functools
import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from contrail.llm.text_arrays import flat_text, hash_ranges

#: Remembered pieces; a worker that has met more forgets them and starts again.
MAX_PIECES = 500_000
#: Texts given to the tokenizer at a time; its answers take about a hundred bytes for each token.
TEXTS_AT_ONCE = 16

_SPACE = np.zeros(256, bool)
_SPACE[list(b" \t\n\v\f\r")] = True
_VISIBLE = np.zeros(256, bool)
_VISIBLE[0x21:0x7F] = True


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """The text of a tokenizer file; the folder defaults to the environment's TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def piece_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where pieces start: at each text, and at white space after an ASCII or a Latin-1 letter or sign.

    Other characters may be white space themselves, so no cut follows them.
    """
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = _SPACE[data[1:]] & _VISIBLE[data[:-1]]
    cut[2:-1] |= _SPACE[data[2:]] & (data[1:-1] >= 0x80) & (data[:-2] == 0xC3)
    cut[offsets] = True
    cut[-1] = False
    return np.flatnonzero(cut)


class PieceEncoder:
    """Token ids of texts, as ``tokenizers`` gives them without special tokens added.

    Remembered pieces lie in arrays, in the order met.  A table indexed by a piece's hash
    holds its place there; pieces whose slot was taken are looked up in a sorted list.
    """

    def __init__(self, tokenizer: str):
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        special = {i: t.content for i, t in self._tokenizer.get_added_tokens_decoder().items()}
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=True)
        #: Bytes that each id stands for: a byte-level token has one character for each byte.
        self._id_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        for token, i in vocabulary.items():
            self._id_bytes[i] = len(special[i].encode()) if i in special else len(token)
        self._forget()

    def _forget(self) -> None:
        self._slots = np.full(4 * MAX_PIECES, -1, np.int32)
        self._hashes = np.zeros(0, np.uint64)
        self._first = np.zeros(0, np.int64)
        self._count = np.zeros(0, np.int64)
        self._ids = np.zeros(0, np.uint32)
        self._late, self._late_places = np.zeros(0, np.uint64), np.zeros(0, np.int64)

    def _encode(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ids of pieces one after another, and how many each has.

        Pieces that begin with white space and end visibly stay apart when written one
        after another, so they are encoded as long texts and told apart by their bytes.
        """
        last = data[ends - 1]
        apart = _SPACE[data[starts]] & _VISIBLE[last]
        order = np.concatenate([np.flatnonzero(apart), np.flatnonzero(~apart)])
        pieces = [data[a:b].tobytes() for a, b in zip(starts[order].tolist(), ends[order].tolist())]
        joined = int(apart.sum())
        texts = [b"".join(pieces[k : min(k + 4096, joined)]) for k in range(0, joined, 4096)] + pieces[joined:]
        ids = np.concatenate([
            np.array(e.ids, np.uint32)
            for k in range(0, len(texts), TEXTS_AT_ONCE)
            for e in self._tokenizer.encode_batch_fast(
                [x.decode() for x in texts[k : k + TEXTS_AT_ONCE]], add_special_tokens=False
            )
        ])
        borders = np.concatenate(([0], np.cumsum(self._id_bytes[ids])))
        sizes = np.cumsum((ends - starts)[order])
        at = np.searchsorted(borders, sizes)
        if not np.array_equal(borders[at], sizes):
            raise ValueError("the tokenizer is not a byte-level one")
        count = np.diff(at, prepend=0)
        back = np.argsort(order)
        moved = np.repeat((at - count)[back] - (np.cumsum(count[back]) - count[back]), count[back])
        return ids[np.arange(len(ids)) + moved], count[back]

    def _learn(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> None:
        """Remember pieces with distinct hashes that are not yet known."""
        ids, count = self._encode(data, starts, ends)
        places = len(self._hashes) + np.arange(len(hashes))
        self._hashes = np.concatenate([self._hashes, hashes])
        self._first = np.concatenate([self._first, len(self._ids) + np.cumsum(count) - count])
        self._count = np.concatenate([self._count, count])
        self._ids = np.concatenate([self._ids, ids])
        slots = (hashes % np.uint64(len(self._slots))).astype(np.int64)
        free = self._slots[slots] < 0
        self._slots[slots[free]] = places[free]
        late = self._slots[slots] != places
        known = np.concatenate([self._late, hashes[late]])
        order = np.argsort(known)
        self._late, self._late_places = known[order], np.concatenate([self._late_places, places[late]])[order]

    def _find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each piece among the remembered ones, or -1."""
        if not len(self._hashes):
            return np.full(len(hashes), -1)
        places = self._slots[(hashes % np.uint64(len(self._slots))).astype(np.int64)].astype(np.int64)
        missed = np.flatnonzero((places < 0) | (self._hashes[places] != hashes))
        places[missed] = -1
        if len(self._late):
            at = np.minimum(np.searchsorted(self._late, hashes[missed]), len(self._late) - 1)
            places[missed] = np.where(self._late[at] == hashes[missed], self._late_places[at], -1)
        return places

    def _pieces(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The place of each piece among the remembered ones, and each text's first piece."""
        data, offsets = flat_text(column)
        starts = piece_starts(data, offsets)
        ends = np.append(starts[1:], len(data))[: len(starts)]
        hashes = hash_ranges(data, starts, ends)
        if len(self._hashes) > MAX_PIECES:
            self._forget()
        places = self._find(hashes)
        new = np.flatnonzero(places < 0)
        if len(new):
            distinct, example = np.unique(hashes[new], return_index=True)
            self._learn(data, starts[new[example]], ends[new[example]], distinct)
            places[new] = self._find(hashes[new])
        return places, np.searchsorted(starts, offsets)

    def lengths(self, column: pa.Array) -> np.ndarray:
        """Tokens in each text."""
        piece, rows = self._pieces(column)
        return np.diff(np.concatenate(([0], np.cumsum(self._count[piece])))[rows])

    def ids(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All texts' token ids one after another, and where each text starts and the last ends."""
        piece, rows = self._pieces(column)
        count = self._count[piece]
        ends = np.cumsum(count)
        total = int(ends[-1]) if len(ends) else 0
        at = np.arange(total) + np.repeat(self._first[piece] - (ends - count), count)
        return self._ids[at], np.concatenate(([0], ends))[rows]


@functools.lru_cache(maxsize=2)
def encoder(tokenizer: str) -> PieceEncoder:
    """One encoder for each Python worker, which keeps what it has learned between tasks.

    Spark runs a task for each core, so the tokenizer starts no threads of its own; each would hold memory.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return PieceEncoder(tokenizer)
