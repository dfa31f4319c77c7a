"""Byte-pair encoding and decoding with exact merges, in time linear in the text.

A vocabulary of ranked byte strings defines the merges: the adjacent pair of lowest rank is
joined first.  The tokens that this leaves are the only ones of which every adjacent pair
would itself stay two tokens.  So a piece is read from its start: the longest token that
stays apart from the one before it is taken, and where none does, the last choice is taken
back and its end is marked as a dead end.  Each position is left for good at most once.

An Aho-Corasick automaton finds all tokens of a piece in one pass; it reads characters, so
each byte stands as the Latin-1 character of its number.
"""

from __future__ import annotations

import base64
import functools
from collections.abc import Callable, Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import slices
from contrail.llm.token_units import read_tokenizer

RANKS = "byte_bpe_50k.tiktoken"
#: Texts are split by this pattern, and each match is encoded by itself.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Pieces and pairs of tokens that a worker remembers; it forgets all pieces when it has met more.
MAX_PIECES = 300_000
MAX_PAIRS = 1 << 18
#: Longer pieces are rare and not remembered.
LONGEST_REMEMBERED = 64
#: Characters split at a time, and bytes of a piece whose tokens are listed at a time.
STRETCH = 1 << 20
BLOCK = 1 << 14

_NEVER = 1 << 62  # the rank of what is no token


class _Remembered(dict):
    """What a function gives for each piece; short pieces are computed once."""

    def __init__(self, compute: Callable[[str], bytes]):
        super().__init__()
        self._compute = compute

    def __missing__(self, piece: str) -> bytes:
        value = self._compute(piece)
        if len(piece) <= LONGEST_REMEMBERED:
            self[piece] = value
        return value


class BytePairCoder:
    """Token ids of texts and back; ``ranks`` is the text of a rank file (base64 token, space, id on each line)."""

    def __init__(self, ranks: str):
        pairs = [line.split() for line in ranks.splitlines() if line.strip()]
        self._ids = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self._tokens = {i: token for token, i in self._ids.items()}
        if any(bytes([b]) not in self._ids for b in range(256)):
            raise ValueError("the vocabulary lacks single bytes, so some texts have no encoding")
        self._longest = max(map(len, self._ids))
        self._lengths = {i: len(token) for token, i in self._ids.items()}
        #: The longest token that is a shorter beginning of each token.
        self._shorter = {
            i: next((self._ids[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in self._ids), None)
            for token, i in self._ids.items()
        }
        self._automaton = ahocorasick.Automaton()
        for token, i in self._ids.items():
            self._automaton.add_word(token.decode("latin-1"), (i, len(token)))
        self._automaton.make_automaton()
        self._split = regex.compile(SPLIT)
        self._word_end = regex.compile(r"(?<=\S)\s")
        self._pieces = _Remembered(lambda piece: np.array(self.encode_piece(piece.encode()), "<u4").tobytes())
        self._stay_apart = functools.lru_cache(MAX_PAIRS)(self._merge_to_themselves)

    def _merge_to_themselves(self, left: int, right: int) -> bool:
        """Whether the merges of both tokens' bytes end with these two tokens, so none joins bytes of both."""
        ranks = self._ids.get
        parts = [bytes([b]) for b in self._tokens[left] + self._tokens[right]]
        border = self._lengths[left] - 1  # the pair that holds bytes of both
        joined = [ranks(a + b, _NEVER) for a, b in zip(parts, parts[1:])]
        while (rank := min(joined)) != _NEVER:
            i = joined.index(rank)
            if i == border:
                return False
            border -= i < border
            parts[i : i + 2] = [parts[i] + parts[i + 1]]
            del joined[i]
            if i:
                joined[i - 1] = ranks(parts[i - 1] + parts[i], _NEVER)
            if i < len(joined):
                joined[i] = ranks(parts[i] + parts[i + 1], _NEVER)
        return True

    def _longest_from(self, piece: str, block: int) -> dict[int, int]:
        """The longest token that starts at each position of a block, by the position before it."""
        first = block * BLOCK
        found = self._automaton.iter(piece, first, min(len(piece), first + BLOCK + self._longest))
        return {last - length: token for last, (token, length) in found}

    def encode_piece(self, piece: bytes) -> list[int]:
        """The ids of one match of the split pattern."""
        if piece in self._ids:
            return [self._ids[piece]]
        text, lengths, shorter, stay_apart = piece.decode("latin-1"), self._lengths, self._shorter, self._stay_apart
        dead = bytearray(len(piece) + 1)
        chosen: list[int] = []
        at, block, longest = 0, -1, {}
        while at < len(piece):
            if at // BLOCK != block:
                block = at // BLOCK
                longest = self._longest_from(text, block)
            token = longest[at - 1]
            while token is not None and (dead[at + lengths[token]] or chosen and not stay_apart(chosen[-1], token)):
                token = shorter[token]
            if token is None:
                dead[at] = 1
                at -= lengths[chosen.pop()]
            else:
                chosen.append(token)
                at += lengths[token]
        return chosen

    def _stretches(self, text: str) -> Iterator[str]:
        """Long texts in parts that end where a word ends, which no match of the pattern crosses."""
        start = 0
        while len(text) - start > STRETCH and (cut := self._word_end.search(text, start + STRETCH)):
            yield text[start : cut.start()]
            start = cut.start()
        yield text[start:] if start else text

    def encode(self, text: str) -> bytes:
        """All ids of a text as little-endian unsigned 32-bit integers."""
        return b"".join(map(self._encode_stretch, self._stretches(text)))

    def _encode_stretch(self, text: str) -> bytes:
        if len(self._pieces) > MAX_PIECES:
            self._pieces.clear()
        return b"".join(map(self._pieces.__getitem__, self._split.findall(text)))

    def decode(self, ids: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        numbers = np.frombuffer(ids, "<u4")
        token = self._tokens.__getitem__
        return b"".join(b"".join(map(token, numbers[k : k + STRETCH].tolist())) for k in range(0, len(numbers), STRETCH))


@functools.lru_cache(maxsize=2)
def coder(ranks: str) -> BytePairCoder:
    """One coder for each Python worker, which keeps what it has met between tasks."""
    return BytePairCoder(ranks)


def coded(ranks: str) -> Callable[[Column], Column]:
    """A column function from texts to their packed token ``ids`` and the bytes ``decoded`` from these.

    A null text counts as empty and has no ids.  Strings that look like special tokens are ordinary text.
    Results go back to Spark a few megabytes at a time.
    """

    def both_ways(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = coder(ranks)
        for column in columns:
            for part in slices(column):
                ids = [known.encode(text.as_py() or "") for text in part]
                back = [known.decode(packed) for packed in ids]
                yield pa.StructArray.from_arrays([pa.array(ids, pa.binary()), pa.array(back, pa.binary())], ["ids", "decoded"])

    return F.arrow_udf(both_ways, "ids binary, decoded binary").asNondeterministic()


def encode_documents(documents: DataFrame, ranks: str) -> DataFrame:
    """Per document: its packed ``ids`` and the bytes ``decoded`` from them, which equal the text's UTF-8."""
    return documents.select("doc_id", coded(ranks)(F.col("text")).alias("coded")).select("doc_id", "coded.*")


def run_encoding_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents with digests of their ids and of what those decode to."""
    coded = encode_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer(RANKS))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
