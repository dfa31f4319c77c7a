"""Byte-pair encoding against the reference library, and back to the same bytes."""

import base64
import hashlib
import random
import struct

import pytest
import tiktoken

from contrail.llm import byte_pairs
from contrail.llm.token_units import read_tokenizer


@pytest.fixture(scope="module")
def ranks():
    return read_tokenizer(byte_pairs.RANKS)


@pytest.fixture(scope="module")
def reference(ranks):
    pairs = {base64.b64decode(token): int(rank) for token, rank in map(str.split, ranks.splitlines())}
    return tiktoken.Encoding("test", pat_str=byte_pairs.SPLIT, mergeable_ranks=pairs, special_tokens={})


def made_up_texts() -> list[str | None]:
    """Invented texts with odd white space, scripts, signs, runs and special strings."""
    rng = random.Random(3)
    letters = "  aaabettthing\n\n\t'sé日-=#0011 　\x1c"
    texts = ["".join(rng.choice(letters) for _ in range(rng.randrange(80))) for _ in range(400)]
    return [
        None, "", " ", "\n\n  x", "I'm can't 'S", "<|endoftext|>", "a" * 50_000, " \n" * 30_000, "日本語" * 9_000,
        "".join(rng.choice("ab") for _ in range(40_000)), " word" * 300_000 + "\n\n  \n end", *texts, *texts[:5],
    ]


def test_ids_equal_the_reference_and_decode_to_the_text(spark, ranks, reference):
    texts = made_up_texts()
    rows = [(i, t, b"clash", "clash") for i, t in enumerate(texts)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, ids binary, decoded string").repartition(5)
    found = {r.doc_id: r for r in byte_pairs.encode_documents(documents, ranks).collect()}
    assert len(found) == len(texts)
    for i, text in enumerate(texts):
        ids = reference.encode_ordinary(text or "")
        assert bytes(found[i].ids) == struct.pack(f"<{len(ids)}I", *ids)
        assert bytes(found[i].decoded) == (text or "").encode()


def test_every_character_is_split_as_in_the_reference(ranks, reference):
    coder = byte_pairs.coder(ranks)
    for first in [*range(0, 0x32400, 256), *range(0xE0000, 0xE0200, 256)]:  # where characters are assigned
        text = "".join(f"a{chr(c)} {chr(c)}1" for c in range(first, first + 256) if not 0xD800 <= c < 0xE000)
        ids = reference.encode_ordinary(text)
        assert coder.encode(text) == struct.pack(f"<{len(ids)}I", *ids), hex(first)


def test_digests_of_a_folder(spark, odd, reference):
    documents = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd}/documents.parquet").collect()}
    found = byte_pairs.run_encoding_digests(spark, odd).collect()
    for r in found:
        text = documents[r.doc_id]
        ids = reference.encode_ordinary(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        assert (r.n_tokens, r.ids_sha256) == (len(ids), hashlib.sha256(packed).hexdigest())
        assert r.decoded_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_no_documents_and_a_vocabulary_without_all_bytes(spark, ranks):
    assert byte_pairs.encode_documents(spark.createDataFrame([], "doc_id long, text string"), ranks).count() == 0
    with pytest.raises(ValueError, match="single bytes"):
        byte_pairs.BytePairCoder("\n".join(ranks.splitlines()[1:]))
