"""The quality classifier learns from whole texts."""

import random

import numpy as np
import pytest

from contrail.llm import byte_classifier
from contrail.llm.byte_classifier import learn_quality, quality_score


def test_faults_late_in_a_text_are_learned(spark):
    # Made-up texts: all begin alike, and the bad ones end in deliberately corrupted text.
    rng = random.Random(5)
    clean = lambda size: " ".join(rng.choice(["river", "stone", "walks", "green", "house"]) for _ in range(size))
    texts = [(i, clean(1500) + (" " + clean(150) if i % 2 else " #$%&|" * 150), i % 2) for i in range(14)]
    rows = spark.createDataFrame(texts, "doc_id long, text string, quality int")
    network = learn_quality(rows.select("doc_id", "text"), rows.filter("doc_id < 10").select("doc_id", "quality"))
    held = rows.filter("doc_id >= 10").withColumn("score", quality_score(network)("text"))
    assert held.filter("(score >= 0.5) != (quality = 1)").count() == 0


def plain_score(network: byte_classifier.ByteNetwork, text: str | None) -> float:
    """The network's answer for one text, filter position by filter position."""
    raw = (text or "").encode()
    blocks = max(1, -(-len(raw) // byte_classifier.BLOCK))
    padded = raw + bytes(blocks * byte_classifier.BLOCK + byte_classifier.WIDTH - len(raw))
    answer = lambda at: sum(network.filters[k][padded[at + k]].astype(float) for k in range(byte_classifier.WIDTH))
    peaks = [np.max([answer(b * byte_classifier.BLOCK + i) for i in range(byte_classifier.BLOCK)], axis=0) for b in range(blocks)]
    chunks = np.tanh([np.maximum(a, b) / 4 for a, b in zip(peaks, [*peaks[1:], peaks[-1]])])
    features = np.concatenate([chunks.mean(axis=0), chunks.max(axis=0), chunks.min(axis=0)])
    return 1 / (1 + np.exp(-(features @ network.output + network.bias[0])))


def test_scores_match_plain_computation(spark):
    network = byte_classifier.ByteNetwork(seed=3)
    network.output = np.random.default_rng(5).normal(0, 1, len(network.output)).astype(np.float32)
    texts = ["", None, "a", "é" * 200, "x" * 255, "x" * 256, "x" * 257 + "!", "Some words, and more. " * 45, "\0\0 \n"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(2)
    scored = frame.select("doc_id", byte_classifier.quality_score(network)(frame["text"]).alias("score")).collect()
    assert len(scored) == len(texts)
    for row in scored:
        assert row.score == pytest.approx(plain_score(network, texts[row.doc_id]), abs=1e-4)
