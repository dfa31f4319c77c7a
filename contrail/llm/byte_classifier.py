"""Quality classifier: a small convolutional network over the bytes of a text.

Filters of a few bytes' width slide over the whole text.  Their strongest answers in
overlapping chunks, and the mean, greatest and least of those over all chunks, go into one
probability that the text is good.  Nothing but the text's bytes is an input.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.text_arrays import text_function

WIDTH = 6  # bytes under a filter; even, as bytes are looked up in pairs
FILTERS = 16
BLOCK = 256  # a chunk is two neighbouring blocks
#: The network learns from so many labelled documents of each class.
SAMPLE_DOCUMENTS = 1000
#: Bytes of text worked on at a time while learning, unless a single text is longer.
LEARN_BYTES = 1 << 18
STEPS = 400
THRESHOLD = 0.3


def _blocks(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' blocks, each with the bytes that filters at its end reach into, and each text's first block."""
    counts = np.array([max(1, -(-len(t) // BLOCK)) for t in texts])
    first = np.concatenate(([0], np.cumsum(counts)))
    out = np.zeros((first[-1], BLOCK + WIDTH - 1), np.uint8)
    for text, start, count in zip(texts, first.tolist(), counts.tolist()):
        padded = np.zeros((count + 1) * BLOCK, np.uint8)
        padded[: len(text)] = np.frombuffer(text, np.uint8)
        out[start : start + count] = np.lib.stride_tricks.sliding_window_view(padded, BLOCK + WIDTH - 1)[::BLOCK][:count]
    return out, first


def _pool(peaks: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Mean, greatest and least answer over each text's chunks, from the blocks' answers."""
    chunks = peaks.copy()
    inner = np.ones(len(peaks), bool)
    inner[first[1:] - 1] = False  # a text's last block has no neighbour
    chunks[:-1][inner[:-1]] = np.maximum(peaks[:-1], peaks[1:])[inner[:-1]]
    starts = first[:-1]
    mean = np.add.reduceat(chunks, starts) / np.diff(first)[:, None]
    return chunks, inner, np.concatenate([mean, np.maximum.reduceat(chunks, starts), np.minimum.reduceat(chunks, starts)], 1)


class ByteNetwork:
    """The learned weights, and how they are learned and applied."""

    def __init__(self, seed: int = 7):
        random = np.random.default_rng(seed)
        self.filters = random.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32)
        self.output = np.zeros(3 * FILTERS, np.float32)
        self.output[:FILTERS] = random.normal(0, 0.3, FILTERS)
        self.bias = np.zeros(1, np.float32)

    def _gradients(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray) -> list[np.ndarray]:
        """The sum over some texts of the loss's gradients, each times its text's weight."""
        blocks, first = _blocks(texts)
        answers = sum(self.filters[k][blocks[:, k : k + BLOCK]] for k in range(WIDTH))
        where = answers.argmax(axis=1)
        peaks = np.tanh(np.take_along_axis(answers, where[:, None], 1)[:, 0] / 4)
        chunks, inner, features = _pool(peaks, first)
        score = 1 / (1 + np.exp(-(features @ self.output + self.bias)))
        error = ((score - labels) * weights).astype(np.float32)
        # Back from each text's features to its chunks, blocks and filter positions.
        row = np.repeat(np.arange(len(texts)), np.diff(first))
        mean, most, least = (error[:, None] * self.output).reshape(len(texts), 3, FILTERS).transpose(1, 0, 2)
        by_chunk = (mean / np.diff(first)[:, None])[row]
        for part, feature in ((most, features[:, FILTERS : 2 * FILTERS]), (least, features[:, 2 * FILTERS :])):
            tied = chunks == feature[row]
            by_chunk += part[row] * tied / np.add.reduceat(tied.astype(np.float32), first[:-1])[row]
        by_block = by_chunk.copy()
        moved = inner[:-1, None] & (peaks[1:] > peaks[:-1])
        by_block[:-1][moved] = 0
        by_block[1:] += np.where(moved, by_chunk[:-1], 0)
        slope = by_block * (1 - peaks**2) / 4
        filters = np.zeros_like(self.filters)
        block = np.arange(len(blocks))[:, None]
        for k in range(WIDTH):
            at = blocks[block, where + k].astype(np.int64) * FILTERS + np.arange(FILTERS)
            filters[k] = np.bincount(at.ravel(), slope.ravel(), 256 * FILTERS).reshape(256, FILTERS)
        return [filters, features.T @ error, error.sum(keepdims=True)]

    def learn(self, texts: list[bytes], labels: np.ndarray, weights: np.ndarray, batch: int = 32, rate: float = 0.02) -> None:
        """Fit to labelled texts by stochastic gradient descent with Adam's step sizes."""
        random = np.random.default_rng(1)
        parameters = [self.filters, self.output, self.bias]
        means, squares, step = [np.zeros_like(p) for p in parameters], [np.zeros_like(p) for p in parameters], 0
        while texts and step < STEPS:
            order = random.permutation(len(texts))
            for k in range(0, len(texts), batch):
                chosen = order[k : k + batch]
                part = np.cumsum([len(texts[i]) for i in chosen]) // LEARN_BYTES
                share = weights / weights[chosen].sum()
                parts = [chosen[part == p] for p in np.unique(part)]
                gradients = [sum(g) for g in zip(*(self._gradients([texts[i] for i in c], labels[c], share[c]) for c in parts))]
                step += 1
                for p, g, m, s in zip(parameters, gradients, means, squares):
                    m += 0.1 * (g - m)
                    s += 0.01 * (g * g - s)
                    p -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.99**step)) + 1e-6)

    def pairs(self) -> np.ndarray:
        """The filters' answers to every pair of bytes, which halves the look-ups."""
        return (self.filters[::2, :, None] + self.filters[1::2, None]).reshape(WIDTH // 2, 65536, FILTERS)


class ByteScorer:
    """Applies a learned network to batches of texts; holds its table of byte pairs once for each worker."""

    def __init__(self, network: ByteNetwork):
        self.network = network
        self._pairs: np.ndarray | None = None

    def __getstate__(self) -> dict:
        return {"network": self.network, "_pairs": None}

    def score(self, column: pa.Array) -> pa.Array:
        if self._pairs is None:
            self._pairs = self.network.pairs()
        blocks, first = _blocks([(text or "").encode() for text in column.to_pylist()])
        peaks = np.empty((len(blocks), FILTERS), np.float32)
        answers, more = np.empty((2, 64 * BLOCK, FILTERS), np.float32)
        for start in range(0, len(blocks), 64):
            part = blocks[start : start + 64].astype(np.intp)
            pair = part[:, :-1] << 8 | part[:, 1:]
            size = len(part) * BLOCK
            for k in range(WIDTH // 2):
                at = pair[:, 2 * k : 2 * k + BLOCK].ravel()
                np.take(self._pairs[k], at, axis=0, out=(more if k else answers)[:size], mode="clip")
                if k:
                    answers[:size] += more[:size]
            peaks[start : start + 64] = answers[:size].reshape(-1, BLOCK, FILTERS).max(axis=1)
        _, _, features = _pool(np.tanh(peaks / 4), first)
        return pa.array((1 / (1 + np.exp(-(features @ self.network.output + self.network.bias)))).astype(float))


def learn_quality(documents: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Learn ``quality`` (1 is good) from the whole texts of a bounded number of labelled documents.

    At most ``SAMPLE_DOCUMENTS`` labels of each class are used, weighted by their class's share.
    They are chosen before any text is read, so texts are scanned once and never shuffled.
    Documents without a text or a label are not used; of repeated ids one text is.  The
    sample depends only on the rows.
    """
    labels = labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
    sizes = {r["quality"]: r["count"] for r in labels.groupBy("quality").count().collect()}
    by_chance = [F.xxhash64("doc_id"), F.col("doc_id")]
    bad, good = (labels.filter(F.col("quality") == q).orderBy(*by_chance).limit(SAMPLE_DOCUMENTS) for q in (0, 1))
    rows = (
        documents.select("doc_id", "text")
        .filter("text is not null")
        .join(F.broadcast(bad.union(good)), "doc_id")
        .groupBy("doc_id", "quality")
        .agg(F.min("text").alias("text"))
        .collect()
    )
    rows.sort(key=lambda r: (r["doc_id"], r["quality"]))
    network = ByteNetwork()
    classes = np.array([r["quality"] for r in rows], np.float32)
    shares = [sizes[r["quality"]] / min(sizes[r["quality"]], SAMPLE_DOCUMENTS) for r in rows]
    network.learn([r["text"].encode() for r in rows], classes, np.array(shares, np.float32))
    return network


def quality_score(network: ByteNetwork) -> Callable[[Column], Column]:
    """A column function: how likely a text is good, from 0 to 1.  A null text counts as empty."""
    return text_function(ByteScorer(network).score, "double")


def score_quality(documents: DataFrame, labels: DataFrame, held_out: int = 0, folds: int = 5) -> DataFrame:
    """Per document: its score and verdict, learned from labels outside the fold ``held_out``."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(folds))
    network = learn_quality(documents, labels.filter(fold != held_out))
    return documents.select(
        "doc_id", (fold == held_out).alias("held_out"), quality_score(network)(F.col("text")).alias("score")
    ).withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))


def run_score_quality(spark: SparkSession, folder: str) -> DataFrame:
    return score_quality(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/labels.parquet")
    )
