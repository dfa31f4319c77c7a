"""Best-fit packing: put documents into training sequences of a fixed number of tokens.

Each sequence has three capacities: tokens, documents, and attention cost (the sum
of squared piece lengths, when attention stays within a document).  A piece goes to
the open sequence that it fits under all three and whose remaining capacity it
leaves smallest, by a weighted norm.

Documents longer than a sequence are cut into full sequences and one shorter first
piece, so only one piece of each needs a partner.  Every task packs the documents it
reads, in blocks of bounded size; no text crosses the network.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from contrail.llm.text_arrays import give_back_memory, slices
from contrail.llm.token_units import encoder, read_tokenizer

TOKENIZER = "byte_bpe_50k.json"
#: Pieces packed together at most; larger blocks fill sequences no better.
BLOCK = 8192


@dataclass(frozen=True)
class Capacity:
    """What one sequence may hold; by default only the number of tokens binds."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    #: How much each remaining capacity counts when the tightest fit is chosen.
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)


def best_fit(lengths: np.ndarray, capacity: Capacity) -> tuple[np.ndarray, np.ndarray]:
    """The bin of each piece and its offset there; longer pieces choose first, equal ones in order."""
    limits = np.array([capacity.tokens, capacity.documents, capacity.attention], float)
    weights = np.array(capacity.weights)[:, None]
    demands = np.stack([lengths, np.ones(len(lengths)), np.square(lengths, dtype=float)]) / limits[:, None]
    if (demands > 1).any():
        raise ValueError("a piece alone exceeds a sequence's capacity")
    left = np.ones((3, len(lengths)))
    bins, offsets, used = np.zeros(len(lengths), np.int64), np.zeros(len(lengths), np.int64), 0
    filled = np.zeros(len(lengths), np.int64)
    slack = 1e-9
    for i in np.argsort(-lengths, kind="stable").tolist():
        rest = left[:, :used] - demands[:, i : i + 1]
        open_bins = np.flatnonzero(rest.min(axis=0) >= -slack) if used else ()
        if len(open_bins):
            chosen = int(open_bins[np.argmin((weights * np.square(rest[:, open_bins])).sum(axis=0))])
        else:
            chosen, used = used, used + 1
        bins[i], offsets[i] = chosen, filled[chosen]
        filled[chosen] += lengths[i]
        left[:, chosen] -= demands[:, i]
    return bins, offsets


_PIECES = pa.schema([
    ("doc_id", pa.int64()),
    ("piece", pa.int32()),
    ("start", pa.int64()),
    ("length", pa.int64()),
    ("ids_crc32", pa.int64()),
    ("sequence_id", pa.int64()),
    ("offset", pa.int64()),
    ("ids", pa.list_(pa.int64())),
])


def _pieces(doc_ids: pa.Array, texts: pa.Array, tokenizer: str, size: int, end: int, keep_ids: bool) -> pa.Table:
    """All pieces of some documents, in order, not yet packed."""
    ids, rows = encoder(tokenizer).ids(texts)
    ids = np.insert(ids, rows[1:], end)
    rows = rows + np.arange(len(rows))
    count = np.diff(rows)
    pieces = -(-count // size)
    document = np.repeat(np.arange(len(count)), pieces)
    piece = np.arange(len(document)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    first = count - (pieces - 1) * size
    start = np.where(piece == 0, 0, first[document] + (piece - 1) * size)
    length = np.where(piece == 0, first[document], size)
    at = rows[document] + start
    data = memoryview(np.ascontiguousarray(ids, "<u4")).cast("B")
    sums = [zlib.crc32(data[4 * a : 4 * b]) for a, b in zip(at.tolist(), (at + length).tolist())]
    nothing = np.zeros(len(document), np.int64)
    if keep_ids:
        kept = pa.ListArray.from_arrays(pa.array(np.append(at, len(ids)), pa.int32()), pa.array(ids.astype(np.int64)))
    else:
        kept = pa.nulls(len(document), pa.list_(pa.int64()))
    return pa.Table.from_arrays(
        [
            doc_ids.take(pa.array(document)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length),
            pa.array(sums, pa.int64()), pa.array(nothing), pa.array(nothing),
            kept,
        ],
        schema=_PIECES,
    )


def pack_documents(
    documents: DataFrame, tokenizer: str, capacity: Capacity | None = None, end: int = 0, keep_ids: bool = False
) -> DataFrame:
    """One row per piece of a document: where it was cut and where it lies in which sequence.

    Each document's token ids are followed by ``end``.  A null text counts as empty, so
    it is the end token alone.  With ``keep_ids`` the rows hold the token ids themselves.
    Rows with one ``doc_id`` are packed each on its own.
    """
    capacity = capacity or Capacity()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sequence = TaskContext.get().partitionId() << 40
        waiting: list[pa.Table] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            table = pa.concat_tables(waiting)
            waiting.clear()
            bins, offsets = best_fit(table["length"].to_numpy(), capacity)
            table = table.set_column(5, "sequence_id", pa.array(sequence + bins)).set_column(6, "offset", pa.array(offsets))
            sequence += int(bins.max(initial=-1)) + 1
            yield from table.to_batches()

        for batch in batches:
            at = 0
            for texts in slices(batch["text"]):
                table = _pieces(batch["doc_id"].slice(at, len(texts)), texts, tokenizer, capacity.tokens, end, keep_ids)
                at += len(texts)
                full = np.asarray(table["length"]) == capacity.tokens
                whole = table.filter(pa.array(full))
                yield from whole.set_column(5, "sequence_id", pa.array(sequence + np.arange(len(whole)))).to_batches()
                sequence += len(whole)
                rest = table.filter(pa.array(~full))
                for k in range(0, len(rest), BLOCK):
                    waiting.append(rest.slice(k, BLOCK))
                    if sum(map(len, waiting)) >= BLOCK:
                        yield from packed()
        if waiting:
            yield from packed()
        give_back_memory()

    out = documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(
        pack,
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long, ids array<long>",
    )
    return out if keep_ids else out.drop("ids")


def run_pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    return pack_documents(spark.read.parquet(f"{folder}/documents.parquet"), read_tokenizer(TOKENIZER))
