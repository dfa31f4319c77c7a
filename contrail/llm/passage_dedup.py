"""Removing passages that stand elsewhere already.

``remove_known_passages`` compares documents with a stated reference: the reference's shards become
suffix automata that every task holds, documents are streamed through them, and maximal spans that
also stand in the reference are removed.

``remove_repeated_passages`` compares a corpus with itself, where the reference is as large as the
documents and no automaton of it can be held.  It works on all runs of ``WINDOW`` words:

1. Each run is known by its anchor, the least of the hashes of the shorter runs inside it.  Neighbouring
   runs mostly share one, so anchors are few; those found only once rule out most of the text.
2. The other runs are counted by their hashes, and the first place of each that is repeated is found.
3. Every run that starts at another place is removed with all its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.key_filter import KeyFilter
from contrail.llm.stored import stored
from contrail.llm.suffix_automaton import SuffixAutomaton
from contrail.llm.text_arrays import SPACED, Words, text_function, window_hashes, words_of

WINDOW = 20
ANCHOR = 8
#: Words of reference text in one automaton.
SHARD_WORDS = 500_000


def _covered(starts: np.ndarray, size: int, window: int) -> np.ndarray:
    """Which of ``size`` words lie in a run of ``window`` words that begins at one of ``starts``."""
    change = np.zeros(size + window + 1, np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    return np.cumsum(change)[:size] > 0


def _kept(text: str | None, removed: np.ndarray) -> str:
    return b" ".join(compress((text or "").encode().split(), (~removed).tolist())).decode()


def remove_known_passages(documents: DataFrame, reference: DataFrame, window: int = WINDOW) -> DataFrame:
    """Per document: its words that lie in no span of ``window`` or more words of a reference text.

    Both tables have ``text``.  The reference is read in shards of bounded size, and each shard is
    one automaton, so the reference must fit the tasks' memory (about 100 bytes for each word).
    """
    shards, waiting, size = [], [], 0
    for row in reference.select("text").toLocalIterator():
        words = words_of(pa.array([row["text"]], pa.string()), SPACED).hashes
        waiting.append(words)
        size += len(words)
        if size >= SHARD_WORDS:
            shards.append(SuffixAutomaton(waiting))
            waiting, size = [], 0
    shards.append(SuffixAutomaton(waiting))

    def scan(column: pa.Array) -> pa.Array:
        words = words_of(column, SPACED)
        found = np.zeros(len(words.hashes), bool)
        for shard in shards:
            _, lengths = shard.matches(shard.encode(words.hashes), words.place_in_row() == 0, window)
            found |= lengths == window
        covered = _covered(np.flatnonzero(found) - window + 1, len(found), window)
        texts = [_kept(t, covered[a:b]) for t, a, b in zip(column.to_pylist(), words.rows, words.rows[1:])]
        return pa.array(texts, pa.string())

    return documents.select("doc_id", text_function(scan, "string")(F.col("text")).alias("kept_text"))


def _windows(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where runs of ``WINDOW`` words start, the anchor of each, and the anchor's place."""
    starts = np.flatnonzero(words.left_in_row() >= WINDOW)
    if not len(starts):
        return starts, np.zeros(0, np.uint64), starts
    parts = window_hashes(words.hashes, ANCHOR)
    count = len(parts) - (WINDOW - ANCHOR)
    least, place = parts[:count].copy(), np.arange(count)
    for k in range(1, WINDOW - ANCHOR + 1):
        other = parts[k : k + count]
        better = np.flatnonzero(other < least)
        least[better] = other[better]
        place[better] = better + k
    return starts, least[starts], place[starts]


def _anchors(column: pa.Array) -> pa.Array:
    """Each text's anchors, once for each place where one stands."""
    words = words_of(column, SPACED)
    starts, anchors, places = _windows(words)
    new = np.ones(len(places), bool)
    new[1:] = places[1:] != places[:-1]
    offsets = np.searchsorted(starts[new], words.rows).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(anchors[new].view(np.int64)))


def _variant(text: Column) -> Column:
    """Tells rows with one ``doc_id`` and different texts apart."""
    return F.pmod(F.xxhash64(text), F.lit(4096))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """Per document: words, removed words and the text that is left, its words joined by single spaces.

    A word is removed if it lies in a run of ``WINDOW`` words that also starts earlier: in a document
    with a smaller ``doc_id``, or earlier in its own.  Runs are judged on the whole corpus as it is, so
    the first of several copies stays whole.  A null text has no words.
    """
    anchors = documents.select(F.explode(text_function(_anchors, "array<long>")(F.col("text"))).alias("anchor"))
    repeated = KeyFilter(anchors.groupBy("anchor").count().filter("count > 1").select("anchor"))

    def runs(column: pa.Array) -> pa.Array:
        words = words_of(column, SPACED)
        starts, anchor, _ = _windows(words)
        chosen = starts[repeated.may_have(anchor)]
        hashes = window_hashes(words.hashes, WINDOW)[chosen].view(np.int64) if len(chosen) else chosen
        inside = chosen - np.repeat(words.rows[:-1], words.counts)[chosen]
        offsets = np.searchsorted(chosen, words.rows).astype(np.int32)
        rows = pa.StructArray.from_arrays([pa.array(hashes), pa.array(inside)], names=["run", "start"])
        return pa.ListArray.from_arrays(pa.array(offsets), rows)

    found = documents.select(
        "doc_id", _variant(F.col("text")).alias("variant"),
        F.explode(text_function(runs, "array<struct<run:long,start:long>>")(F.col("text"))).alias("r"),
    ).select("r.run", "doc_id", (F.col("r.start") * 4096 + F.col("variant")).alias("place"))
    first = found.groupBy("run").agg(F.min(F.struct("doc_id", "place")).alias("first"), F.count("*").alias("n")).filter("n > 1")
    later = F.struct("doc_id", F.floor(F.col("place") / 4096)) > F.struct("first.doc_id", F.floor(F.col("first.place") / 4096))
    removed = stored(
        found.join(first.drop("n"), "run")
        .filter(later)
        .groupBy("doc_id", (F.col("place") % 4096).alias("variant"))
        .agg(F.collect_list((F.col("place") / 4096).cast("int")).alias("starts")),
        "repeated-passages",
    )
    concerned = KeyFilter(removed.select(F.coalesce("doc_id", F.lit(0)).cast("long")))

    def cut(texts: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for column, starts in texts:
            rows = []
            for text, begun in zip(column, starts):
                text = text.as_py()
                count = len((text or "").encode().split())
                at = np.array(begun.as_py() or [], np.int64)
                covered = _covered(at, count, WINDOW)
                rows.append((count, int(covered.sum()), _kept(text, covered)))
            counts, lost, kept = zip(*rows) if rows else ((), (), ())
            yield pa.StructArray.from_arrays(
                [pa.array(counts, pa.int64()), pa.array(lost, pa.int64()), pa.array(kept, pa.string())],
                names=["n_words", "n_removed", "kept_text"],
            )

    cut_text = F.arrow_udf(cut, "n_words long, n_removed long, kept_text string").asNondeterministic()
    # Only texts that may have lost words are joined with what they lost.
    marked = documents.select("doc_id", "text", concerned.column(F.col("doc_id").cast("long")).alias("concerned"))
    joined = marked.filter("concerned").withColumn("variant", _variant(F.col("text"))).join(
        removed.withColumnRenamed("doc_id", "_doc_id").withColumnRenamed("variant", "_variant"),
        F.col("doc_id").eqNullSafe(F.col("_doc_id")) & (F.col("variant") == F.col("_variant")),
        "left",
    )
    untouched = marked.filter("not concerned").withColumn("starts", F.lit(None).cast("array<int>"))
    return (
        joined.select("doc_id", "text", "starts")
        .union(untouched.select("doc_id", "text", "starts"))
        .select("doc_id", cut_text("text", "starts").alias("c"))
        .select("doc_id", "c.*")
    )


def passage_report(documents: DataFrame) -> DataFrame:
    """Per document: words, removed words and a digest of the text that is left."""
    return remove_repeated_passages(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256")
    )


def run_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    return passage_report(spark.read.parquet(f"{folder}/documents.parquet"))
