"""Benchmark decontamination: find test items inside training documents.

The items' words go into generalised suffix automata, each of a bounded share of the
benchmark and built in a task of its own.  Each document is streamed through them: the
automaton carries along the longest run of words that also stands in some item.  Runs of
``window`` words (or whole items, where an item is shorter) are contamination.

A benchmark of ordinary size is one automaton and takes one pass over the documents.  A larger one
takes a pass for each, which stores the passages found; they are put together by text.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.key_filter import KeyFilter
from contrail.llm.stored import stored, unused_name
from contrail.llm.suffix_automaton import SuffixAutomaton
from contrail.llm.text_arrays import ALPHANUMERIC_LOWER, Words, slices, text_function, words_of
from contrail.operators.joins import skew_safe_join

WINDOW = 13
#: A document is contaminated if at least one in so many of its words lies in a benchmark passage.
COVERAGE = 20
#: About how many words of the benchmark one automaton has; building it takes a task about 1 KB for each.
SHARD_WORDS = 250_000

_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("n_hit", pa.int64()),
    ("items", pa.list_(pa.string())),
    ("clean_text", pa.string()),
])
_RESULT_COLUMNS = "n_words long, n_hit long, items array<string>, clean_text string"


class BenchmarkIndex:
    """The automaton of some items, and which of them hold each window."""

    def __init__(self, item_ids: list[str | None], texts: list[str | None], window: int):
        words = words_of(pa.array(texts, pa.string()), ALPHANUMERIC_LOWER)
        self.window = window
        self.automaton = SuffixAutomaton([words.hashes[a:b] for a, b in zip(words.rows, words.rows[1:])])
        place, row = words.place_in_row(), words.row_of_word()
        states, _ = self.automaton.matches(self.automaton.encode(words.hashes), place == 0, window)
        size = np.minimum(words.counts, window)[row]
        ends = np.flatnonzero((place + 1 >= window) | (place + 1 == words.counts[row]))
        self.shortest = int(size.min()) if len(size) else 0
        # A state and a length stand for one run of words.
        marks, number = np.unique(np.stack([states[ends], size[ends]], 1), axis=0, return_inverse=True)
        self.mark_states, self.mark_lengths = marks.T
        self.items: list[set[str]] = [set() for _ in marks]
        for mark, r in zip(number.ravel().tolist(), row[ends].tolist()):
            if item_ids[r] is not None:
                self.items[mark].add(item_ids[r])
        # From each state, the next one with marks on the way to shorter runs; the start has none.
        self.marked = self.automaton.link.copy()
        self.marked[self.mark_states] = self.mark_states
        while not np.array_equal(self.marked, self.marked[self.marked]):
            self.marked = self.marked[self.marked]

    def _found(self, states: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Words at which windows end, and the marks of these windows."""
        at, state = np.arange(len(states)), self.marked[states]
        while len(at := at[state > 0]):
            state = state[state > 0]
            mark, end = (np.searchsorted(self.mark_states, state, side) for side in ("left", "right"))
            for k in range(int((end - mark).max())):
                chosen = np.flatnonzero(mark + k < end)
                chosen = chosen[self.mark_lengths[mark[chosen] + k] <= lengths[at[chosen]]]
                yield at[chosen], mark[chosen] + k
            state = self.marked[self.automaton.link[state]]

    def scan(self, words: Words) -> tuple[np.ndarray, dict[int, set[str]]]:
        """Which words lie in windows, and the items found in each text."""
        codes = self.automaton.encode(words.hashes)
        change, found = np.zeros(len(codes) + 1, np.int64), defaultdict(set)
        if self.shortest and len(codes):
            # Only stretches of enough known words can hold a window.
            known = np.concatenate(([0], np.cumsum(codes >= 0)))
            starts = np.flatnonzero(known[self.shortest :] - known[: -self.shortest] == self.shortest)
            codes = np.where(_covered(starts, starts + self.shortest, len(codes)), codes, -1)
            row = words.row_of_word()
            for at, marks in self._found(*self.automaton.matches(codes, words.place_in_row() == 0, self.window)):
                np.add.at(change, at + 1 - self.mark_lengths[marks], 1)
                np.add.at(change, at + 1, -1)
                for r, mark in np.unique(np.stack([row[at], marks], 1), axis=0).tolist():
                    found[r] |= self.items[mark]
        return np.cumsum(change[:-1]) > 0, found


def _covered(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of ``size`` words lie between a start and its end."""
    change = np.bincount(starts, minlength=size + 1) - np.bincount(ends, minlength=size + 1)
    return np.cumsum(change[:size]) > 0


def _edges(covered: np.ndarray) -> np.ndarray:
    """Where runs of covered words begin and end, in turn."""
    return np.flatnonzero(np.diff(np.concatenate(([False], covered, [False])).astype(np.int8)))


def _without(words: Words, covered: np.ndarray, row: int, text: bytes) -> str:
    """The text without its covered words and what stands between them."""
    first = int(words.rows[row])
    edges = _edges(covered[first : int(words.rows[row + 1])]).reshape(-1, 2) + first
    # Word positions count from the start of the batch; the text's own start is found from its place in it.
    base = int(words.text_starts[row])
    out, at = [], 0
    for a, b in edges.tolist():
        out.append(text[at : int(words.starts[a]) - base])
        at = int(words.ends[b - 1]) - base
    return b"".join([*out, text[at:]]).decode()


def _results(column: pa.Array, words: Words, covered: np.ndarray, items: dict[int, set[str]], keep_text: bool) -> pa.Array:
    hits = np.diff(np.concatenate(([0], np.cumsum(covered)))[words.rows])
    texts: list[str | None] = [None] * len(column)
    for row in np.flatnonzero(hits).tolist() if keep_text else ():
        texts[row] = _without(words, covered, row, column[row].as_py().encode())
    ids = pa.array([sorted(items.get(r, ())) for r in range(len(column))], pa.list_(pa.string()))
    return pa.StructArray.from_arrays([pa.array(words.counts), pa.array(hits), ids, pa.array(texts, pa.string())], fields=list(_RESULT))


def _indexes(benchmark: DataFrame, window: int) -> DataFrame:
    """``shard`` and ``index``: the automata of the benchmark's shards, built in tasks."""
    shard_words = SHARD_WORDS
    step = max(1, shard_words // 4)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Items in parts of bounded size, which overlap so that each window lies in one."""
        for batch in batches:
            for item, text in zip(batch["item"].to_pylist(), batch["text"]):
                words = words_of(pa.array([text.as_py()], pa.string()), ALPHANUMERIC_LOWER)
                size = len(words.hashes)
                begins = range(0, max(1, size - window + 1), step) if size else ()
                ends = [min(size, begin + step + window - 1) for begin in begins]
                parts = [words.data[words.starts[a] : words.ends[b - 1]].tobytes().decode() for a, b in zip(begins, ends)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([item] * len(parts), pa.string()), pa.array(parts, pa.string()), pa.array([b - a for a, b in zip(begins, ends)], pa.int64())],
                    names=["item", "text", "n_words"],
                )

    def build(parts: pa.Table) -> pa.Table:
        index = BenchmarkIndex(parts["item"].to_pylist(), parts["text"].to_pylist(), window)
        return pa.table({"shard": parts["shard"][:1], "index": pa.array([pickle.dumps(index)], pa.binary())})

    items = benchmark.select(F.col("item_id").cast("string").alias("item"), "text")
    parts = stored(items.mapInArrow(cut, "item string, text string, n_words long"), "benchmark-parts")
    shards = -(-(parts.agg(F.sum("n_words")).first()[0] or 0) // shard_words)
    dealt = parts.withColumn("shard", F.pmod(F.xxhash64("item", "text"), F.lit(max(1, shards))))
    return stored(dealt.groupBy("shard").applyInArrow(build, "shard long, index binary"), "benchmark-automata")


def with_contamination(
    documents: DataFrame, benchmark: DataFrame, name: str, window: int = WINDOW, keep_text: bool = False
) -> DataFrame:
    """The documents, with what their texts share with the benchmark's items in a new column ``name``.

    It is a struct: ``n_words``, ``n_hit`` (words inside a benchmark passage),
    ``items`` (ids of the items found, as sorted strings) and ``clean_text`` (the text
    without those words; null where there are none, and unless ``keep_text``).  A null text has no words.  Items
    without words match nothing; repeated items count once; an item without an id marks
    words but is not listed.
    """
    indexes = _indexes(benchmark, window)
    shards = [row["shard"] for row in indexes.select("shard").collect()]
    load = lambda shard: pickle.loads(indexes.filter(F.col("shard") == shard).first()["index"])
    if len(shards) < 2:
        index = load(shards[0]) if shards else BenchmarkIndex([], [], window)

        def scan(column: pa.Array) -> pa.Array:
            words = words_of(column, ALPHANUMERIC_LOWER)
            return _results(column, words, *index.scan(words), keep_text)

        return documents.withColumn(name, text_function(scan, _RESULT_COLUMNS)(F.col("text")))
    passages = reduce(DataFrame.unionByName, [_passages(documents, load(shard)) for shard in shards])
    return _put_together(documents, passages, name, keep_text)


def _passages(documents: DataFrame, index: BenchmarkIndex) -> DataFrame:
    """For each text with benchmark passages: where these begin and end, in words, and their items."""

    def scan(column: pa.Array) -> pa.Array:
        words = words_of(column, ALPHANUMERIC_LOWER)
        covered, items = index.scan(words)
        edges = [_edges(covered[a:b]).tolist() for a, b in zip(words.rows, words.rows[1:])]
        ids = pa.array([sorted(items.get(r, ())) for r in range(len(column))], pa.list_(pa.string()))
        return pa.StructArray.from_arrays([pa.array(edges, pa.list_(pa.int32())), ids], names=["edges", "items"])

    found = documents.select("text", text_function(scan, "edges array<int>, items array<string>")(F.col("text")).alias("f"))
    found = found.filter(F.size("f.edges") > 0).groupBy(F.sha2("text", 256).alias("digest"), F.xxhash64("text").alias("hash"))
    return stored(found.agg(F.first("f").alias("f")), "benchmark-passages")


def _put_together(documents: DataFrame, passages: DataFrame, name: str, keep_text: bool) -> DataFrame:
    """The documents with the passages that all passes found in their texts; only texts with some are moved."""
    digest, edges, items, concerned = (unused_name(documents, n) for n in ("digest", "edges", "items", "concerned"))
    has_passages = KeyFilter(passages.select("hash"))
    passages = passages.groupBy(F.col("digest").alias(digest + "_found")).agg(
        F.flatten(F.collect_list("f.edges")).alias(edges), F.flatten(F.collect_list("f.items")).alias(items)
    )
    marked = documents.withColumn(concerned, F.col("text").isNotNull() & has_passages.column(F.xxhash64("text")))
    touched = marked.filter(F.col(concerned)).withColumn(digest, F.sha2("text", 256))
    touched = skew_safe_join(touched, passages, digest, digest + "_found", "left")
    others = marked.filter(~F.col(concerned)).withColumns(
        {edges: F.lit(None).cast("array<int>"), items: F.lit(None).cast("array<string>")}
    )

    def finish(batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, begun, named in batches:
            done, at = [], 0
            for column in slices(texts):
                words = words_of(column, ALPHANUMERIC_LOWER)
                covered, found = np.zeros(len(words.hashes), bool), {}
                for row in range(len(column)):
                    if begun[at + row].is_valid:
                        starts, ends = np.array(begun[at + row].as_py(), np.int64).reshape(-1, 2).T
                        covered[words.rows[row] : words.rows[row + 1]] = _covered(starts, ends, int(words.counts[row]))
                        found[row] = set(named[at + row].as_py())
                done.append(_results(column, words, covered, found, keep_text))
                at += len(column)
            yield pa.concat_arrays(done) if done else pa.array([], _RESULT)

    result = F.arrow_udf(finish, _RESULT_COLUMNS).asNondeterministic()
    columns = [*documents.columns, edges, items]
    return touched.select(columns).union(others.select(columns)).withColumn(name, result("text", edges, items)).drop(edges, items)


def is_contaminated(found: Column, coverage: int = COVERAGE) -> Column:
    return (found["n_hit"] > 0) & (coverage * found["n_hit"] >= found["n_words"])


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Per document: words, words in benchmark passages, the items found and the verdict."""
    found = F.col("found")
    return with_contamination(documents.select("doc_id", "text"), benchmark, "found").select(
        "doc_id",
        found["n_words"].alias("n_words"),
        found["n_hit"].alias("n_hit"),
        F.size(found["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(found["items"], ","), 256).alias("items_sha256"),
        is_contaminated(found).alias("contaminated"),
    )


def run_contamination_report(spark: SparkSession, folder: str) -> DataFrame:
    return contamination_report(
        spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet")
    )
