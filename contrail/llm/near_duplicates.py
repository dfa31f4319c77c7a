"""Near-duplicate documents by SetSketch registers.

A document is the set of its runs of four words.  A sketch of the set has registers: each
keeps, for its own random order of all runs, the smallest value in the set, rounded down on
an exponential scale.  Registers of a union are the greater of two registers, and similar
sets have many equal ones.

1. Documents with one set become one node.  Nodes that agree on a band of registers meet in
   a bucket.
2. In a bucket, the likelihood of both sketches and set sizes tells which pairs may be
   similar enough.
3. Those nodes' texts are compared as full sets, and links between different texts are kept.

Large buckets are cut into blocks that share one node, so links grow with the rows, not with
the pairs.  Where a large bucket then still holds several components, the nodes outside its
largest one are compared with all others, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from contrail.llm.components import connected_components
from contrail.llm.key_filter import KeyFilter
from contrail.llm.stored import stored, unused_name
from contrail.llm.text_arrays import SLICE_BYTES, SPACED_LOWER, flat_text, mix, text_function, window_hashes, words_of

SHINGLE = 4
SIMILARITY = (80, 100)  # shared runs of the runs in either set
REGISTERS = 120
BAND = 5  # 24 bands: a pair at the threshold is missed with a chance of 7 in 100,000
BASE = 1.001  # the exponential scale's step
#: Pairs whose likeliest similarity is lower are not compared; about four standard errors below the threshold.
LEAST_LIKELY = 0.66
#: A block has about so many nodes, and runs, at most.
BLOCK_NODES = 1000
BLOCK_SHINGLES = 4_000_000

_FACTORS = mix(np.arange(1, REGISTERS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def shingle_sets(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text in order, and where each text's start and the last end."""
    words = words_of(column, SPACED_LOWER)
    if len(words.hashes):
        padded = np.concatenate([words.hashes, np.zeros(SHINGLE - 1, np.uint64)])
        shingles = window_hashes(padded, SHINGLE)
        rows, whole = words.row_of_word(), words.left_in_row() >= SHINGLE
        for row in np.flatnonzero((words.counts > 0) & (words.counts < SHINGLE)).tolist():
            first, end = int(words.rows[row]), int(words.rows[row + 1])
            shingles[first] = window_hashes(words.hashes[first:end], end - first)[0] + np.uint64(end - first)
            whole[first] = True
        shingles, rows = shingles[whole], rows[whole]
        order = np.argsort(shingles, kind="stable")
        order = order[np.argsort(rows[order], kind="stable")]
        shingles, rows = shingles[order], rows[order]
        new = np.ones(len(rows), bool)
        new[1:] = (shingles[1:] != shingles[:-1]) | (rows[1:] != rows[:-1])
        shingles, rows = shingles[new], rows[new]
    else:
        shingles, rows = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    return shingles, np.searchsorted(rows, np.arange(len(column) + 1))


def _node_ids(shingles: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number for each set, equal for equal sets."""
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)))[starts]
    return mix(np.diff(sums) + np.diff(starts).astype(np.uint64)).view(np.int64)


def sketch(column: pa.Array) -> pa.Array:
    """Per text: the size of its set, the set's id, its registers and a key for each band; null without words."""
    shingles, starts = shingle_sets(column)
    sizes = np.diff(starts)
    some = np.flatnonzero(sizes)
    registers = np.zeros((len(column), REGISTERS), np.int16)
    for k in range(REGISTERS if len(some) else 0):
        values = (shingles * _FACTORS[k]) >> np.uint64(32)
        least = (np.minimum.reduceat(values, starts[some]) + 0.5) / 2**32
        exponential = -np.log1p(-least)
        registers[some, k] = np.clip(np.floor(1 - np.log(exponential) / np.log(BASE)), 0, 32767)
    keys = np.zeros((len(column), REGISTERS // BAND), np.uint64)
    for k in range(BAND):
        keys = mix(keys + registers[:, k::BAND].astype(np.uint64) + np.arange(1, keys.shape[1] + 1, dtype=np.uint64) * np.uint64(1 << 20))
    empty = pa.array(sizes == 0)
    return pa.StructArray.from_arrays(
        [
            pa.array(sizes),
            pc.if_else(empty, None, pa.array(_node_ids(shingles, starts))),
            pa.array([row.tobytes() for row in registers], pa.binary()),
            pa.FixedSizeListArray.from_arrays(pa.array(keys.view(np.int64).ravel()), keys.shape[1]).cast(pa.list_(pa.int64())),
        ],
        names=["size", "node", "registers", "bands"],
    )


def may_be_similar(mine: np.ndarray, size: int, others: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Whether the likeliest similarity of one sketch with each of the others is at least ``LEAST_LIKELY``.

    The log-likelihood of a similarity has one peak, so its slope there tells on which side the peak lies.
    """
    more, less = (mine > others).sum(axis=1), (mine < others).sum(axis=1)
    equal = REGISTERS - more - less
    u, v = size / (size + sizes), sizes / (size + sizes)

    def chance(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        step = (BASE - 1) / BASE
        x = np.maximum(x, 1e-9)
        return -np.log1p(-x * step) / np.log(BASE), step / (1 - x * step) / np.log(BASE)

    (p, dp), (q, dq) = chance(u - v * LEAST_LIKELY), chance(v - u * LEAST_LIKELY)
    slope = -more * dp * v / p - less * dq * u / q + equal * (dp * v + dq * u) / np.maximum(1 - p - q, 1e-9)
    # Sets whose sizes alone rule the similarity out.
    return (slope >= 0) & (np.minimum(u, v) >= 0.99 * SIMILARITY[0] / SIMILARITY[1] * np.maximum(u, v))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole groups from batches sorted by ``group``, many small ones together."""
    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        groups = batch["group"].to_numpy()
        last = int(np.searchsorted(groups, groups[-1]))
        if last or (waiting and waiting[-1]["group"][-1].as_py() != groups[0]):
            yield pa.Table.from_batches([*waiting, batch.slice(0, last)])
            waiting = []
        waiting.append(batch.slice(last))
    if waiting:
        yield pa.Table.from_batches(waiting)


def _by_group(rows: DataFrame, compare: Callable[[pa.Table], pa.Table], schema: str) -> DataFrame:
    """Run ``compare`` on tables of whole groups."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            yield from compare(table.combine_chunks()).to_batches()

    return rows.repartition("group").sortWithinPartitions("group").mapInArrow(run, schema)


def _ranges(table: pa.Table) -> Iterator[tuple[int, int]]:
    groups = table["group"].to_numpy()
    edges = np.concatenate(([0], np.flatnonzero(np.diff(groups)) + 1, [len(groups)])) if len(groups) else np.zeros(1, int)
    yield from zip(edges[:-1].tolist(), edges[1:].tolist())


def _likely(table: pa.Table) -> pa.Table:
    """The rows that have a likely partner in their group.  A pair counts only in the first band that it shares."""
    registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.int16).reshape(-1, REGISTERS)
    sizes, probes, bands = (table[name].to_numpy() for name in ("size", "probe", "band"))
    likely = np.zeros(len(table), bool)
    for start, end in _ranges(table):
        for i in np.flatnonzero(probes[start:end]) + start:
            others = np.arange(start, end)
            others = others[(others > i) | ~probes[start:end]]
            others = others[may_be_similar(registers[i], sizes[i], registers[others], sizes[others])]
            if bands[i] and len(others):
                before = bands[i] * BAND
                equal = (registers[others, :before] == registers[i, :before]).reshape(len(others), -1, BAND)
                others = others[~equal.all(axis=2).any(axis=1)]
            likely[others] = True
            likely[i] |= len(others) > 0
    return table.select(["group", "node", "probe"]).filter(pa.array(likely))


def _few_texts(table: pa.Table) -> Iterator[pa.Table]:
    """Cut a table between groups, so that a part has a few megabytes of texts or is a single group."""
    _, offsets = flat_text(table["text"])
    first = 0
    for start, end in _ranges(table):
        if start > first and offsets[end] - offsets[first] > SLICE_BYTES:
            yield table.slice(first, start - first)
            first = start
    yield table.slice(first)


def _links(table: pa.Table) -> pa.Table:
    """What the full sets of each group's texts connect: each node with the smallest one it is connected to.

    Groups of one corpus overlap, and so mostly give the same pairs.
    """
    return pa.concat_tables(_links_of_few(part) for part in _few_texts(table))


def _links_of_few(table: pa.Table) -> pa.Table:
    shingles, starts = shingle_sets(table["text"].combine_chunks())
    nodes, probes = table["node"].to_numpy(), table["probe"].to_numpy(zero_copy_only=False)
    sizes = np.diff(starts)
    found: list[np.ndarray] = []
    for start, end in _ranges(table):
        own = starts[start : end + 1] - starts[start]
        distinct, codes = np.unique(shingles[starts[start] : starts[end]], return_inverse=True)
        label = nodes[start:end].copy()
        for i in np.flatnonzero(probes[start:end]).tolist():
            if (label == label[0]).all():
                break
            mark = np.zeros(len(distinct), bool)
            mark[codes[own[i] : own[i + 1]]] = True
            shared = np.diff(np.concatenate(([0], np.cumsum(mark[codes])))[own])
            either = sizes[start + i] + sizes[start:end] - shared
            linked = np.unique(label[SIMILARITY[1] * shared >= SIMILARITY[0] * either])
            label[np.isin(label, linked)] = linked[0]
        found.append(np.stack([label, nodes[start:end]])[:, label != nodes[start:end]])
    a, b = np.concatenate(found, axis=1) if found else np.zeros((2, 0), np.int64)
    return pa.table({"a": a, "b": b})


def _compare(groups: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """Links inside groups of nodes: first by sketches, then by the texts of those that may be similar."""
    likely = stored(
        _by_group(
            groups.join(nodes.select("node", "size", "registers"), "node").select(
                "group", "node", "probe", "band", "size", "registers"
            ),
            _likely,
            "group long, node long, probe boolean",
        ),
        "likely",
    )
    wanted = stored(likely.select("node").distinct().join(nodes.select("node", "doc_id"), "node"), "wanted")
    concerned = KeyFilter(wanted.select(F.col("doc_id").cast("long")))
    texts = documents.select("doc_id", "text").filter(concerned.column(F.col("doc_id").cast("long"))).join(wanted, "doc_id")
    # Rows may repeat an id with another text; the node's own text is the one with its set.
    texts = texts.withColumn("own", text_function(set_ids, "long")(F.col("text"))).filter("own = node").groupBy("node").agg(F.min("text").alias("text"))
    return _by_group(likely.join(texts, "node").select("group", "node", "probe", "text"), _links, "a long, b long")


def set_ids(column: pa.Array) -> pa.Array:
    """The id of each text's set; null without words."""
    shingles, starts = shingle_sets(column)
    return pc.if_else(pa.array(np.diff(starts) == 0), None, pa.array(_node_ids(shingles, starts)))


def near_duplicates(documents: DataFrame, block_nodes: int = BLOCK_NODES) -> DataFrame:
    """Per document: the size of its set and its component, named by the smallest ``doc_id`` in it.

    Documents are linked if their sets share at least 80 of 100 runs found in either.  A text with
    fewer than four words is one run; one without words, or null, has none and is linked with nothing.
    """
    shape = "struct<size:long,node:long,registers:binary,bands:array<long>>"
    sketches = stored(
        documents.select("doc_id", text_function(sketch, shape)(F.col("text")).alias("s")).select("doc_id", "s.*"), "sketches"
    )
    nodes = sketches.filter("node is not null and doc_id is not null").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.max("size").alias("size"),
        F.max("registers").alias("registers"), F.max("bands").alias("bands"),
    )
    nodes = stored(nodes, "nodes")
    members = nodes.select("node", "size", F.posexplode("bands").alias("band", "key"))
    buckets = (
        members.groupBy("key")
        .agg(F.count("*").alias("nodes"), F.sum("size").alias("shingles"), F.min("node").alias("first"))
        .filter("nodes > 1")
        .withColumn("blocks", F.ceil(F.greatest(F.col("nodes") / block_nodes, F.col("shingles") / BLOCK_SHINGLES)).cast("int"))
        .drop("nodes", "shingles")
    )
    members = stored(members.drop("size").join(buckets, "key"), "members")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    # The bucket's first node stands in every block and so connects them.
    blocks = F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0).cast("long"), F.col("blocks") - F.lit(1).cast("long"))).otherwise(F.array(block))
    groups = members.select("key", "node", "band", F.explode(blocks).alias("block")).select(
        F.xxhash64("key", "block").alias("group"), "node", "band", F.lit(True).alias("probe")
    )
    links = stored(_compare(groups, nodes, documents), "links")
    large = members.filter("blocks > 1")
    if not large.isEmpty():
        links = links.union(_compare(_between_blocks(large, connected_components(links), block_nodes), nodes, documents))
    components = connected_components(links)
    named = sketches.select("doc_id", "size", "node").join(components, "node", "left")
    named = named.withColumn("component", F.coalesce("component", "node"))
    names = named.filter("node is not null").groupBy("component").agg(F.min("doc_id").alias("component_id"))
    return (
        named.withColumn("component", F.coalesce("component", F.xxhash64("doc_id")))  # spreads texts without words
        .join(names, "component", "left")
        .select(
            "doc_id",
            F.col("size").alias("n_shingles"),
            F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"),
            F.col("node").alias("set_id"),
        )
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def keep_one_of_each(documents: DataFrame) -> DataFrame:
    """The documents without those that nearly repeat one with a smaller ``doc_id``; repeated rows stay once."""
    found = stored(near_duplicates(documents).filter("set_id is not null").select("doc_id", "set_id", "kept"), "verdicts")
    gone = found.filter("not kept").select("doc_id", "set_id").distinct()
    repeated = found.groupBy("doc_id", "set_id").count().filter("count > 1")
    # Only rows that may be concerned are joined; all others pass.
    concerned = KeyFilter(gone.select("doc_id").union(repeated.select("doc_id")).select(F.coalesce("doc_id", F.lit(0)).cast("long")))
    concern, own, gone_id, gone_set = (unused_name(documents, name) for name in ("concerned", "own_set", "gone_id", "gone_set"))
    marked = documents.withColumn(concern, concerned.column(F.col("doc_id").cast("long")))
    set_id = F.coalesce(text_function(set_ids, "long")(F.col("text")), F.monotonically_increasing_id())
    checked = (
        marked.filter(F.col(concern))
        .withColumn(own, set_id)
        .join(gone.select(F.col("doc_id").alias(gone_id), F.col("set_id").alias(gone_set)),
              F.col("doc_id").eqNullSafe(F.col(gone_id)) & (F.col(own) == F.col(gone_set)), "left_anti")
        .dropDuplicates(["doc_id", own])
        .drop(own)
    )
    return checked.union(marked.filter(~F.col(concern))).drop(concern)


def _between_blocks(members: DataFrame, components: DataFrame, block_nodes: int) -> DataFrame:
    """Groups that compare nodes outside a large bucket's largest component with all its nodes, block by block."""
    named = members.join(components, "node", "left").withColumn("component", F.coalesce("component", "node"))
    counts = named.groupBy("key", "component").count()
    largest = counts.groupBy("key").agg(
        F.max_by("component", F.struct("count", "component")).alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    named = named.join(largest.filter("outside > 0"), "key").withColumn("probe", F.col("component") != F.col("largest"))
    steps = F.ceil(F.col("outside") / block_nodes).cast("int")
    every = lambda n: F.sequence(F.lit(0), n.cast("int") - 1)
    spread = F.xxhash64("node", F.lit("step"))
    as_member = named.filter("not probe").select(
        "key", "node", "band", "probe", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block"),
        F.explode(every(steps)).alias("step"),
    )
    as_probe = named.filter("probe").select(
        "key", "node", "band", "probe", F.explode(every(F.col("blocks"))).alias("block"),
        F.pmod(spread, steps).cast("int").alias("step"),
    )
    # Probes meet each other too: pairs of steps, as further groups.
    pairs = named.filter("probe").select(
        "key", "node", "band", "probe", F.pmod(spread, steps).cast("int").alias("own"), F.explode(every(steps)).alias("other")
    ).select("key", "node", "band", "probe", (-1 - F.least("own", "other")).alias("block"), F.greatest("own", "other").alias("step"))
    return as_member.union(as_probe).union(pairs).select(
        F.xxhash64("key", "block", "step").alias("group"), "node", "band", "probe"
    )


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"))
