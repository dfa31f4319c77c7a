"""The prefix trie of conversations: which beginnings are shared, by how many, and what sharing them saves.

A node is a distinct sequence of first turns; its digest is made from the digests of its turns and their places.
The smallest conversation that begins with a node owns it, and (owner, depth) names the node: it is the first
``depth`` turns of that conversation.

Sums over subtrees are made in two steps, so that no task holds a whole subtree.  A task takes the nodes
that some conversations own, with the path of each conversation up to the root.  It gives each distinct node a slot
in flat arrays (see ``node_slots``) and adds up from the deepest nodes to the root.  Spark then adds the
parts that the tasks have for one node.  Memory stays bounded: rows come in blocks, and what
a conversation cut between two blocks has gathered is carried on.

Null roles and texts count as empty.  Turns are ordered by ``turn``, null first; turns with one number follow in
an order fixed by their contents.  Rows without a ``conv_id`` are left out, and repeated rows are turns of their own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from contrail.llm.node_slots import SlotTable, distinct_pairs
from contrail.llm.stored import stored
from contrail.operators.joins import skew_safe_join

#: Rows added up at a time.
BLOCK_ROWS = 200_000
NODE = ["a", "b"]  # both halves of a node's digest
PARENT = ["up_a", "up_b"]


def prefixes(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conversation and each of its beginnings, from the empty one to the whole (``whole``)."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    content = turns.filter(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.length(text).cast("long").alias("length"),
        F.xxhash64(role, text).alias("x"), F.xxhash64(text, role, F.lit(1)).alias("y"),
    )
    order = Window.partitionBy("conv_id").orderBy(F.asc_nulls_first("turn"), "x", "y")
    placed = content.select(
        "conv_id", "turn", "length", "x", "y", F.row_number().over(order).cast("long").alias("depth"),
        F.lead("x").over(order).isNull().alias("whole"),
    ).select("*", F.xxhash64("depth", "x", "y").alias("turn_a"), F.xxhash64("y", "depth", "x").alias("turn_b"))
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    begun = placed.select(
        "conv_id", "depth", "length", "whole", "turn_a", "turn_b",
        F.expr("bit_xor(turn_a)").over(so_far).alias("a"), F.expr("bit_xor(turn_b)").over(so_far).alias("b"),
    )
    begun = begun.select(
        "conv_id", "depth", "length", "whole", "a", "b",
        F.col("a").bitwiseXOR(F.col("turn_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("turn_b")).alias("up_b"),
    )

    def roots(conv_ids: DataFrame, whole: bool) -> DataFrame:
        nothing = [F.lit(0).cast("long").alias(c) for c in ("a", "b", "up_a", "up_b")]
        return conv_ids.select("conv_id", nothing[0].alias("depth"), nothing[0].alias("length"), F.lit(whole).alias("whole"), *nothing)

    paths = stored(begun, "conversation-turns")
    paths = paths.unionByName(roots(paths.filter("depth = 1"), whole=False))
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).dropna().distinct()
        paths = paths.unionByName(roots(named.join(paths.filter("depth = 1"), "conv_id", "left_anti"), whole=True))
    return paths


def _add_up(batches: Iterator[pa.RecordBatch], block_rows: int) -> Iterator[pa.RecordBatch]:
    """Sums over the subtrees of all nodes on some conversations' paths, from rows by conversation, deepest first.

    A conversation may go on in the next block.  Its last node's parent is then not yet here, so
    that node's sums are kept for it.
    """
    kept: list[np.ndarray] = [np.zeros(0, np.int64)] * 5

    def block(rows: pa.Table) -> pa.RecordBatch:
        nonlocal kept
        conv, depth, a, b, up_a, up_b, leaf, saving = (rows[c].to_numpy() for c in _ROWS)
        owned = rows["owned"].to_numpy()
        table = SlotTable(*distinct_pairs(a, b))
        slot = table.find(a, b)
        depths, parents = np.zeros(len(table), np.int64), np.zeros(len(table), np.int64)
        depths[slot] = depth
        parents[slot] = table.find(up_a, up_b)
        ups = np.zeros((2, len(table)), np.int64)
        ups[:, slot] = up_a, up_b
        parents[depths == 0] = -1
        children, leaves, saved = (np.zeros(len(table), np.int64) for _ in range(3))
        leaves[slot[owned]], saved[slot[owned]] = leaf[owned], saving[owned]
        is_owned, owners = np.zeros(len(table), bool), np.zeros(len(table), np.int64)
        is_owned[slot[owned]], owners[slot[owned]] = True, conv[owned]
        at = table.find(kept[0], kept[1])
        for total, part in zip((children, leaves, saved), kept[2:]):
            np.add.at(total, at, part)
        order = np.argsort(-depths, kind="stable")
        for level in np.split(order, np.flatnonzero(np.diff(depths[order])) + 1):
            inner = level[parents[level] >= 0]
            up = parents[inner]
            np.add.at(children, up, is_owned[inner].astype(np.int64))
            np.add.at(leaves, up, leaves[inner])
            np.add.at(saved, up, saved[inner])
        cut = np.flatnonzero((parents < 0) & (depths > 0))
        kept = [ups[0, cut], ups[1, cut], is_owned[cut].astype(np.int64), leaves[cut], saved[cut]]
        known = is_owned & (parents >= 0) & is_owned[parents]
        return pa.record_batch(
            [pa.array(table.a), pa.array(table.b), pa.array(children), pa.array(leaves), pa.array(saved),
             pa.array(owners[parents], mask=~known)],
            names=["a", "b", "children", "leaves", "saved", "parent_owner"],
        )

    waiting: list[pa.RecordBatch] = []
    for batch in batches:
        waiting.append(batch)
        if sum(map(len, waiting)) >= block_rows:
            yield block(pa.Table.from_batches(waiting))
            waiting = []
    if sum(map(len, waiting)):
        yield block(pa.Table.from_batches(waiting))


_ROWS = ["conv_id", "depth", "a", "b", "up_a", "up_b", "leaf", "saving"]


def _subtree_sums(nodes: DataFrame, paths: DataFrame, block_rows: int) -> DataFrame:
    """Children, leaves and savings in the subtree of each node, and the parent's owner where a task knew it."""
    names = ["conv_id", "depth", *NODE, *PARENT]
    own = nodes.select(
        *names, (F.col("ending") == F.col("n_convs")).cast("long").alias("leaf"),
        ((F.col("n_convs") - 1) * F.col("length")).alias("saving"), F.lit(True).alias("owned"),
    )
    zero = F.lit(0).cast("long")
    rows = own.unionByName(paths.select(*names, zero.alias("leaf"), zero.alias("saving"), F.lit(False).alias("owned")))
    parts = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("depth")).mapInArrow(
        lambda batches: _add_up(batches, block_rows),
        "a long, b long, children long, leaves long, saved long, parent_owner long",
    )
    return parts.groupBy(*NODE).agg(
        F.sum("children").alias("n_children"), F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens"),
        F.max("parent_owner").alias("parent_owner"),
    )


def _join_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The ids of neighbouring rows with one node as one text, for a batch at a time."""
    for batch in batches:
        a, b, ids = (batch[c].to_numpy() for c in ("a", "b", "conv_id"))
        starts = np.flatnonzero(np.concatenate(([True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])))) if len(a) else np.zeros(0, int)
        texts = [",".join(map(str, part.tolist())) for part in np.split(ids, starts[1:])] if len(a) else []
        yield pa.record_batch([pa.array(a[starts]), pa.array(b[starts]), pa.array(ids[starts]), pa.array(texts, pa.string())],
                              names=["a", "b", "first", "ids"])


def _hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each node over its texts, which follow one another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, _, ids in zip(*(column.to_pylist() for column in batch.columns)):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
                continue
            if node:
                done.append((*node, digest.hexdigest()))
            node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    schema = pa.schema([("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())])
    return pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def member_digests(members: DataFrame) -> DataFrame:
    """For each node, the SHA-256 of its members' ids in rising order, joined by commas.

    Ids are first sorted and joined in slices by many tasks, so a node with very many members is a
    few long texts when one task hashes them.
    """
    runs = members.select(*NODE, "conv_id").repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id")
    texts = runs.mapInArrow(_join_runs, "a long, b long, first long, ids string")
    return texts.repartition(*NODE).sortWithinPartitions(*NODE, "first").mapInArrow(_hash_runs, "a long, b long, ends_sha256 string")


def conversation_trie(
    turns: DataFrame, conversations: DataFrame | None = None, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """One row for each distinct beginning of ``turns`` (``conv_id``, ``turn``, ``role``, ``text``).

    ``conversations`` may name further conversations without turns, which share only the empty
    beginning.  Columns: the owner ``conv_id`` and the ``depth``, the parent's owner, conversations that begin so, child
    nodes, leaves at or below the node, characters saved by storing shared beginnings once
    (over the subtree), and a digest of the ids of the conversations that end here.  No conversations give no rows.
    """
    paths = prefixes(turns, conversations)
    nodes = stored(
        paths.groupBy("depth", *NODE, *PARENT, "length").agg(
            F.count(F.lit(1)).alias("n_convs"), F.min("conv_id").alias("conv_id"), F.count_if("whole").alias("ending")
        ),
        "conversation-nodes",
    )
    trie = stored(nodes.join(_subtree_sums(nodes, paths, block_rows), NODE), "conversation-trie")

    owner_known = F.col("parent_owner").isNotNull() | (F.col("depth") == 0)
    owners = nodes.filter("n_convs > 1").select(F.concat_ws(":", *NODE).alias("node"), F.col("conv_id").alias("owner"))
    children = trie.filter(~owner_known).withColumn("parent", F.concat_ws(":", *PARENT))
    found = skew_safe_join(children, owners, "parent", "node", "left")  # a parent with one member has its child's owner
    found = found.withColumn("parent_owner", F.coalesce("owner", "conv_id")).select(*trie.columns)
    whole = trie.filter(owner_known).unionByName(found)

    ends = member_digests(paths.filter("whole"))
    return whole.join(ends, NODE, "left").select(
        "conv_id", "depth", F.col("parent_owner").alias("parent_conv_id"), "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
    )
