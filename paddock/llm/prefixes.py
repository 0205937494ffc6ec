"""The tree of shared beginnings of conversations.

Conversations are sorted by their turns, so those with a common beginning are
neighbours. Within a block of neighbours the tree grows from the leaves: the borders
between conversations are taken in descending number of shared turns, and each one
merges two components (union-find). A merge makes the node where they branch.

A node that holds a block's first or last conversation can go on in the next block.
Only these are merged further: their counts are sums over conversations, so they are
added up by node, and what two neighbouring blocks both counted is taken off.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from paddock.llm.staging import staged

_COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
_NODE = (
    "node binary, parent binary, block long, begins boolean, finishes boolean, ended boolean, size long, ends string, "
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
)
NO_ENDS = hashlib.sha256(b"").hexdigest()


def sequences(turns: DataFrame) -> DataFrame:
    """One row per conversation: conv_id and its turns in order, each as a hash of role and text and the text's length.

    Takes ``conv_id``, ``turn``, ``role`` and ``text``. Turns without a number come first, those
    with the same number in the order of their hashes; a null role or text is an empty one. Rows
    without a conversation are left out. A conversation has to fit in memory at 20 bytes a turn.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", F.xxhash64(role, text).alias("high"), F.xxhash64(F.lit(1), role, text).alias("low"), F.length(text).alias("size"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), turn.alias("t"))
    in_order = F.transform(F.sort_array(F.collect_list("t")), lambda t: t.dropFields("turn"))
    return rows.groupBy("conv_id").agg(in_order.alias("turns"))


def shared_turns(start: np.ndarray, length: np.ndarray, keys: list[np.ndarray]) -> np.ndarray:
    """How many first turns each conversation shares with the one before it; 0 for the first."""
    shared, rows, depth = np.zeros(len(length), np.int64), np.arange(1, len(length)), 0
    while len(rows := rows[np.minimum(length[rows], length[rows - 1]) > depth]):
        same = np.ones(len(rows), bool)
        for key in keys:
            same &= key[start[rows] + depth] == key[start[rows - 1] + depth]
        rows, depth = rows[same], depth + 1
        shared[rows] = depth
    return shared


def grow(length: np.ndarray, shared: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The nodes where sorted conversations branch or end.

    Per node: depth, first and last conversation below it, node above it (-1: none), children,
    how many conversations end there, and the smallest id.
    """
    n = len(length)
    depth, first, last, above = length.tolist(), list(range(n)), list(range(n)), [-1] * n
    children, ends, least, gone = [0] * n, [1] * n, ids.tolist(), set()
    leader, top = list(range(n)), list(range(n))

    def find(i: int) -> int:
        while leader[i] != i:
            leader[i] = i = leader[leader[i]]
        return i

    for i in (np.argsort(-shared[1:], kind="stable") + 1).tolist():
        left, right, d = find(i - 1), find(i), int(shared[i])
        a, b = top[left], top[right]
        if depth[a] > d:
            for values, value in ((depth, d), (first, first[a]), (last, last[a]), (above, -1), (children, 1), (ends, 0), (least, least[a])):
                values.append(value)
            above[a] = a = len(depth) - 1
        if depth[b] > d:
            above[b] = a
            children[a] += 1
        else:  # a copy of the conversation that ends here
            gone.add(b)
            ends[a] += 1
        last[a], least[a] = last[b], min(least[a], least[b])
        leader[right], top[left] = left, a
    alive = np.array([i not in gone for i in range(len(depth))])
    place = np.append(np.cumsum(alive) - 1, -1)
    nodes = np.array([depth, first, last, place[above], children, ends, least])
    return nodes[:, alive]


def _digests(*keys: np.ndarray) -> list[bytes]:
    """A name for each beginning of a conversation, the empty one first."""
    running, names = hashlib.blake2b(digest_size=16), []
    for turn in [b"", *np.stack(keys, 1)]:
        running.update(bytes(turn))
        names.append(running.digest())
    return names


def _block(block: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """All nodes of some neighbours, with what they say about nodes that may go on elsewhere."""
    ids, lists = batch.column("conv_id").to_numpy(), batch.column("turns")
    borders = lists.offsets.to_numpy().astype(np.int64)
    borders -= borders[0]
    turns = lists.flatten()
    high, low, size = (turns.field(k).to_numpy() for k in range(3))
    start, length, end = borders[:-1], np.diff(borders), len(ids) - 1
    shared = shared_turns(start, length, [high, low])
    depth, first, last, above, children, ends, least = grow(length, shared, ids)

    # Between two branchings there is a node for each turn, with the same conversations.
    top = np.where(above < 0, -1, depth[above])
    at = np.repeat(np.arange(len(depth)), depth - top)
    after = np.cumsum(depth - top)
    d = np.arange(len(at)) - np.repeat(after - (depth - top), depth - top) + top[at] + 1
    lowest, highest = d == depth[at], d == top[at] + 1
    lo, hi = first[at], last[at]
    chars = np.append(0, np.cumsum(size, dtype=np.int64))
    length_to = lambda row, turn: chars[start[row] + turn] - chars[start[row]]
    again = np.cumsum(length_to(np.arange(len(ids)), shared))
    leaves = np.append(0, np.cumsum(np.append(shared[1:], -1) < length))
    counts = {
        "n_convs": hi - lo + 1,
        "n_children": np.where(lowest, children[at], 1),
        "n_leaves": leaves[hi + 1] - leaves[lo],
        "saved_tokens": again[hi] - again[lo] - (hi - lo) * length_to(lo, np.maximum(d - 1, 0)),
    }

    names = [_digests(*(x[start[row] : start[row] + length[row]] for x in (high, low))) for row in (0, end)]
    named = lambda i, turn: names[0][turn] if lo[i] == 0 else names[1][turn]
    begins, finishes = lo == 0, hi == end
    is_open = begins | finishes
    up = above[at]
    open_above = np.where(highest, (up >= 0) & ((first[up] == 0) | (last[up] == end)), is_open)
    node, parent, joined, digest = ([None] * len(at) for _ in range(4))
    for i in np.flatnonzero(is_open).tolist():
        node[i] = named(i, d[i])
    for i in np.flatnonzero(open_above & (d > 0)).tolist():
        parent[i] = names[0 if first[up[i]] == 0 else 1][d[i] - 1] if highest[i] else node[i] and named(i, d[i] - 1)
    for i in range(len(at)):
        text = ",".join(map(str, ids[lo[i] : lo[i] + ends[at[i]]].tolist())) if lowest[i] and ends[at[i]] else ""
        if is_open[i]:
            joined[i] = text or None
        else:
            digest[i] = hashlib.sha256(text.encode()).hexdigest() if text else NO_ENDS
    parent_id = np.where(highest, least[up], least[at])
    columns = {
        "node": pa.array(node, pa.binary()), "parent": pa.array(parent, pa.binary()),
        "block": pa.array(np.full(len(at), block), mask=~is_open), "begins": begins, "finishes": finishes,
        "ended": finishes & (d == length[end]), "size": length_to(lo, d) - length_to(lo, np.maximum(d - 1, 0)),
        "ends": pa.array(joined, pa.string()), "conv_id": least[at], "depth": d,
        "parent_conv_id": pa.array(parent_id, mask=open_above | (d == 0)), **counts, "ends_sha256": pa.array(digest, pa.string()),
    }
    return pa.RecordBatch.from_arrays([x if isinstance(x, pa.Array) else pa.array(x) for x in columns.values()], names=list(columns))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partition = TaskContext.get().partitionId()
    for number, batch in enumerate(b for b in batches if len(b)):
        yield _block(partition << 32 | number, batch)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The digest of each node's pieces of text, which come in order."""
    row = lambda node, running: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])], names=["node", "ends_sha256"])
    node = running = None
    for batch in batches:
        for name, text in zip(batch.column("node").to_pylist(), batch.column("ends").to_pylist()):
            if name == node:
                running.update(b"," + text.encode())
            else:
                if node is not None:
                    yield row(node, running)
                node, running = name, hashlib.sha256(text.encode())
    if node is not None:
        yield row(node, running)


def _counted_twice(parts: DataFrame) -> DataFrame:
    """Corrections for nodes that two neighbouring blocks both have."""
    order = parts.where("depth = 0").select("block", F.lag("block").over(Window.orderBy("block")).alias("before"))
    there = parts.where("finishes").select(F.col("block").alias("before"), "node", "ended")
    both = parts.where("begins").drop("ended").join(order, "block").join(there, ["before", "node"])
    block, downwards = Window.partitionBy("block"), Window.partitionBy("block").orderBy(F.desc("depth"))
    changes = {
        "conv_id": F.lit(None).cast("long"),
        "ends": F.lit(None).cast("string"),
        "n_convs": F.lit(0).cast("long"),
        "n_children": F.when(F.col("depth") < F.max("depth").over(block), -1).otherwise(0).cast("long"),
        "n_leaves": -F.max(F.col("ended").cast("long")).over(block),
        "saved_tokens": F.sum("size").over(downwards),
    }
    return both.select("node", "parent", "depth", *(change.alias(name) for name, change in changes.items()))


def prefix_tree(conversations: DataFrame) -> DataFrame:
    """Every beginning that conversations have, from the empty one at depth 0 on.

    Takes the rows that :func:`sequences` gives; a conversation may have no turns. Returns
    per node conv_id (the smallest that begins so), depth (turns), parent_conv_id (null at
    the root), n_convs, n_children, n_leaves (nodes below without children, or itself),
    saved_tokens (characters below that needn't be stored or computed again, as copies share
    them) and ends_sha256 (of the ids of the conversations that end there, in order).
    Copies of a conversation share all their nodes. No conversations give no nodes.
    """
    in_order = conversations.select("conv_id", "turns").repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    found = staged(in_order.mapInArrow(_blocks, _NODE), "prefix-blocks")
    parts, complete = found.where("block is not null"), found.where("block is null")

    merged = parts.select("node", "parent", "depth", "conv_id", *_COUNTS).unionByName(_counted_twice(parts).drop("ends"))
    merged = merged.groupBy("node").agg(F.max("parent").alias("parent"), F.max("depth").alias("depth"), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in _COUNTS))
    ends = parts.where("ends is not null").select("node", "block", "ends").repartition("node").sortWithinPartitions("node", "block")
    merged = merged.join(ends.mapInArrow(_hash_ends, "node binary, ends_sha256 string"), "node", "left").fillna(NO_ENDS, "ends_sha256")
    merged = staged(merged, "prefix-borders")

    columns = ["conv_id", "depth", "parent_conv_id", *_COUNTS, "ends_sha256"]
    below = complete.where("parent is not null").drop("parent_conv_id").select("parent", *(c for c in columns if c != "parent_conv_id"))
    below = below.unionByName(merged.where("parent is not null").drop("node"))
    # Two paths for each block: Spark sends them to all tasks while they are small, and splits crowded parents beyond that.
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    root = merged.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return complete.where("parent is null").select(columns).unionByName(below.join(parents, "parent").select(columns)).unionByName(root.select(columns))
