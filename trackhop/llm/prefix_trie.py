"""The tree of shared beginnings of conversations, as a model server's prefix cache sees it.

A node stands for one sequence of first turns; the conversations that begin
with it are its members. Members are neighbours once conversations are sorted
by their turns, so everything about a node is a sum over a stretch of rows.

Conversations are dealt out in ranges of that order. Each range becomes a padded
matrix of turn ids; after sorting it, the first column in which a row differs from the row
before marks where new nodes start. Only nodes that reach over the edge of a range
are put together from several tasks afterwards.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5, sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from trackhop.session import checkpointed

# Bytes of a turn's id, a digest of its role and text.
ID_BYTES = 16
# Turns compared at a time, so that one long conversation doesn't widen the matrix for all.
WIDTH = 64

NODE = ("depth", "conv_id", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens")
NODE_SCHEMA = ", ".join(f"{c} long" for c in NODE) + ", ends_sha256 string"
# Parts of nodes also have a key made of their turns, and the ids of conversations that end there.
PART_SCHEMA = NODE_SCHEMA + ", key binary, parent_key binary, shard long, ends string"
_ARROW = pa.schema(
    [*((c, pa.int64()) for c in NODE), ("ends_sha256", pa.string()), ("key", pa.binary()), ("parent_key", pa.binary()), ("shard", pa.int64()), ("ends", pa.string())]
)


@F.arrow_udf(LongType())
def _shared_turns(a: pa.Array, b: pa.Array) -> pa.Array:
    """How many first turns two conversations have in common; -1 if there is no first one."""

    def shared(x: bytes | None, y: bytes) -> int:
        if x is None:
            return -1
        size = min(len(x), len(y))
        differs = np.flatnonzero(np.frombuffer(x, np.uint8, size) != np.frombuffer(y, np.uint8, size))
        return int(differs[0] if len(differs) else size) // ID_BYTES

    return pa.array(map(shared, a.to_pylist(), b.to_pylist()), pa.int64())


def sort_turns(turns: np.ndarray, offsets: np.ndarray, conv_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of conversations by their turns, then id, and how many first turns each shares with the one before.

    ``turns`` holds a number of 1 or more for each turn, all conversations one after the other.
    """
    length = np.diff(offsets)
    order = np.lexsort((conv_ids, length > 0))
    shared, group = np.zeros(len(order), np.int64), np.zeros(len(order), np.int64)
    for begin in range(0, int(length.max(initial=0)), WIDTH):
        at = np.flatnonzero(length[order] > begin)
        rows = order[at]
        columns = begin + np.arange(min(WIDTH, int(length.max()) - begin))
        there = columns < length[rows, None]
        matrix = np.zeros(there.shape, np.int64)
        matrix[there] = turns[(offsets[rows, None] + columns)[there]]
        longer = length[rows] > begin + WIDTH
        by = np.lexsort((conv_ids[rows], longer, *matrix.T[::-1], group[at]))
        order[at], matrix, longer = rows[by], matrix[by], longer[by]
        # Rows stay within their group, so groups need no sorting.
        new_group = np.diff(group[at], prepend=-1) != 0
        changes = np.ones((len(at), len(columns) + 1), bool)
        changes[1:, 1:] = matrix[1:] != matrix[:-1]
        changes[:, 0] = new_group
        np.logical_or.accumulate(changes, axis=1, out=changes)
        shared[at] = np.where(new_group, shared[at], begin + (~changes[:, 1:]).sum(axis=1))
        group[at] = np.cumsum(changes[:, -1] | (np.diff(longer, prepend=False)))
    return order, np.minimum(shared, length[order])


def _keys(ids: bytes, depth: int) -> list[bytes]:
    """The keys of a conversation's nodes from the root down to ``depth``."""
    digest = md5()
    keys = [digest.digest()]
    for at in range(0, depth * ID_BYTES, ID_BYTES):
        digest.update(ids[at : at + ID_BYTES])
        keys.append(digest.digest())
    return keys


def range_nodes(table: pa.Table, before: int, after: int) -> Iterator[pa.RecordBatch]:
    """The nodes of one range of conversations, a batch for each depth.

    ``before`` and ``after`` tell how many turns its first and last conversation share
    with their neighbours outside. Nodes no deeper than that are parts, with a key.
    """
    ids = table["ids"].to_pylist()
    conv_ids = table["conv_id"].to_numpy()
    offsets = np.cumsum([0, *(len(i) // ID_BYTES for i in ids)])
    halves = np.frombuffer(b"".join(ids), ">u8").reshape(-1, 2).astype(np.uint64)
    by = np.lexsort(halves.T[::-1])
    turns = np.empty(len(by), np.int64)
    turns[by] = 1 + np.cumsum(np.any(np.diff(halves[by], axis=0, prepend=halves[by[:1]]) != 0, axis=1))

    order, shared = sort_turns(turns, offsets, conv_ids)
    shared[0] = before
    convs, length, first = conv_ids[order], np.diff(offsets)[order], offsets[order]
    chars = np.cumsum([0, *table["chars"].combine_chunks().flatten().to_numpy()])
    spared = chars[first + np.maximum(shared, 0)] - chars[first]
    leaf = np.append(shared[1:], after) < length
    top, bottom = _keys(ids[order[0]], before), _keys(ids[order[-1]], after)
    parent, parent_key = np.full(len(order), -1), np.full(len(order), None)

    rows = np.arange(len(order))
    for depth in range(int(length.max()) + 1):
        rows = rows[length[rows] >= depth]
        starts = shared[rows] < depth
        starts[0] = True
        at = np.flatnonzero(starts)
        head, total = rows[at], lambda values: np.add.reduceat(values.astype(np.int64), at)
        size, node = np.diff(np.append(at, len(rows))), np.cumsum(starts) - 1
        again = shared[rows] >= depth
        conv_id = np.minimum.reduceat(convs[rows], at)
        until = chars[first[head] + max(depth - 1, 0)] - chars[first[head]]

        ended = rows[length[rows] == depth]
        ends = np.full(len(at), "", object)
        if len(ended):
            of, begins = np.unique(node[length[rows] == depth], return_index=True)
            ends[of] = [",".join(map(str, part.tolist())) for part in np.split(convs[ended], begins[1:])]
        key = np.full(len(at), None)
        if depth <= before and rows[0] == 0:
            key[0] = top[depth]
        if depth <= after and rows[-1] == len(order) - 1:
            key[-1] = bottom[depth]
        whole = [k is None for k in key]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.full(len(at), depth)),
                pa.array(conv_id),
                pa.array(parent[head], mask=(parent[head] == -1) & (depth == 0) | np.array([k is not None for k in parent_key[head]])),
                pa.array(size),
                pa.array(total((shared[rows] <= depth) & (length[rows] > depth))),
                pa.array(total(leaf[rows])),
                pa.array(total(np.where(again, spared[rows], 0)) - until * total(again)),
                pa.array([sha256(e.encode()).hexdigest() if w else None for e, w in zip(ends, whole)], pa.string()),
                pa.array(key, pa.binary()),
                pa.array(parent_key[head], pa.binary()),
                pa.array(np.full(len(at), 0)),
                pa.array([None if w else e for e, w in zip(ends, whole)], pa.string()),
            ],
            schema=_ARROW,
        )
        parent[rows], parent_key[rows] = conv_id[node], key[node]


def _merge_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per key, from its parts in the order of their ranges. The ids that end there are hashed as they pass."""
    node, digest = None, sha256()

    def done() -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist([node | {"ends_sha256": digest.hexdigest(), "ends": None}], _ARROW)

    for batch in batches:
        for part in batch.to_pylist():
            if node is None or part["key"] != node["key"]:
                if node:
                    yield done()
                node, digest, listed = part, sha256(), False
            else:
                node["conv_id"] = min(node["conv_id"], part["conv_id"])
                for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
                    node[c] += part[c]
            if part["ends"]:
                digest.update(("," * listed + part["ends"]).encode())
                listed = True
    if node:
        yield done()


def prefix_trie(conversations: DataFrame, conv_id: str = "conv_id", turns: str = "turns") -> DataFrame:
    """One row per different sequence of first turns, the empty one (``depth`` 0) included.

    ``turns`` is an array of structs with ``role`` and ``text``, in order; null roles and texts
    count as empty, a null array as one without turns. Conversations without an id are left out.
    Other columns play no part. An empty table has no nodes.

    A node is named by its smallest member ``conv_id`` and its ``depth``; its last turn is
    that conversation's turn number ``depth``. ``n_convs`` counts members, ``n_children`` the
    nodes one turn deeper, ``n_leaves`` the nodes without children below it or itself.
    ``saved_tokens`` sums, over the node and all below it, the characters of its last text that
    members after the first needn't read again. ``ends_sha256`` digests the ids of the
    conversations that end there, in ascending order with commas between.
    """
    empty = F.lit("")
    role, text = (lambda t: F.coalesce(t["role"], empty)), (lambda t: F.coalesce(t["text"], empty))
    turn_id = lambda t: F.md5(F.concat_ws(":", F.length(role(t)).cast("string"), role(t), text(t)))
    held = F.coalesce(turns, F.array().cast(conversations.schema[turns].dataType))
    read = conversations.where(F.col(conv_id).isNotNull()).select(
        F.col(conv_id).cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(held, turn_id), "")).alias("ids"),
        F.transform(held, lambda t: F.length(text(t)).cast("long")).alias("chars"),
    )
    # Equal conversations are told apart by id, so many copies of one spread over ranges too.
    rows = checkpointed(read.repartitionByRange("ids", "conv_id").withColumn("shard", F.spark_partition_id().cast("long")))

    # Per range, two conversations are compared, and one number reaches the driver.
    edges = rows.groupBy("shard").agg(F.min("ids").alias("first"), F.max("ids").alias("last"))
    previous = edges.selectExpr("shard", "first", "lag(last) OVER (ORDER BY shard) AS last")
    joints = sorted(previous.select("shard", _shared_turns("last", "first")).collect())
    around = {shard: (n, following) for (shard, n), following in zip(joints, [*(n for _, n in joints[1:]), -1])}

    def nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if not (held := [b for b in batches if b.num_rows]):
            return
        table = pa.Table.from_batches(held)
        shard = table["shard"][0].as_py()
        for found in range_nodes(table, *around[shard]):
            yield found.set_column(_ARROW.get_field_index("shard"), "shard", pa.array([shard] * found.num_rows, pa.int64()))

    found = checkpointed(rows.mapInArrow(nodes, PART_SCHEMA))
    parts = found.where("key IS NOT NULL").repartition("key").sortWithinPartitions("key", "shard")
    merged = checkpointed(parts.mapInArrow(_merge_parts, PART_SCHEMA))
    whole = found.where("key IS NULL").union(merged)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("_parent"))
    below = whole.where("parent_key IS NOT NULL").drop("parent_conv_id").join(parents, "parent_key").withColumnRenamed("_parent", "parent_conv_id")
    columns = [*NODE, "ends_sha256"]
    return whole.where("parent_key IS NULL").select(columns).union(below.select(columns))
