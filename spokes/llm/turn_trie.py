"""The trie of a table of conversations: every distinct opening is a node, with what sharing it would save.

A conversation is a string of turn ids of 16 bytes each. The strings are sorted across the
cluster, and each task keeps adaptive radix trees over its batches: their nodes grow from
a short list of labels to a table of 256 slots, and single ways are one node. Radix nodes split
anywhere in an id; only whole turns count as nodes of the result. Openings that two batches share lie on a
batch's first or last string, so only those few are added up over batches. A hot opening, however many
conversations have it, is spread over all tasks that its range of strings covers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spokes.llm.shared import written

ID_BYTES = 16


class RadixNode:
    """A node whose way from above ends after ``end`` bytes of the string of ``row``; ``rows`` end here themselves."""

    __slots__ = ("end", "row", "rows", "labels", "table", "below", "totals")

    def __init__(self, end: int, row: int):
        self.end, self.row, self.rows = end, row, []
        self.labels, self.table, self.below = bytearray(), None, []
        self.totals = None

    def place(self, label: int) -> int:
        """Where the child for ``label`` is in ``below``, or -1."""
        if self.labels is not None:
            return self.labels.find(label) if self.table is None else self.table[label] - 1
        return label if self.below[label] else -1

    def put(self, label: int, child: RadixNode) -> None:
        """Set the child for ``label``; up to 16 are searched, up to 48 have a table of places, more have a slot each."""
        place = self.place(label)
        if place >= 0 or self.labels is None:
            self.below[place if place >= 0 else label] = child
            return
        if len(self.below) == 48:
            slots = [None] * 256
            for old, node in zip(self.labels, self.below):
                slots[old] = node
            slots[label] = child
            self.labels, self.table, self.below = None, None, slots
            return
        self.labels.append(label)
        self.below.append(child)
        if len(self.below) == 17:
            self.table = bytearray(256)
            for i, old in enumerate(self.labels):
                self.table[old] = i + 1
        elif self.table is not None:
            self.table[label] = len(self.below)


def common_bytes(a: bytes, b: bytes) -> int:
    """The length of the longest common beginning."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n]) ^ int.from_bytes(b[:n])
    return n - (differ.bit_length() + 7) // 8


def radix_tree(keys: list[bytes]) -> RadixNode:
    """The tree of all ``keys``."""
    root = RadixNode(0, 0)
    for row, key in enumerate(keys):
        node = root
        while len(key) > node.end:
            place = node.place(key[node.end])
            if place < 0:
                leaf = RadixNode(len(key), row)
                node.put(key[node.end], leaf)
                node = leaf
                break
            child = node.below[place]
            way, new = keys[child.row][node.end : child.end], key[node.end : child.end]
            if way != new:
                split = RadixNode(node.end + common_bytes(way, new), child.row)
                split.put(keys[child.row][split.end], child)
                node.put(key[node.end], split)
                child = split
            node = child
        node.rows.append(row)
    return root


def digest(key: bytes, depth: int) -> bytes:
    """What a node is called where batches meet."""
    return hashlib.md5(key[: depth * ID_BYTES]).digest()


NODE_FIELDS = {
    "conv_id": pa.int64(), "depth": pa.int64(), "parent_conv_id": pa.int64(), "n_convs": pa.int64(), "n_children": pa.int64(), "n_leaves": pa.int64(), "saved_tokens": pa.int64(),
    "ends_sha256": pa.string(), "node": pa.binary(), "parent_node": pa.binary(), "ends": pa.string(), "first_id": pa.int64(), "first_key": pa.binary(), "last_key": pa.binary(), "last_sizes": pa.list_(pa.int64()),
}
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string, "
    "node binary, parent_node binary, ends string, first_id long, first_key binary, last_key binary, last_sizes array<long>"
)


def batch_nodes(ids: list[int], keys: list[bytes], sizes: list[list[int]]) -> list[dict]:
    """The nodes of one batch, whose ``keys`` ascend, children before parents.

    Nodes on the first or last key may go on in another batch: they carry ``node`` and the list ``ends``.
    """
    ways, stack = [], [(radix_tree(keys), None)]
    while stack:
        node, above = stack.pop()
        ways.append((node, above))
        stack.extend((child, node) for child in node.below if child)
    out: list[dict] = []
    for node, above in reversed(ways):
        # conversations, smallest id, first and last row, nodes right below, leaves, saved bytes, nodes that wait for their parent
        count, least, first, last, below, leaves, saved, waiting = node.totals or (0, None, len(ids), -1, 0, 0, 0, [])
        if node.rows:
            own = min(ids[row] for row in node.rows)
            count, least = count + len(node.rows), own if least is None else min(own, least)
            first, last = min(first, node.rows[0]), max(last, node.rows[-1])
        top = above.end // ID_BYTES if above else -1
        for depth in range(node.end // ID_BYTES, top, -1):
            leaves = leaves if below else 1
            saved += (count - 1) * sizes[node.row][depth - 1] if depth else 0
            ends = ",".join(str(ids[row]) for row in node.rows) if depth * ID_BYTES == node.end else ""
            found = {"conv_id": least, "depth": depth, "n_convs": count, "n_children": below, "n_leaves": leaves, "saved_tokens": saved}
            if first == 0 or last == len(ids) - 1:
                found |= {"node": digest(keys[node.row], depth), "ends": ends or None}
            else:
                found["ends_sha256"] = hashlib.sha256(ends.encode()).hexdigest()
            for child in waiting:
                child |= {"parent_node": found["node"]} if "node" in found else {"parent_conv_id": least}
            out.append(found)
            below, waiting = 1, [found]
        if above:
            if above.totals:
                other = above.totals
                other[7].extend(waiting)
                above.totals = (other[0] + count, min(other[1], least), min(other[2], first), max(other[3], last), other[4] + below, other[5] + leaves, other[6] + saved, other[7])
            else:
                above.totals = (count, least, first, last, below, leaves, saved, waiting)
        node.totals = None
    return out


def counted_twice(last_key: bytes, last_sizes: list[int], next_key: bytes) -> list[dict]:
    """What to add to the nodes that two neighbouring batches share, as both have counted them as their own.

    A node's first copy saves nothing in either batch, but in the second one it does; the
    nodes below are the same ones, and so is a leaf at which the first batch ends.
    """
    shared = common_bytes(last_key, next_key) // ID_BYTES
    out, saved = [], 0
    for depth in range(shared, -1, -1):
        saved += last_sizes[depth - 1] if depth else 0
        out.append({"node": digest(last_key, depth), "n_convs": 0, "n_children": -int(depth < shared), "n_leaves": -int(shared * ID_BYTES == len(last_key)), "saved_tokens": saved})
    return out


def as_batch(rows: list[dict]) -> pa.RecordBatch:
    return pa.record_batch([pa.array([row.get(name) for row in rows], kind) for name, kind in NODE_FIELDS.items()], names=list(NODE_FIELDS))


def trie_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of every batch of sorted conversations, and a row with the task's first and last one."""
    start = before = None
    for batch in batches:
        ids, keys, sizes = (column.to_pylist() for column in batch.columns)
        if not ids:
            continue
        start = start or (ids[0], keys[0])
        yield as_batch(batch_nodes(ids, keys, sizes) + (counted_twice(*before, keys[0]) if before else []))
        before = keys[-1], sizes[-1]
    if start:
        yield as_batch([{"first_id": start[0], "first_key": start[1], "last_key": before[0], "last_sizes": before[1]}])


def task_seams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``counted_twice`` for neighbouring tasks."""
    for batch in batches:
        rows = [found for row in batch.to_pylist() for found in counted_twice(**row)]
        if rows:
            yield as_batch(rows)


def joined_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(node, ends_sha256) of the lists of ids that come in pieces (node, ends), in order; no list is held whole."""
    node = total = None
    for batch in batches:
        done = []
        for row in batch.to_pylist():
            if row["node"] != node:
                if total:
                    done.append({"node": node, "ends_sha256": total.hexdigest()})
                node, total = row["node"], hashlib.sha256(row["ends"].encode())
            else:
                total.update(b"," + row["ends"].encode())
        yield pa.RecordBatch.from_pylist(done, pa.schema({"node": pa.binary(), "ends_sha256": pa.string()}))
    if total:
        yield pa.record_batch({"node": pa.array([node], pa.binary()), "ends_sha256": [total.hexdigest()]})


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct opening of the conversations in ``turns`` (conv_id, turn, role, text).

    An opening of ``depth`` turns is a node below the one of one turn less; the root has none.
    ``conv_id`` is the smallest id that begins so and ``parent_conv_id`` its parent's (NULL for the root);
    ``n_convs`` counts the conversations, ``n_children`` the nodes right below and ``n_leaves`` the
    childless nodes of the subtree. ``saved_tokens`` adds up over the subtree what storing each node's last text once saves, in
    UTF-8 bytes. ``ends_sha256`` is a digest of the ids that end there, ascending and joined by commas.

    Turns are ordered by number, NULL first, and repeated numbers by content. A NULL role or text is empty. ``conversations``
    (conv_id) names conversations that may have no turns; they end at the root. Rows without conv_id belong
    to no conversation and are ignored, as are other columns. An empty table has no nodes. A
    conversation's turn ids, 16 bytes each, have to fit in one row.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn_id = F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text).cast("binary"))
    rows = turns.select("conv_id", F.struct("turn", turn_id.alias("id"), F.octet_length(text).cast("long").alias("size")).alias("said"))
    if conversations is not None:
        rows = rows.union(conversations.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    said = rows.where("conv_id IS NOT NULL").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(F.sort_array(F.collect_list("said")).alias("said"))
    keys = said.select("conv_id", F.unhex(F.array_join("said.id", "")).alias("key"), F.col("said.size").alias("sizes"))
    parts = written(keys.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id").mapInArrow(trie_parts, NODE_SCHEMA), "trie")

    following = F.lead("first_key").over(Window.orderBy("first_key", "first_id"))  # one row per task
    seams = parts.where("first_key IS NOT NULL").select("last_key", "last_sizes", following.alias("next_key")).where("next_key IS NOT NULL").mapInArrow(task_seams, NODE_SCHEMA)
    shared = parts.where("node IS NOT NULL")
    lists = shared.where("ends IS NOT NULL").select("node", "ends", F.split_part("ends", F.lit(","), F.lit(1)).cast("long").alias("first_end"))
    lists = lists.repartition("node").sortWithinPartitions("node", "first_end").select("node", "ends").mapInArrow(joined_digests, "node binary, ends_sha256 string")
    sums = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = shared.unionByName(seams).groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent_node").alias("parent_node"), *sums)
    merged = written(merged.join(lists, "node", "left").fillna(hashlib.sha256(b"").hexdigest(), ["ends_sha256"]), "trie")

    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    inner = parts.where("node IS NULL AND first_key IS NULL")
    hanging = inner.where("parent_node IS NOT NULL").drop("parent_conv_id").select(merged.columns).union(merged)
    parents = merged.select(F.col("node").alias("parent_node"), F.col("conv_id").alias("parent_conv_id"))
    return inner.where("parent_node IS NULL").select(columns).union(hanging.join(parents, "parent_node", "left").select(columns))
