"""Find every beginning that conversations share, and what caching it would save.

Each turn gets an id of fixed width, so a conversation is one path of bytes.
Spark sorts all paths and cuts them into ranges; each task holds its range in
an adaptive radix tree.  Nodes that lie in one range only are complete there.
The few on a border between ranges are found in several trees, which count
their shares so that plain sums give the whole.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.session import checkpointed

TURN_BYTES = 16
TREE_TURNS = 200_000  # turns a tree should hold
ENDS_TOGETHER = 1000
MOST_BROADCAST_NODES = 1_000_000
NO_ENDS = sha256(b"").hexdigest()
NODES = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


class FewChildren:
    """Up to 16 children: their first bytes in order, beside the nodes."""

    def __init__(self):
        self.bytes, self.nodes = bytearray(), []

    def get(self, byte: int) -> RadixNode | None:
        at = self.bytes.find(byte)
        return self.nodes[at] if at >= 0 else None

    def put(self, byte: int, node: RadixNode) -> FewChildren | SomeChildren:
        at = bisect(self.bytes, byte)
        self.bytes.insert(at, byte)
        self.nodes.insert(at, node)
        return self if len(self.nodes) <= 16 else SomeChildren(self)

    def __iter__(self) -> Iterator[RadixNode]:
        return iter(self.nodes)


class SomeChildren:
    """Up to 48 children: a table from byte to place among the nodes."""

    def __init__(self, fewer: FewChildren):
        self.places, self.nodes = bytearray(b"\xff" * 256), fewer.nodes
        for at, byte in enumerate(fewer.bytes):
            self.places[byte] = at

    def get(self, byte: int) -> RadixNode | None:
        at = self.places[byte]
        return self.nodes[at] if at < 0xFF else None

    def put(self, byte: int, node: RadixNode) -> SomeChildren | AllChildren:
        self.places[byte] = len(self.nodes)
        self.nodes.append(node)
        return self if len(self.nodes) <= 48 else AllChildren(self)

    def __iter__(self) -> Iterator[RadixNode]:
        return (self.nodes[at] for at in self.places if at < 0xFF)


class AllChildren:
    """A slot for each byte."""

    def __init__(self, fewer: SomeChildren):
        self.slots = [fewer.get(byte) for byte in range(256)]

    def get(self, byte: int) -> RadixNode | None:
        return self.slots[byte]

    def put(self, byte: int, node: RadixNode) -> AllChildren:
        self.slots[byte] = node
        return self

    def __iter__(self) -> Iterator[RadixNode]:
        return (node for node in self.slots if node is not None)


class RadixNode:
    """The end of a run of bytes without branches.  ``ends`` holds the conversations that stop here."""

    __slots__ = ("path", "children", "ends", "words")

    def __init__(self, path: bytes):
        self.path, self.children, self.ends, self.words = path, FewChildren(), [], None


def _shared_length(a: bytes, b: bytes) -> int:
    """Number of leading bytes that ``a`` and ``b`` share, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


def place(root: RadixNode, key: bytes) -> RadixNode:
    """The node where ``key`` ends, added if it is new."""
    node, at = root, 0
    while True:
        if not key.startswith(node.path, at):
            shared = _shared_length(node.path, key[at:at + len(node.path)])
            rest = RadixNode(node.path[shared + 1:])
            rest.children, rest.ends, rest.words = node.children, node.ends, node.words
            node.children, node.ends, node.words = FewChildren().put(node.path[shared], rest), [], None
            node.path = node.path[:shared]
        at += len(node.path)
        if at == len(key):
            return node
        child = node.children.get(key[at])
        if child is None:
            child = RadixNode(key[at + 1:])
            node.children = node.children.put(key[at], child)
            return child
        node, at = child, at + 1


class Border(NamedTuple):
    """How a range of paths joins the one before it; depths count turns."""
    before: int  # the range before, -1 for the first
    shared: int  # depth down to which the last path of that range and the first one of this agree, -1 for the first
    within: int  # depth down to which all paths of this range agree


def _owner(part: int, depth: int, borders: dict[int, Border]) -> int:
    """The first range that holds the node at ``depth`` on the first path of range ``part``, which an earlier one holds too."""
    part = borders[part].before
    while min(borders[part].shared, borders[part].within) >= depth:
        part = borders[part].before
    return part


def tree_nodes(root: RadixNode, part: int, borders: dict[int, Border], after: int) -> Iterator[tuple]:
    """One row per turn-aligned depth of the tree of range ``part``.

    ``after`` is the depth that the range shares with the one after it, -1
    for the last.  A row is (owner, depth, conv_id, parent_conv_id, parent_owner, n_convs,
    n_children, n_leaves, saved_tokens, ends_sha256, ends); the owners are
    null for nodes that lie in this range only.
    """
    before = borders[part].shared
    seen: list[tuple] = [(root, -1, -1, True, True)]
    for at, (node, _, start, first, last) in enumerate(seen):
        end, children = start + 1 + len(node.path), list(node.children)
        seen += [(child, at, end, first and i == 0 and not node.ends, last and i == len(children) - 1) for i, child in enumerate(children)]
    # What the children of each node add up to: conversations, smallest id, new nodes next below, leaves, saved words, and words by depth.
    sums: list[list] = [[0, None, 0, 0, 0, None] for _ in seen]
    rows: list[list[tuple]] = [[] for _ in seen]
    for at in range(len(seen) - 1, -1, -1):
        node, parent, start, first, last = seen[at]
        n, low, n_children, n_leaves, saved, words = sums[at]
        has_children = n > 0
        if node.ends:
            n, low, words = n + len(node.ends), node.ends[0] if low is None else min(low, node.ends[0]), node.words
        for depth in range((start + 1 + len(node.path)) // TURN_BYTES, start // TURN_BYTES, -1):
            known = first and depth <= before
            n_leaves += not has_children and not (last and depth <= after)
            saved += (n - (not known)) * (int(words[depth - 1]) if depth else 0)
            ends = node.ends if not rows[at] and (start + 1 + len(node.path)) == depth * TURN_BYTES else []
            rows[at].append((depth, low, n, n_children, n_leaves, saved, ends))
            n_children, has_children = int(not known), True
        if at:
            above = sums[parent]
            above[:] = [above[0] + n, low if above[1] is None else min(above[1], low), above[2] + n_children, above[3] + n_leaves, above[4] + saved, words]
    nearest: list[tuple] = []
    for (_, parent, _, first, last), found in zip(seen, rows):
        above = nearest[parent] if parent >= 0 else (None, None)
        for depth, low, n, n_children, n_leaves, saved, ends in reversed(found):
            owner = _owner(part, depth, borders) if first and depth <= before else part if last and depth <= after else None
            if owner is None:
                digest, pieces = sha256(",".join(map(str, ends)).encode()).hexdigest() if ends else NO_ENDS, None
            else:
                digest, pieces = None, [",".join(map(str, ends[i:i + ENDS_TOGETHER])) for i in range(0, len(ends), ENDS_TOGETHER)]
            yield (owner, depth, low, *above, n, n_children, n_leaves, saved, digest, pieces)
            above = (low, None) if owner is None else (None, owner)
        nearest.append(above)


def conversation_paths(conversations: DataFrame) -> DataFrame:
    """(conv_id, path, words) of every conversation: the ids of its turns joined, and the words of each turn.

    Turns are ordered by ``turn``, null first, and equal turn numbers by
    their ids; a null role or text counts as empty, and repeated rows are
    repeated turns.  Two turns have one id if role and text are equal.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    turns = conversations.select(F.col("conv_id").cast("long").alias("conv_id"), F.struct(
        F.col("turn"), F.md5(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text)).alias("id"),
        F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")).alias("words")).alias("turn"))
    joined = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    return joined.select("conv_id", F.unhex(F.array_join("turns.id", "")).alias("path"), F.col("turns.words").alias("words"))


def _in_ranges(paths: DataFrame) -> DataFrame:
    """``paths`` in order, each with the number of its range; copies of one path may fill several."""
    fixed = checkpointed(paths.select("conv_id", "path", "words"))
    turns = fixed.agg(F.sum(F.size("words") + 1)).first()[0] or 0
    ordered = fixed.repartitionByRange(turns // TREE_TURNS + 1, "path", "conv_id").sortWithinPartitions("path", "conv_id")
    return checkpointed(ordered.select(F.spark_partition_id().alias("part"), "*"))


def _agreement(a: str, b: str) -> str:
    """SQL for the number of leading turns that paths ``a`` and ``b`` share."""
    turns, longer = (f"{choice}(length({a}), length({b})) div {TURN_BYTES}" for choice in ("least", "greatest"))
    turn_a, turn_b = (f"substring({path}, {TURN_BYTES} * i + 1, {TURN_BYTES})" for path in (a, b))
    return f"array_position(transform(sequence(0, {longer}), i -> i >= {turns} or {turn_a} != {turn_b}), true) - 1"


def _borders(ranges: DataFrame) -> dict[int, Border]:
    """The border of each range that has rows: three numbers a range, whatever it holds."""
    edges = ranges.groupBy("part").agg(F.min("path").alias("low"), F.max("path").alias("high"))
    earlier = edges.selectExpr("*", "lag(part) over (order by part) as before", "lag(high) over (order by part) as high_before")
    found = earlier.selectExpr("part", "coalesce(before, -1)", f"if(before is null, -1, {_agreement('high_before', 'low')})", _agreement("low", "high"))
    return {part: Border(*border) for part, *border in found.collect()}


def prefix_nodes(paths: DataFrame) -> DataFrame:
    """One row per distinct beginning of the conversations in ``paths``, from :func:`conversation_paths`.

    A node is named by ``conv_id``, its smallest member, and ``depth``, its
    number of turns; the root has depth 0 and every conversation as a member,
    even one without turns.  ``n_leaves`` counts the childless nodes in its
    subtree, itself included.  ``saved_tokens`` is what a cache of prefixes
    saves there: for every node of the subtree, the words of its last turn
    times its members but one.  ``ends_sha256`` is the SHA-256 of the ids of
    the conversations that end there, ascending and joined by commas.  No
    conversations give no rows.  Conversation ids must be unique and not
    null, as :func:`conversation_paths` gives them (a null one is left out).

    A conversation is held whole in one row, at 20 bytes a turn.
    """
    ranges = _in_ranges(paths.where("conv_id is not null"))
    borders = _borders(ranges)
    after = {border.before: border.shared for border in borders.values()}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        root, part, node, last = RadixNode(b""), None, None, None
        for batch in batches:
            keys, words = batch.column("path").to_pylist(), batch.column("words")
            for row, (conv_id, key) in enumerate(zip(batch.column("conv_id").to_pylist(), keys)):
                if key != last:
                    node, last = place(root, key), key
                    node.words = words[row].values.to_numpy(zero_copy_only=False)
                node.ends.append(conv_id)
            if len(batch):
                part = batch.column("part")[0].as_py()
        if part is None:
            return
        schema, held = to_arrow, []
        for found in tree_nodes(root, part, borders, after.get(part, -1)):
            held.append(found)
            if len(held) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)
                held = []
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema)], schema=schema)

    whole = pa.int64()
    to_arrow = pa.schema([("owner", pa.int32()), ("depth", whole), ("conv_id", whole), ("parent_conv_id", whole), ("parent_owner", pa.int32()),
                          ("n_convs", whole), ("n_children", whole), ("n_leaves", whole), ("saved_tokens", whole), ("ends_sha256", pa.string()),
                          ("ends", pa.list_(pa.string()))])
    found = checkpointed(ranges.mapInArrow(
        run, "owner int, depth long, conv_id long, parent_conv_id long, parent_owner int, n_convs long, n_children long, n_leaves long, "
             "saved_tokens long, ends_sha256 string, ends array<string>"))
    columns = [c.split()[0] for c in NODES.split(", ")]
    complete = found.where("owner is null and parent_owner is null")
    on_borders = checkpointed(_merged(found.where("owner is not null")))
    parents = on_borders.select(F.col("owner").alias("parent_owner"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    if sum(border.shared + 1 for border in borders.values()) <= MOST_BROADCAST_NODES:
        parents = F.broadcast(parents)
    below = found.where("owner is null and parent_owner is not null").drop("parent_conv_id").select("parent_owner", *[c for c in columns if c != "parent_conv_id"])
    below = below.unionByName(on_borders.where("depth > 0").select(below.columns)).join(parents, ["parent_owner", "depth"])
    top = on_borders.where("depth = 0").withColumn("parent_conv_id", F.lit(None).cast("long"))
    return complete.select(columns).unionByName(below.select(columns)).unionByName(top.select(columns))


def _merged(shares: DataFrame) -> DataFrame:
    """Nodes on borders, from the share that each range holds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *found, ends in zip(*(batch.column(c).to_pylist() for c in ("owner", "depth", "ends"))):
                if found == node:
                    digest.update(b",")
                else:
                    done += [(*node, digest.hexdigest())] if node else []
                    node, digest = found, sha256()
                digest.update(ends.encode())
            yield hashed(done)
        if node:
            yield hashed([(*node, digest.hexdigest())])

    def hashed(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"owner": pa.int32(), "depth": pa.int64(), "ends_sha256": pa.string()}
        return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds))

    # A hash needs its input in order, so the ends of one node pass through one task as a stream.
    pieces = shares.select("owner", "depth", F.spark_partition_id().alias("part"), F.posexplode("ends").alias("piece", "ends"))
    ends = (pieces.repartition("owner", "depth").sortWithinPartitions("owner", "depth", "part", "piece")
            .mapInArrow(run, "owner int, depth long, ends_sha256 string"))
    sums = shares.groupBy("owner", "depth").agg(F.min("conv_id").alias("conv_id"), F.max("parent_owner").alias("parent_owner"),
                                                *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")])
    return sums.join(ends, ["owner", "depth"], "left").fillna(NO_ENDS, "ends_sha256")
