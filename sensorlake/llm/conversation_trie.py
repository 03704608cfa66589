"""Prefix trie of conversations: which openings they share, and what a cache of them saves.

Conversations are sorted by their turns, so that all members of a node stand together.
The sort deals them to shards of similar size. The nodes that a cut between two shards
goes through form the skeleton: the trie of what the conversations on both sides of each
cut share. It is small and is sent to every task. A task walks its sorted shard with a
stack of open nodes and finishes every node outside the skeleton. Of skeleton nodes it
gives partial aggregates, which are then added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.texts import saved

#: Bytes of a turn's digest. A path is the digests of all turns, so that paths sort by turns.
TURN = 16
#: Ids of a skeleton node's ending conversations that travel as one row.
IDS_PER_ROW = 1_000
ROWS_PER_BATCH = 10_000
WALKED = "known int, parent int, part int, ids string, size long, "
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def turn_paths(conversations: DataFrame) -> DataFrame:
    """conv_id, path (binary) and sizes (bytes of each turn's text) of each conversation."""
    texts = F.transform(F.coalesce("turns", F.array().cast("array<struct<role:string,text:string>>")), lambda t: F.struct(
        F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    digest = F.transform(texts, lambda t: F.substring(F.sha2(F.concat(F.octet_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"]), 256),
                                                      1, 2 * TURN))
    return conversations.select("conv_id", F.unhex(F.array_join(digest, "")).alias("path"),
                                F.transform(texts, lambda t: F.octet_length(t["text"])).alias("sizes"))


@dataclass
class Skeleton:
    """Nodes that a cut goes through; 0 is the root. ``below`` finds a node by its parent and turn."""

    parent: list[int] = field(default_factory=lambda: [-1])
    below: dict[tuple[int, bytes], int] = field(default_factory=dict)

    def add(self, path: bytes) -> None:
        node = 0
        for at in range(0, len(path), TURN):
            key = (node, path[at:at + TURN])
            if key not in self.below:
                self.below[key] = len(self.parent)
                self.parent.append(node)
            node = self.below[key]


def _shared(a: bytes, b: bytes) -> int:
    """Turns with which both paths begin."""
    low, high = 0, min(len(a), len(b)) // TURN
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * TURN] == b[:middle * TURN] else (low, middle - 1)
    return low


def _cut_nodes(shards: DataFrame) -> Skeleton:
    """The skeleton, from the first and the last path of each shard."""
    skeleton, before = Skeleton(), None
    ends = shards.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard")
    for row in ends.toLocalIterator():
        first, last = bytes(row["first"]), bytes(row["last"])
        if before is not None:
            skeleton.add(first[:_shared(before, first) * TURN])
        before = last
    return skeleton


class _Node:
    """An open node of the walk. ``known`` is its number in the skeleton, if it has one."""

    __slots__ = ("known", "size", "conv", "n", "children", "leaves", "saved", "ends", "rows")

    def __init__(self, known: int | None, size: int):
        self.known, self.size, self.conv, self.n = known, size, None, 0
        self.children = self.leaves = self.saved = 0
        self.ends = [] if known is not None else hashlib.sha256()
        self.rows: list[list] = []  # finished children, which lack this node's conversation


class _Walk:
    """Nodes of one sorted shard, as rows of WALKED. A row has ``known`` if it adds to a node
    of the skeleton: the partial aggregates, or ids of conversations that end there."""

    def __init__(self, skeleton: Skeleton):
        self.skeleton, self.out, self.parts = skeleton, [], 0
        self.path, self.open = b"", [_Node(0, 0)]

    def add(self, conv: int, path: bytes, sizes: list[int]) -> None:
        self.close(_shared(self.path, path) + 1)
        for depth in range(len(self.open) - 1, len(sizes)):
            known = self.open[-1].known
            if known is not None:
                known = self.skeleton.below.get((known, path[depth * TURN:(depth + 1) * TURN]))
            self.open.append(_Node(known, sizes[depth]))
        self.path, node = path, self.open[-1]
        if node.known is None:
            node.ends.update(b",%d" % conv if node.n else b"%d" % conv)
        else:
            node.ends.append(conv)
            if len(node.ends) >= IDS_PER_ROW:
                self.give_ids(node)
        node.n += 1
        node.conv = conv if node.conv is None else min(node.conv, conv)

    def close(self, depth: int) -> None:
        """Finish the open nodes from that depth on."""
        while len(self.open) > depth:
            node, at = self.open.pop(), len(self.open)
            above = self.open[-1] if self.open else None
            if node.known is not None:
                self.give_ids(node)
                self.out.append([node.known, None, None, None, node.size, node.conv, at, None, node.n, node.children, node.leaves,
                                 node.saved, None])
            else:
                node.leaves += not node.children
                node.saved += (node.n - 1) * node.size
                for row in node.rows:
                    row[7] = node.conv
                self.out += node.rows
                row = [None, above.known, None, None, None, node.conv, at, None, node.n, node.children, node.leaves, node.saved,
                       node.ends.hexdigest()]
                (self.out if above.known is not None else above.rows).append(row)
                above.children += 1
                above.leaves += node.leaves
                above.saved += node.saved
            if above:
                above.n += node.n
                above.conv = node.conv if above.conv is None else min(above.conv, node.conv)

    def give_ids(self, node: _Node) -> None:
        if node.ends:
            self.out.append([node.known, None, self.parts, ",".join(map(str, node.ends)), *[None] * 9])
            self.parts, node.ends = self.parts + 1, []


def _hash_ends(parts: DataFrame) -> DataFrame:
    """known and ends_sha256, from the ids of each node in order; a few at a time are held."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for known, ids in zip(batch.column("known").to_pylist(), batch.column("ids")):
                if known != node:
                    done += [(node, digest.hexdigest())] if digest else []
                    node, digest = known, hashlib.sha256()
                else:
                    digest.update(b",")
                digest.update(ids.as_py().encode())
            yield pa.RecordBatch.from_pylist([dict(zip(("known", "ends_sha256"), d)) for d in done], schema)
        if digest:
            yield pa.RecordBatch.from_pylist([{"known": node, "ends_sha256": digest.hexdigest()}], schema)

    schema = pa.schema([("known", pa.int32()), ("ends_sha256", pa.string())])
    return (parts.repartition("known").sortWithinPartitions("known", "shard", "part").select("known", "ids")
            .mapInArrow(run, "known int, ends_sha256 string"))


def _reduce(skeleton: Skeleton, partial: DataFrame, ends: DataFrame) -> DataFrame:
    """Skeleton nodes from the sums of their partial aggregates; known and the columns of NODE.

    ``size`` of a node's last text is the same in all shards.
    """
    sums = {r["known"]: r.asDict() for r in partial.groupBy("known").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("size").alias("size"),
        *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens"))).toLocalIterator()}
    hashes = {r["known"]: r["ends_sha256"] for r in ends.toLocalIterator()}
    rows = []
    for known in sorted(sums, reverse=True):  # children have higher numbers than their parents
        node, above = sums[known], sums.get(skeleton.parent[known])
        node["n_leaves"] += not node["n_children"]
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if above:
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
        rows.append((known, node["conv_id"], node["depth"], above["conv_id"] if above else None, node["n_convs"], node["n_children"],
                     node["n_leaves"], node["saved_tokens"], hashes.get(known, hashlib.sha256().hexdigest())))
    return partial.sparkSession.createDataFrame(rows, "known int, " + NODE)


def build_trie(conversations: DataFrame) -> DataFrame:
    """One row per node: a distinct sequence of the first ``depth`` turns of some conversation.

    ``conversations`` has conv_id and turns (array of role and text, null ones count as
    empty); one without turns belongs to the root. Rows without conv_id are left out; rows
    that repeat one count each.

    Returns conv_id (the smallest one that begins so), depth, parent_conv_id (its parent's
    conv_id), n_convs (conversations that begin so), n_children, n_leaves (nodes of its
    subtree without children), saved_tokens (over its subtree, the bytes of each node's last
    text for every conversation but the first) and ends_sha256 (of the ids of conversations
    that end here, in order, joined by commas).
    """
    paths = saved(turn_paths(conversations.where(F.col("conv_id").isNotNull())))
    order = ["path", "conv_id"]
    shards = saved(paths.repartitionByRange(*order).sortWithinPartitions(*order)).withColumn("shard", F.spark_partition_id())
    skeleton = _cut_nodes(shards)
    shared = conversations.sparkSession.sparkContext.broadcast(skeleton)

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        steps, shard = None, None
        for batch in batches:
            if steps is None and batch.num_rows:
                steps, shard = _Walk(shared.value), batch.column("shard")[0].as_py()
            for conv, path, sizes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "path", "sizes"))):
                steps.add(conv, path, sizes)
                if len(steps.out) >= ROWS_PER_BATCH:
                    yield _table(steps, shard)
        if steps:
            steps.close(0)
            yield _table(steps, shard)

    found = saved(shards.select("conv_id", "path", "sizes", "shard").mapInArrow(walk, f"{WALKED}{NODE}, shard int"))
    columns = [c.split()[0] for c in NODE.split(", ")]
    top = _reduce(skeleton, found.where("known IS NOT NULL AND ids IS NULL"), _hash_ends(found.where("ids IS NOT NULL")))
    finished = found.where("known IS NULL")
    above = top.select(F.col("known").alias("parent"), F.col("conv_id").alias("above"))
    under_top = finished.where("parent IS NOT NULL").drop("parent_conv_id").join(above, "parent").withColumnRenamed("above", "parent_conv_id")
    return top.select(columns).union(under_top.select(columns)).union(finished.where("parent IS NULL").select(columns))


_WALKED = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}[kind]) for name, kind in (
    c.split() for c in f"{WALKED}{NODE}, shard int".split(", "))])


def _table(steps: _Walk, shard: int) -> pa.RecordBatch:
    """The rows that a walk has given so far, which it then forgets."""
    columns = zip(*steps.out)
    steps.out = []
    arrays = [pa.array(c, f.type) for c, f in zip(columns, _WALKED)]
    return pa.record_batch([*arrays, pa.array([shard] * len(arrays[0]), pa.int32())], schema=_WALKED)
