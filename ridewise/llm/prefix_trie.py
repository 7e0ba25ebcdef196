"""The trie of conversation prefixes, to find turns that many conversations start with.

Every turn stands for a digest of its role and text, so texts are read once and never
shuffled.  Equal conversations are merged first.  The others are sorted and cut into
ranges, the shards, however many of them start alike.  A task holds one shard: it gives
the shard's turns small numbers, inserts the conversations into ternary search trees,
the median of each range first, and adds up members, leaves and savings from the newest
node back to the root.  Only prefixes that a shard shares with its neighbours then remain
to be merged, at most two paths for each shard.

Turns are ordered by ``turn``, null first, and by digest where those are equal.  A null
role or text counts as empty.  Repeated rows are turns of their own.  Rows without a
conversation are left out, an empty table gives no rows, and extra columns don't matter.
The digests of one conversation, 20 bytes a turn, must fit into a task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.llm.tables import keep

#: Turns of a shard, as the median.
SHARD_TURNS = 250_000
#: Conversation ids that are joined to one text before it is hashed.
ID_BLOCK = 65_536
_NO_ENDS = hashlib.sha256(b"").hexdigest()
_TURNS = "array<struct<id:binary,chars:int>>"
_NODES = ("shard int, path binary, parent_path binary, conv_id long, depth long, parent_conv_id long, "
          "n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string")


def turn_sequences(conversations: DataFrame) -> DataFrame:
    """conv_id and turns of each conversation: digest and length of each turn, in order."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.struct("turn", F.unhex(F.substring(digest, 1, 32)).alias("id"),
                 F.char_length(text).alias("chars")).alias("turn"))
    return turns.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("t")).select(
        "conv_id", F.transform("t", lambda t: F.struct(t["id"].alias("id"), t["chars"].alias("chars")))
        .cast(_TURNS).alias("turns"))


def _with_ends(sequences: DataFrame) -> DataFrame:
    """Each distinct sequence once, with its first conversation, their number, and the
    digest of their ids, which are hashed block by block."""
    ids = F.sort_array(F.collect_list("conv_id"))
    blocks = (sequences.groupBy("turns", F.floor(F.col("conv_id") / ID_BLOCK).alias("block"))
              .agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ids.alias("ids"))
              .withColumn("ids", F.array_join(F.col("ids").cast("array<string>"), ",")))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if held and held["turns"] == row["turns"]:
                    held["digest"].update(("," + row["ids"]).encode())
                    held["n_convs"] += row["n_convs"]
                    continue
                done.append(held)
                held = row | {"digest": hashlib.sha256(row["ids"].encode())}
            yield _sequences(done)
        yield _sequences([held])

    return blocks.repartition("turns").sortWithinPartitions("turns", "block").mapInArrow(
        hashed, f"turns {_TURNS}, conv_id long, n_convs long, ends_sha256 string")


def _sequences(rows: list[dict | None]) -> pa.RecordBatch:
    turn = pa.struct([("id", pa.binary()), ("chars", pa.int32())])
    rows = [r | {"ends_sha256": r["digest"].hexdigest()} for r in rows if r]
    return pa.RecordBatch.from_pylist(
        [{k: r[k] for k in ("turns", "conv_id", "n_convs", "ends_sha256")} for r in rows],
        pa.schema([("turns", pa.list_(turn)), ("conv_id", pa.int64()), ("n_convs", pa.int64()),
                   ("ends_sha256", pa.string())]))


def _common(a: str, b: str) -> Column:
    """Number of turns that two different sequences start with in common."""
    differ = F.zip_with(a, b, lambda x, y: ~x.eqNullSafe(y))
    return (F.array_position(differ, True) - 1).cast("int")


def _sharded(distinct: DataFrame) -> DataFrame:
    """Adds the shard of each sequence, and how many turns the shard's first and last
    sequences share with its neighbours (null without a neighbour)."""
    turns = distinct.agg(F.sum(F.size("turns"))).first()[0] or 0
    ranges = keep(distinct.repartitionByRange(turns // SHARD_TURNS + 1, "turns")
                  .withColumn("shard", F.spark_partition_id()), "ranges")
    order = Window.orderBy("shard")  # one row for each shard
    edges = (ranges.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last"))
             .withColumn("before", F.lag("last").over(order))
             .withColumn("after", F.lead("first").over(order))
             .select("shard", _common("before", "first").alias("shared_before"),
                     _common("last", "after").alias("shared_after")))
    return ranges.join(edges, "shard")


class PrefixTree:
    """A trie whose children hang in binary search trees: a ternary search tree.

    Nodes are numbers in order of their insertion; node 0 is the root.
    """

    def __init__(self) -> None:
        self.code, self.parent, self.chars = [-1], [-1], [0]
        self.low, self.high, self.down = [0], [0], [0]  # 0: none

    def insert(self, codes: list[int], chars: list[int]) -> int:
        """The node at the end of a sequence."""
        code, low, high, down = self.code, self.low, self.high, self.down
        at = 0
        for wanted, length in zip(codes, chars):
            side, near = down, at
            child = down[at]
            while child and code[child] != wanted:
                side, near = (low if wanted < code[child] else high), child
                child = side[near]
            if not child:
                child = side[near] = len(code)
                code.append(wanted)
                self.parent.append(at)
                self.chars.append(length)
                low.append(0)
                high.append(0)
                down.append(0)
            at = child
        return at

    def path(self, node: int) -> list[int]:
        """The nodes from the root to ``node``."""
        found = [node]
        while found[-1]:
            found.append(self.parent[found[-1]])
        return found[::-1]


def median_first(n: int) -> Iterator[int]:
    """The numbers below n, the median of each range before its halves."""
    ranges = [(0, n)]
    while ranges:
        start, end = ranges.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            ranges += [(middle + 1, end), (start, middle)]


def _shard_nodes(shard: pa.Table) -> pa.Table:
    """The nodes of one shard; those on its edges have a path and are partial."""
    shard = shard.combine_chunks()
    turns = shard["turns"].chunk(0)
    ends = np.cumsum(pc.list_value_length(turns).to_numpy(zero_copy_only=False)).tolist()
    flat = turns.flatten()
    encoded = flat.field("id").dictionary_encode()
    order = pc.sort_indices(encoded.dictionary).to_numpy()
    ranks = np.empty(len(order), np.int64)
    ranks[order] = np.arange(len(order))
    codes = ranks[encoded.indices.to_numpy()].tolist()
    chars = flat.field("chars").to_pylist()
    rows = sorted(([codes[a:b], chars[a:b], row] for row, (a, b) in enumerate(zip([0, *ends], ends))),
                  key=lambda r: r[0])

    tree = PrefixTree()
    last = [tree.insert(rows[i][0], rows[i][1]) for i in median_first(len(rows))]
    ended = dict(zip((rows[i][2] for i in median_first(len(rows))), last))
    size = len(tree.code)
    convs, first, digests = [0] * size, [2**63 - 1] * size, [None] * size
    for row, (conv_id, n, digest) in enumerate(zip(*(
            shard[c].to_pylist() for c in ("conv_id", "n_convs", "ends_sha256")))):
        convs[ended[row]], first[ended[row]], digests[ended[row]] = n, conv_id, digest

    # A node that several shards hold belongs to the first of them.
    before, after = (shard[c][0].as_py() for c in ("shared_before", "shared_after"))
    head, tail = tree.path(ended[rows[0][2]]), tree.path(ended[rows[-1][2]])
    foreign = set() if before is None else set(head[:before + 1])
    shared = {}
    for path, depth in ((head, before), (tail, after)):
        digest = hashlib.sha256()
        for node in path[:0 if depth is None else depth + 1]:
            if node:
                digest.update(encoded.dictionary[int(order[tree.code[node]])].as_py())
            shared[node] = digest.copy().digest()
    extended = tail[-1] if after is not None and after + 1 == len(tail) else None

    depth = [0] * size
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    for node in range(1, size):
        depth[node] = depth[tree.parent[node]] + 1
    for node in range(size - 1, -1, -1):
        own = node not in foreign
        if not tree.down[node] and node != extended:
            leaves[node] = 1
        saved[node] += (convs[node] - own) * tree.chars[node]
        if node:
            up = tree.parent[node]
            convs[up] += convs[node]
            first[up] = min(first[up], first[node])
            children[up] += own
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    parents = tree.parent
    return pa.table({
        "shard": pa.array([shard["shard"][0].as_py()] * size, pa.int32()),
        "path": pa.array([shared.get(n) for n in range(size)], pa.binary()),
        "parent_path": pa.array([shared.get(p) for p in parents], pa.binary()),
        "conv_id": pa.array(first, pa.int64()), "depth": pa.array(depth, pa.int64()),
        "parent_conv_id": pa.array([None, *(first[p] for p in parents[1:])], pa.int64()),
        "n_convs": pa.array(convs, pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array(digests, pa.string())})


def trie_nodes(sequences: DataFrame) -> DataFrame:
    """One row for each distinct prefix of the ``turns`` in sequences (conv_id, turns).

    A node is named by the smallest conversation that starts with it and its depth.
    n_convs counts those conversations, n_leaves the ends below it, and saved_tokens the
    characters that storing each shared turn of its subtree once would save.
    ends_sha256 is the digest of the ids of conversations that end here.  ``conv_id``
    is unique; a conversation without turns is a member of the root alone.
    """
    distinct = keep(_with_ends(sequences), "sequences")
    nodes = keep(_sharded(distinct).groupBy("shard").applyInArrow(_shard_nodes, _NODES), "nodes")
    edge = nodes.filter("path IS NOT NULL")
    merged = edge.groupBy("path").agg(
        F.min("parent_path").alias("parent_path"), F.min("conv_id").alias("conv_id"),
        F.min("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        F.max("ends_sha256").alias("ends_sha256"))
    first = merged.select("path", F.col("conv_id").alias("parent_first"))
    # Children of a shared node are matched within their shard, so that no node is a hot key.
    by_shard = edge.select("shard", "path").join(first, "path").withColumnRenamed("path", "parent_path")
    inner = nodes.filter("path IS NULL").join(by_shard, ["shard", "parent_path"], "left").withColumn(
        "parent_conv_id", F.coalesce("parent_first", "parent_conv_id"))
    outer = merged.join(first.withColumnRenamed("path", "parent_path"), "parent_path", "left").withColumn(
        "parent_conv_id", F.col("parent_first"))
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return inner.select(*columns, "ends_sha256").unionByName(outer.select(*columns, "ends_sha256")).select(
        *columns, F.coalesce("ends_sha256", F.lit(_NO_ENDS)).alias("ends_sha256"))
