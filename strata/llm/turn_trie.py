"""The trie of all conversations by their turns: which openings are shared, and by how many.

Conversations are dealt to shards by id.  In a shard, an index gives for every place
and turn the set of conversations that have this turn there, as the bits of one
number.  From the root down, the set of a node intersected with an index entry is
the set of a child.  Nodes of all shards that stand for the same turns are then
brought together, and what a node has below it is summed up shard by shard.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from typing import Any

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from strata.llm.storage import stored

SHARD_CONVERSATIONS = 4096
NODE = "shard bigint, node int, parent int, key binary, depth int, chars bigint, first bigint, n bigint, ended bigint, ends array<bigint>"
SUMS = "key binary, depth int, conv_id bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint"

Row = tuple[Any, ...]
Turn = tuple[bytes, int]


def _members(bits: int) -> Iterator[int]:
    while bits:
        lowest = bits & -bits
        yield lowest.bit_length() - 1
        bits ^= lowest


def shard_nodes(ids: list[int], turns: list[list[Turn]]) -> Iterator[Row]:
    """Nodes of one shard, parents first: number, parent, key, depth, characters, first id, members, ended, their ids.

    ``ids`` ascend; ``turns`` holds the digest and length of every conversation's turns.
    """
    index: defaultdict[tuple[int, bytes], int] = defaultdict(int)
    ended: defaultdict[int, int] = defaultdict(int)
    for at, said in enumerate(turns):
        for place, (digest, _) in enumerate(said):
            index[place, digest] |= 1 << at
        ended[len(said)] |= 1 << at
    open_nodes = [((1 << len(ids)) - 1, -1, b"", 0, 0)]
    number = 0
    while open_nodes:
        members, parent, key, depth, chars = open_nodes.pop()
        ends = [ids[at] for at in _members(members & ended[depth])]
        yield number, parent, key, depth, chars, ids[(members & -members).bit_length() - 1], members.bit_count(), len(ends), ends
        rest = members & ~ended[depth]
        while rest:
            digest, size = turns[(rest & -rest).bit_length() - 1][depth]
            child = rest & index[depth, digest]
            rest ^= child
            open_nodes.append((child, number, hashlib.sha256(key + digest).digest(), depth + 1, size))
        number += 1


def shard_sums(nodes: list[dict[str, Any]]) -> Iterator[Row]:
    """What each node of a shard has below it, counting a node only where its smallest conversation is.

    ``conv_id``, ``n_convs`` and ``n_ended`` of a node cover all shards.
    """
    children, leaves, saved = ([0] * len(nodes) for _ in range(3))
    for at in reversed(range(len(nodes))):
        node, parent = nodes[at], nodes[at]["parent"]
        if node["first"] == node["conv_id"]:
            leaves[at] += node["n_ended"] == node["n_convs"]
            saved[at] += (node["n_convs"] - 1) * node["chars"]
            if parent >= 0:
                children[parent] += 1
        if parent >= 0:
            leaves[parent] += leaves[at]
            saved[parent] += saved[at]
    for at, node in enumerate(nodes):
        above = nodes[node["parent"]]["conv_id"] if node["parent"] >= 0 else None
        yield node["key"], node["depth"], node["conv_id"], above, node["n_convs"], children[at], leaves[at], saved[at]


def _by_group(batches: Iterator[pa.RecordBatch], group: str) -> Iterator[list[dict[str, Any]]]:
    """Rows that stand next to each other and agree in ``group``, as lists."""
    held: list[dict[str, Any]] = []
    for batch in batches:
        for row in batch.to_pylist():
            if held and row[group] != held[0][group]:
                yield held
                held = []
            held.append(row)
    if held:
        yield held


def _mapped(df: DataFrame, rows: Callable[[Iterator[pa.RecordBatch]], Iterator[list[Row]]], ddl: str) -> DataFrame:
    """Apply a function from batches to lists of rows."""
    schema = StructType.fromDDL(ddl)
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rows(batches):
            yield pa.RecordBatch.from_arrays([pa.array(list(c), f.type) for c, f in zip(zip(*block), fields)], schema=fields)

    return df.mapInArrow(run, schema)


def _nodes_of_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Row]]:
    """Cut the conversations of a task into shards and list the nodes of each."""
    shard = TaskContext.get().partitionId() << 32
    ids: list[int] = []
    turns: list[list[Turn]] = []
    for batch in batches:
        for conversation, digest, chars in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "digest", "chars"))):
            if not ids or conversation != ids[-1]:
                if len(ids) == SHARD_CONVERSATIONS:
                    yield [(shard, *node) for node in shard_nodes(ids, turns)]
                    shard, ids, turns = shard + 1, [], []
                ids.append(conversation)
                turns.append([])
            if digest is not None:
                turns[-1].append((digest, chars))
    if ids:
        yield [(shard, *node) for node in shard_nodes(ids, turns)]


def _end_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[list[Row]]:
    """SHA-256 over the ascending ids of each node, read list by list."""
    key, digest = None, hashlib.sha256()
    for batch in batches:
        done = []
        for found, ends in zip(batch.column("key").to_pylist(), batch.column("ends")):
            if found != key:
                if key is not None:
                    done.append((key, digest.hexdigest()))
                key, digest = found, hashlib.sha256()
            else:
                digest.update(b",")
            digest.update(",".join(map(str, ends.as_py())).encode())
        if done:
            yield done
    if key is not None:
        yield [(key, digest.hexdigest())]


def turn_digest(role: Column, text: Column) -> Column:
    """A digest that only equal roles with equal texts share; null counts as empty."""
    role, text = F.coalesce(role, F.lit("")), F.coalesce(text, F.lit(""))
    return F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary"), 256))


def trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per different opening of the conversations in ``turns`` (conv_id, turn, role, text).

    ``conv_id`` is the smallest member, ``parent_conv_id`` that of the opening one turn
    shorter, ``n_convs`` the number of members, ``n_children`` that of openings one turn
    longer, ``n_leaves`` that of whole conversations below that no other goes on from,
    and ``saved_tokens`` the characters that need no second reading if openings are
    cached.  ``ends_sha256`` is taken over the ids of the members that end here.

    ``conversations`` may name further ids, whose conversations may have no turns.  Null
    turns come first, and equal turn numbers are ordered by a digest of what is said.
    Rows without an id belong to no conversation and are left out, as are other
    columns.  A node's ends are read by one task, as a stream of lists of ids.
    """
    said = turns.select("conv_id", "turn", turn_digest(F.col("role"), F.col("text")).alias("digest"), F.coalesce(F.length("text"), F.lit(0)).alias("chars"))
    if conversations is not None:
        said = said.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    said = stored(said.filter("conv_id IS NOT NULL"), "trie")
    by_id = said.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "digest")
    nodes = stored(_mapped(by_id.select("conv_id", "digest", "chars"), _nodes_of_shards, NODE), "trie")

    whole = nodes.groupBy("key").agg(F.min("first").alias("conv_id"), F.sum("n").alias("n_convs"), F.sum("ended").alias("n_ended"))
    placed = nodes.drop("n", "ended", "ends").join(whole, "key").repartition("shard").sortWithinPartitions("shard", "node")
    parts = _mapped(placed, lambda batches: (list(shard_sums(nodes)) for nodes in _by_group(batches, "shard")), SUMS)
    fixed = [F.first(c).alias(c) for c in ("depth", "conv_id", "parent_conv_id", "n_convs")]
    sums = parts.groupBy("key").agg(*fixed, *[F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")])

    lists = nodes.filter("ended > 0").select("key", "ends").repartition("key").sortWithinPartitions("key", F.col("ends")[0])
    ends = _mapped(lists, _end_digests, "key binary, ends_sha256 string")
    return sums.join(ends, "key", "left").drop("key").fillna({"ends_sha256": hashlib.sha256().hexdigest()})
