"""The prefix trie of a collection of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns; the root is the empty one.  The trie is
built from vertical bitmaps.  Workers take conversations by the thousand and index each
(position, turn) to a bitset of the conversations that have this turn there.  From the
root down, the intersection of a node's bitset with these postings gives its children;
the bits set count their members.  Nodes are named by a digest of their turns, so the parts of
one node from different workers add up, however many conversations share it.

Sums over subtrees take no pass per level.  Every node belongs to its member with the
smallest id, so a conversation owns the lower end of its path.  It adds up what it owns
from the bottom, and hands the total to the nodes above, which others own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from phasewise.llm.frames import saved

SHARD_CONVERSATIONS = 4096

PARTS = T.StructType([
    T.StructField("node", T.BinaryType()), T.StructField("parent", T.BinaryType()),
    T.StructField("depth", T.LongType()), T.StructField("n_chars", T.LongType()),
    T.StructField("n_convs", T.LongType()), T.StructField("conv_id", T.LongType()),
    T.StructField("ends", T.ArrayType(T.LongType())), T.StructField("path", T.ArrayType(T.BinaryType()))])


def _digest(role: Column, text: Column) -> Column:
    """128 bits that stand for a role and a text."""
    sized = F.concat(F.length(role).cast("string"), F.lit(":"), role, text)
    return F.unhex(F.substring(F.sha2(sized, 256), 1, 32))


def gather_turns(rows: DataFrame) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Turns are ordered by number, null
    first, and those of one number by role and digest; a row given twice is two turns.  A null role or
    text counts as empty.  Rows without ``conv_id`` belong to no conversation and are left
    out.  Each turn is a struct of ``key``, the digest of role and text, and ``n_chars``, so
    that no text is moved.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    turn = F.struct("turn", role.alias("role"), _digest(role, text).alias("key"), F.length(text).alias("n_chars"))
    ordered = F.sort_array(F.collect_list(turn))
    return (rows.where("conv_id is not null").groupBy("conv_id").agg(ordered.alias("turns"))
            .select("conv_id", F.transform("turns", lambda t: F.struct(t["key"], t["n_chars"])).alias("turns")))


def _members(bits: int) -> Iterator[int]:
    while bits:
        low = bits & -bits
        yield low.bit_length() - 1
        bits ^= low


def shard_trie(ids: list[int], turns: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The trie of a few conversations, as rows of ``PARTS``; ids ascend."""
    postings: dict[tuple[int, bytes], int] = {}
    ending: dict[int, int] = {}
    for place, path in enumerate(turns):
        ending[len(path)] = ending.get(len(path), 0) | 1 << place
        for depth, (key, _) in enumerate(path):
            postings[depth, key] = postings.get((depth, key), 0) | 1 << place
    parts, above = [], {b"": None}
    open_nodes = [(b"", 0, 0, (1 << len(ids)) - 1)] if ids else []
    while open_nodes:
        node, depth, n_chars, members = open_nodes.pop()
        ended = members & ending.get(depth, 0)
        path = None
        if ended:
            path, up = [node], above[node]
            while up is not None:
                path.append(up)
                up = above[up]
            path.reverse()
        least = ids[next(_members(members))]
        parts.append((node, above[node], depth, n_chars, members.bit_count(), least,
                      [ids[m] for m in _members(ended)], path))
        rest = members ^ ended
        while rest:
            key, chars = turns[next(_members(rest))][depth]
            child = rest & postings[depth, key]
            rest ^= child
            name = hashlib.blake2b(node + key, digest_size=16).digest()
            above[name] = node
            open_nodes.append((name, depth + 1, chars, child))
    return parts


def _shard_parts(conversations: DataFrame, shard: int) -> DataFrame:
    schema = to_arrow_schema(PARTS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, shard):
                rows = sorted((r for r in batch.slice(at, shard).to_pylist()), key=lambda r: r["conv_id"])
                parts = shard_trie([r["conv_id"] for r in rows],
                                   [[(t["key"], t["n_chars"]) for t in r["turns"] or []] for r in rows])
                for start in range(0, len(parts), shard):
                    columns = zip(*parts[start:start + shard])
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)],
                                                     schema=schema)

    return conversations.select("conv_id", "turns").mapInArrow(run, PARTS)


def list_digests(rows: DataFrame) -> DataFrame:
    """Per ``node``, the SHA-256 of its ``conv_id`` values in ascending order, joined by commas.

    The ids of a node are sorted by Spark and stream through one hash, so a list of any
    length takes no memory.
    """
    schema = to_arrow_schema(result := T.StructType([T.StructField("node", T.BinaryType()),
                                                     T.StructField("ends_sha256", T.StringType())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, digest = None, None
        for batch in batches:
            nodes, digests = [], []
            names, ids = batch.column(0), pc.cast(batch.column(1), pa.string()).to_pylist()
            codes = names.dictionary_encode()
            order, start = codes.indices.to_pylist(), 0
            for at in range(1, len(order) + 1):
                if at < len(order) and order[at] == order[start]:
                    continue
                node, text = codes.dictionary[order[start]].as_py(), ",".join(ids[start:at]).encode()
                if node == current:
                    digest.update(b"," + text)
                else:
                    if digest is not None:
                        nodes.append(current)
                        digests.append(digest.hexdigest())
                    current, digest = node, hashlib.sha256(text)
                start = at
            yield pa.RecordBatch.from_arrays([pa.array(nodes, pa.binary()), pa.array(digests, pa.string())],
                                             schema=schema)
        if digest is not None:
            yield pa.RecordBatch.from_arrays([pa.array([current], pa.binary()), pa.array([digest.hexdigest()])],
                                             schema=schema)

    return (rows.select("node", "conv_id").repartition("node").sortWithinPartitions("node", "conv_id")
            .mapInArrow(run, result))


def conversation_trie(conversations: DataFrame, shard: int = SHARD_CONVERSATIONS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the prefix trie, and the conversations that end at each.

    ``conversations`` has one row per ``conv_id`` with its ``turns``, as ``gather_turns``
    returns them; empty or null turns make a conversation that ends at the root.  Nodes:
    ``node`` (its name), ``conv_id`` (smallest member), ``depth``, ``parent_conv_id`` (null
    for the root), ``n_convs``, ``n_ends``, ``n_children``; over the subtree, itself included,
    ``n_leaves`` (childless nodes) and ``saved_chars`` (characters of turns that need not be stored or read
    again because members share them).  The turns of a node are the first ``depth`` ones of
    ``conv_id``.  The second table has ``node`` and ``conv_id``.  No conversation, no node.
    """
    parts = saved(_shard_parts(conversations, shard), "trie-parts")
    nodes = saved(parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.first("parent").alias("parent"), F.first("depth").alias("depth"),
        F.first("n_chars").alias("n_chars"), F.sum("n_convs").alias("n_convs"),
        F.sum(F.size("ends")).alias("n_ends")), "trie-nodes")

    upwards = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    owned = nodes.select(
        "node", "conv_id", "depth",
        F.sum((F.col("n_ends") == F.col("n_convs")).cast("long")).over(upwards).alias("n_leaves"),
        F.sum((F.col("n_convs") - 1) * F.col("n_chars")).over(upwards).alias("saved_chars"),
        F.min("depth").over(Window.partitionBy("conv_id")).alias("top"))
    # The node where an owner's own part of the path starts has its totals; they count for all nodes above.
    paths = parts.where("path is not null").select(F.array_min("ends").alias("conv_id"), "path")
    handed = (owned.where("depth = top and depth > 0").join(paths, "conv_id")
              .select(F.explode(F.slice("path", F.lit(1), F.col("top").cast("int"))).alias("node"),
                      "n_leaves", "saved_chars"))
    children = nodes.where("parent is not null").select(
        F.col("parent").alias("node"), F.lit(0).alias("n_leaves"), F.lit(0).alias("saved_chars"),
        F.lit(1).alias("n_children"))
    sums = (owned.select("node", "n_leaves", "saved_chars").unionByName(handed)
            .withColumn("n_children", F.lit(0)).unionByName(children)
            .groupBy("node").agg(*[F.sum(c).alias(c) for c in ("n_leaves", "saved_chars", "n_children")]))
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.join(parents, "parent", "left").join(sums, "node").select(
        "node", "conv_id", "depth", "parent_conv_id", "n_convs", "n_ends", "n_children", "n_leaves", "saved_chars")
    return found, parts.select("node", F.explode("ends").alias("conv_id"))
