"""The trie of conversations: what is shared by all that begin with the same turns.

A node stands for a sequence of first turns; its totals cover all nodes below
it.  They are passed upwards by time-forward processing:

1. Conversations, each a list of turn digests, are sorted and cut into ranges.
   A range (a shard) thus holds whole subtrees.  Only the nodes on the paths of
   its first and last conversation may go on in another shard; they are its
   shared nodes.
2. Within a shard, nodes are sorted by reverse level order.  Each takes its
   children's totals from a priority queue and sends its own to its parent.
3. The few shared nodes of all shards meet in one task, which merges their parts
   and passes the totals on to the root in the same way.

However many conversations are equal or begin alike, they spread over shards.
A task holds the digests of one conversation at a time.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from itertools import batched, chain, count, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelstar.llm.spilling_queue import SpillingQueue
from reelstar.operators.joins import lookup
from reelstar.session import fresh_folder, shuffle_partitions

ROOT = bytes(16)
_ROWS = 10_000


class Part(NamedTuple):
    """What is known of a node in one place: its making, a conversation that ends there, or a shard's totals."""

    depth: int
    node: bytes
    parent: bytes | None
    size: int
    shared: bool
    conv_id: int | None = None
    n_convs: int = 0
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0


_PART = (
    "depth int, node binary, parent binary, size int, shared boolean, conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long"
)


class Found(NamedTuple):
    """A node's result.

    ``kind`` is ``node`` for a finished one, ``shared`` for a shard's part of a
    shared node, and ``ends`` for ids of conversations that end at a shared
    node.  ``parent`` is set where the parent's conversation is not known yet.
    """

    kind: str
    depth: int
    node: bytes
    parent: bytes | None
    size: int
    conv_id: int | None
    parent_conv_id: int | None
    n_convs: int
    n_children: int
    n_leaves: int
    saved_tokens: int
    ends: str | None


_FOUND = (
    "kind string, depth int, node binary, parent binary, size int, conv_id long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, ends string"
)


_ENDS = "node binary, ends string"


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(column.to_pylist() for column in batch.columns))


_ARROW = {"int": pa.int32(), "long": pa.int64(), "boolean": pa.bool_(), "binary": pa.binary(), "string": pa.string()}


def _batches(rows: Iterator[tuple], schema: str) -> Iterator[pa.RecordBatch]:
    arrow = pa.schema([(name, _ARROW[kind]) for name, kind in map(str.split, schema.split(", "))])
    held: list[tuple] = []
    for row in chain(rows, [None]):
        if row is not None:
            held.append(row)
        if held and (row is None or len(held) == _ROWS):
            columns = [pa.array(values, field.type) for values, field in zip(zip(*held), arrow)]
            yield pa.RecordBatch.from_arrays(columns, schema=arrow)
            held = []


def _conversations(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Each conversation as digests and lengths of its turns, in order."""
    role, text = F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit(""))
    digest = F.substring(F.unhex(F.sha2(F.concat(F.char_length(role).cast("string"), F.lit(":"), role, text), 256)), 1, 16)
    told = turns.select("conv_id", F.struct("turn", role, digest.alias("item"), F.char_length(text).alias("size")).alias("told"))
    if conversations is not None:
        told = told.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    in_order = told.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("told")).alias("told"))
    return in_order.select("conv_id", F.col("told.item").alias("items"), F.col("told.size").alias("sizes"))


def _shared_length(first: list[bytes], second: list[bytes]) -> int:
    return next((i for i, (a, b) in enumerate(zip(first, second)) if a != b), min(len(first), len(second)))


def _nodes(conversations: Iterable[tuple]) -> Iterator[Part]:
    """A shard's nodes and the conversations that end at them, from its sorted conversations."""
    path: list[bytes] = []
    keys: list[bytes] = []
    for conv_id, items, sizes in conversations:
        first = not keys
        if first:
            keys = [ROOT]
            yield Part(0, ROOT, None, 0, True)
        same = _shared_length(path, items)
        del keys[same + 1 :]
        for item, size in zip(items[same:], sizes[same:]):
            keys.append(hashlib.blake2b(keys[-1] + item, digest_size=16).digest())
            yield Part(len(keys) - 1, keys[-1], keys[-2], size, first)
        yield Part(len(items), keys[-1], None, 0, False, conv_id, n_convs=1)
        path = items
    for depth, key in enumerate(keys):  # the last path may go on in the next shard
        yield Part(depth, key, None, 0, True)


def _joined(ids: Iterable[int]) -> Iterator[tuple[int, int, str]]:
    """Ids in pieces: the first one, their number, and all of them joined by commas."""
    for piece in batched(ids, _ROWS):
        yield piece[0], len(piece), ",".join(map(str, piece))


def _digest(pieces: Iterable[str]) -> str:
    """The hash of pieces joined by commas."""
    digest = hashlib.sha256()
    for i, piece in enumerate(pieces):
        digest.update(("," * (i > 0) + piece).encode())
    return digest.hexdigest()


def pass_up(parts: Iterable[Part], finish: bool, queue: SpillingQueue | None = None) -> Iterator[Found]:
    """Totals of nodes, whose parts come by reverse level order, then by node and conversation.

    A finished node sends its totals to its parent.  Its own row follows there,
    when the smallest conversation of the parent is known.  Within a shard the
    parts are conversations, and shared nodes are left unfinished.  With
    ``finish`` the parts are the totals of shards, and all nodes are finished.
    """
    queue = queue or SpillingQueue()
    for (depth, node), of_node in groupby(parts, key=lambda part: (part.depth, part.node)):
        made = next(of_node)
        shared, first = made.shared, made
        while first and first.conv_id is None:
            first = next(of_node, None)
            shared |= first is not None and first.shared
        rest = chain([first], of_node) if first else iter(())

        child = queue.first()
        waits = child is not None and child[:2] == (-depth, node)
        conv_ids = [first.conv_id] if first else []
        conv_id = min(conv_ids + [child[2]] if waits else conv_ids, default=None)
        n_convs = n_children = n_leaves = saved = 0
        while waits:
            _, _, child_conv, key, *totals, ends = queue.pop()
            yield Found("node", depth + 1, key, node if shared else None, 0, child_conv, None if shared else conv_id, *totals, ends)
            n_convs, n_children = n_convs + totals[0], n_children + 1
            n_leaves, saved = n_leaves + totals[2], saved + totals[3]
            child = queue.first()
            waits = child is not None and child[:2] == (-depth, node)

        ends = None
        if finish:
            for part in rest:
                n_convs, n_children = n_convs + part.n_convs, n_children + part.n_children
                n_leaves, saved = n_leaves + part.n_leaves, saved + part.saved_tokens
        elif shared:
            for start, number, ids in _joined(part.conv_id for part in rest):
                n_convs += number
                yield Found("ends", depth, node, None, 0, start, None, 0, 0, 0, 0, ids)
            yield Found("shared", depth, node, made.parent, made.size, conv_id, None, n_convs, n_children, n_leaves, saved, None)
            continue
        else:
            ended = count()
            ends = _digest(ids for _, _, ids in _joined(part.conv_id for part, _ in zip(rest, ended)))
            n_convs += next(ended)
        totals = n_convs, n_children, n_leaves if n_children else 1, saved + (n_convs - 1) * made.size
        if made.parent is None:
            yield Found("node", depth, node, None, 0, conv_id, None, *totals, ends)
        else:
            queue.push((1 - depth, made.parent, conv_id, node, *totals, ends))


def _hash_ends(pieces: Iterable[tuple]) -> Iterator[tuple[bytes, str]]:
    """The hash of each shared node's conversations, from their ids in pieces."""
    for node, of_node in groupby(pieces, key=lambda piece: piece[0]):
        yield node, _digest(ids for _, _, ids in of_node)


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each node of the trie of ``turns``: ``conv_id``, ``turn``, ``role`` and ``text``.

    Turns follow by ``turn``, nulls first; those that share it by role, then by a
    hash of role and text.  A null role or text counts as empty, and rows without
    a ``conv_id`` are left out.  ``conversations`` may name more conversations by
    ``conv_id``; those without turns belong to the root only.  Without any
    conversation there are no nodes.  Other columns are not used.

    A node has the smallest conversation that begins with its turns (``conv_id``),
    its ``depth``, its parent's ``parent_conv_id``, and the numbers of conversations,
    children and, below it, leaves.  ``saved_tokens`` adds up over the nodes from it
    down the characters of the last turn for each conversation but one, which is what
    sharing the turn saves.  ``ends_sha256`` is the hash of the ascending ids,
    joined by commas, of conversations that end here.
    """
    spark = turns.sparkSession
    reverse_levels = F.desc("depth"), F.asc("node"), F.asc_nulls_first("conv_id")
    found = (
        _conversations(turns, conversations)
        .repartitionByRange(shuffle_partitions(spark), "items", "conv_id")
        .sortWithinPartitions("items", "conv_id")
        .select("conv_id", "items", "sizes")
        .mapInArrow(lambda batches: _batches(_nodes(_rows(batches)), _PART), _PART)
        .sortWithinPartitions(*reverse_levels)
        .mapInArrow(lambda batches: _batches(pass_up(map(Part._make, _rows(batches)), finish=False), _FOUND), _FOUND)
    )
    folder = fresh_folder(spark, "trie")
    found.write.parquet(f"{folder}/shards")
    found = spark.read.schema(_FOUND).parquet(f"{folder}/shards")

    across = (
        found.where("kind = 'shared'")
        .select("depth", "node", "parent", "size", F.lit(False).alias("shared"), *Part._fields[5:])
        .coalesce(1)
        .sortWithinPartitions(*reverse_levels)
        .mapInArrow(lambda batches: _batches(pass_up(map(Part._make, _rows(batches)), finish=True), _FOUND), _FOUND)
    )
    ends = (
        found.where("kind = 'ends'")
        .select("node", "conv_id", "ends")
        .repartition(shuffle_partitions(spark), "node")
        .sortWithinPartitions("node", "conv_id")
        .mapInArrow(lambda batches: _batches(_hash_ends(_rows(batches)), _ENDS), _ENDS)
    )
    across.drop("ends").join(ends, "node", "left").write.parquet(f"{folder}/shared")
    shared = spark.read.parquet(f"{folder}/shared")

    above = shared.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    within = found.where("kind = 'node'").join(lookup(above), "parent", "left")
    within = within.withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    rows = within.unionByName(shared, allowMissingColumns=True)
    return rows.select(
        "conv_id",
        F.col("depth").cast("long").alias("depth"),
        *("parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
        F.coalesce("ends", F.sha2(F.lit(""), 256)).alias("ends_sha256"),
    )
