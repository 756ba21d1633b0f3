"""The prefix trie of conversations: which openings they share, and what sharing them saves.

Conversations are sorted by their turns and dealt out in shards.  Within a shard, every
(position, turn) has a bitmap of the conversations that hold this turn there.  Going down
from the root, the bitmap of a node intersected with those of the next turns gives its
children.  Sorted shards share only the nodes on the paths of their first and last
conversations; these few are merged afterwards, all others are final at once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import written

#: Conversations in one shard, the width of its bitmaps.
SHARD_CONVERSATIONS = 4096
CODE_BYTES = 16

_NODES = pa.schema([
    ("path", pa.binary()), ("parent_path", pa.binary()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), ("n_convs", pa.int64()), ("n_children", pa.int64()), ("n_leaves", pa.int64()),
    ("saved_tokens", pa.int64()), ("size", pa.int64()), ("ends_sha256", pa.string()), ("ends", pa.string()),
    ("ends_from", pa.int64()), ("childless", pa.bool_()),
])
_NODES_DDL = (
    "path binary, parent_path binary, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, size bigint, ends_sha256 string, ends string, "
    "ends_from bigint, childless boolean"
)


def coded_conversations(
    rows: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """One row per conversation: ``conv_id`` and its ``turns`` in order, each as a ``code``
    of role and text and the ``size`` of the text in bytes.

    Turns without a number come first; turns with the same number are ordered by code.  A
    missing role or text counts as an empty one.  Rows without a conversation id are left
    out.  Texts are coded before they are grouped, so 40 bytes a turn are shuffled.
    """
    role, text = F.coalesce(F.col(role_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    turn = F.struct(
        F.col(turn_col).alias("turn"),
        F.md5(F.concat(F.length(role), F.lit(":"), role, text)).alias("code"),
        F.octet_length(text).cast("bigint").alias("size"),
    )
    known = rows.where(F.col(id_col).isNotNull()).select(F.col(id_col).cast("bigint").alias("conv_id"), turn.alias("turn"))
    turns = F.transform(F.sort_array(F.collect_list("turn")), lambda t: F.struct(t["code"], t["size"]))
    return known.groupBy("conv_id").agg(turns.alias("turns"))


def _bits(bitmap: int) -> Iterator[int]:
    while bitmap:
        low = bitmap & -bitmap
        yield low.bit_length() - 1
        bitmap ^= low


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def shard_nodes(ids: list[int], paths: list[bytes], sizes: list[list[int]]) -> list[dict]:
    """Nodes of one shard of conversations, which are sorted by path and id.

    Nodes that neighbouring shards may have too carry their ``path`` and the list of the
    conversations that end there; their figures cover this shard only, and their
    ``n_children`` leaves out children that are shared as well.
    """
    postings: dict[tuple[int, bytes], int] = defaultdict(int)
    ended: dict[int, int] = defaultdict(int)
    turns = [[path[at : at + CODE_BYTES] for at in range(0, len(path), CODE_BYTES)] for path in paths]
    for row, codes in enumerate(turns):
        for position, code in enumerate(codes):
            postings[position, code] |= 1 << row
        ended[len(codes)] |= 1 << row
    edges = 1 | 1 << (len(ids) - 1)
    nodes: list[dict] = []
    waiting = [((1 << len(ids)) - 1, 0, -1)]
    while waiting:
        members, depth, parent = waiting.pop()
        row = (members & -members).bit_length() - 1
        ends = sorted(ids[at] for at in _bits(members & ended.get(depth, 0)))
        size = sizes[row][depth - 1] if depth else 0
        shared = bool(members & edges)
        node = {
            "path": paths[row][: depth * CODE_BYTES] if shared else None,
            "conv_id": ends[0] if ends else None,
            "depth": depth,
            "n_convs": members.bit_count(),
            "n_children": 0,
            "childless": False,
            "saved_tokens": (members.bit_count() - 1) * size,
            "size": size,
            "parent": parent,
        }
        listed = ",".join(map(str, ends))
        node |= {"ends": listed or None, "ends_from": node["conv_id"]} if shared else {"ends_sha256": _sha256(listed)}
        rest = members & ~ended.get(depth, 0)
        node["childless"] = not rest
        node["n_leaves"] = int(not rest)
        while rest:
            first = (rest & -rest).bit_length() - 1
            child = rest & postings[depth, turns[first][depth]]
            waiting.append((child, depth + 1, len(nodes)))
            node["n_children"] += not child & edges
            rest ^= child
        nodes.append(node)
    # Children follow their parents in the list, so going back adds up whole subtrees.
    for node in reversed(nodes[1:]):
        parent = nodes[node["parent"]]
        parent["n_leaves"] += node["n_leaves"]
        parent["saved_tokens"] += node["saved_tokens"]
        if parent["conv_id"] is None or node["conv_id"] < parent["conv_id"]:
            parent["conv_id"] = node["conv_id"]
    for node in nodes:
        parent = node.pop("parent")
        if parent >= 0 and node["path"] is None:
            node["parent_path"] = nodes[parent]["path"]
            node["parent_conv_id"] = nodes[parent]["conv_id"] if nodes[parent]["path"] is None else None
    return nodes


def _all_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, SHARD_CONVERSATIONS):
            columns = [column.to_pylist() for column in batch.slice(at, SHARD_CONVERSATIONS).columns]
            yield pa.RecordBatch.from_pylist(shard_nodes(*columns), schema=_NODES)


def _join_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash the lists of each path, which arrive in order, without holding them together."""
    rows = (
        (row["path"], row["ends"]) for batch in batches for at in range(0, batch.num_rows, 64)
        for row in batch.slice(at, 64).to_pylist()
    )
    for path, pieces in groupby(rows, key=lambda row: row[0]):
        digest = hashlib.sha256(next(pieces)[1].encode())
        for _, ends in pieces:
            digest.update(f",{ends}".encode())
        yield pa.RecordBatch.from_pylist([{"path": path, "ends_sha256": digest.hexdigest()}])


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """One row per different opening (the first d turns) of ``conversations``, which come
    from :func:`coded_conversations`; d = 0 is the root that all of them share.

    ``conv_id`` is the smallest conversation with this opening, ``parent_conv_id`` that of
    the opening one turn shorter (null for the root), ``n_convs`` counts conversations,
    ``n_children`` openings one turn longer and ``n_leaves`` those below that nothing
    continues.  ``saved_tokens`` is the size of all texts below that need not be stored or
    computed again: (``n_convs`` - 1) times the last text of every opening, this one
    included.  ``ends_sha256`` is the hash of the ids, in order and joined by commas, of
    the conversations that end here.

    Conversations without turns belong to the root alone; no conversations give no rows.
    Copies of one conversation may be any number: they spread over shards like others.
    """
    ordered = written(
        conversations.select(
            "conv_id", F.unhex(F.array_join("turns.code", "")).alias("path"), F.col("turns.size").alias("sizes")
        ),
        "conversation-paths",
    )
    shards = ordered.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(shards.mapInArrow(_all_shards, _NODES_DDL), "shard-nodes")

    shared = written(
        nodes.where(F.col("path").isNotNull()).groupBy("path").agg(
            F.min("conv_id").alias("conv_id"),
            F.first("depth").alias("depth"),
            F.first("size").alias("size"),
            F.count(F.lit(1)).alias("shards"),
            F.sum(F.col("childless").cast("int")).alias("childless"),
            *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")],
        ),
        "shared-nodes",
    )
    merged = _merge(shared).join(_hashed_ends(nodes), "path", "left")
    final = nodes.where(F.col("path").isNull()).drop("path")
    above = shared.select(F.col("path").alias("parent_path"), F.col("conv_id").alias("above"))
    return final.unionByName(
        merged.withColumn("parent_path", F.when(F.col("depth") > 0, _opening("path", F.col("depth") - 1))),
        allowMissingColumns=True,
    ).join(above, "parent_path", "left").select(
        "conv_id",
        "depth",
        F.coalesce("parent_conv_id", "above").alias("parent_conv_id"),
        "n_convs",
        "n_children",
        "n_leaves",
        "saved_tokens",
        F.coalesce("ends_sha256", F.lit(_sha256(""))).alias("ends_sha256"),
    )


def _opening(path: str, turns: Column) -> Column:
    return F.col(path).substr(F.lit(1), (turns * CODE_BYTES).cast("int"))


def _hashed_ends(nodes: DataFrame) -> DataFrame:
    pieces = nodes.where(F.col("ends").isNotNull()).select("path", "ends", "ends_from")
    ordered = pieces.repartition("path").sortWithinPartitions("path", "ends_from")
    return ordered.mapInArrow(_join_ends, "path binary, ends_sha256 string")


def _merge(shared: DataFrame) -> DataFrame:
    """Figures of nodes that several shards have, from the sums over these shards.

    The sums count the text of a node once too often for every further shard, and take a
    node for a leaf in every shard where nothing continues it.  Both are put right in the
    node itself and in all nodes above it.
    """
    below = shared.where(F.col("depth") > 0).groupBy(_opening("path", F.col("depth") - 1).alias("path"))
    nodes = shared.join(below.agg(F.count(F.lit(1)).alias("below")), "path", "left").withColumn(
        "n_children", F.col("n_children") + F.coalesce("below", F.lit(0))
    )
    excess = nodes.select(
        "path", "depth",
        ((F.col("shards") - 1) * F.col("size")).alias("more_saved"),
        (F.col("childless") - (F.col("n_children") == 0).cast("int")).alias("fewer_leaves"),
    ).where((F.col("more_saved") != 0) | (F.col("fewer_leaves") != 0))
    upwards = excess.withColumn("turns", F.explode(F.sequence(F.lit(0), F.col("depth"))))
    corrections = upwards.groupBy(_opening("path", F.col("turns")).alias("path")).agg(
        F.sum("more_saved").alias("more_saved"), F.sum("fewer_leaves").alias("fewer_leaves")
    )
    return nodes.join(corrections, "path", "left").select(
        "path", "conv_id", "depth", "n_convs", "n_children",
        (F.col("n_leaves") - F.coalesce("fewer_leaves", F.lit(0))).alias("n_leaves"),
        (F.col("saved_tokens") + F.coalesce("more_saved", F.lit(0))).alias("saved_tokens"),
    )
