"""The prefix trie of conversations: which beginnings they share, and what sharing them saves.

A conversation is the path of its turns. Equal paths are counted together, and
the different ones are sorted and cut into ranges. Each task peels its range: it strips the last turn off
the path at hand, which finishes that turn's node, and merges the node into the one above, where it meets
the conversations that ended there and the nodes that survived before it. So every node is found and summed up in one pass,
deepest first, and a task holds only the nodes of one path. Nodes that reach over the
border of a range survive it and are peeled again in fewer, longer ranges.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.staging import sent_if_small, staged

_TURN = 20  # bytes of a turn in a path: 16 of its digest, 4 of its number of code points
_PEELED = (
    "path binary, node binary, parent binary, depth bigint, conv_id bigint, n_convs bigint, "
    "n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)
_TYPES = [pa.binary()] * 3 + [pa.int64()] * 6 + [pa.string()]
_NAMES = [c.split()[0] for c in _PEELED.split(", ")]
_ROWS = 20_000  # written at once
_NO_ENDS = hashlib.sha256().hexdigest()


class _Node:
    """A node of the path at hand, with what its finished children and ended conversations add up to."""

    __slots__ = ("key", "chars", "border", "conv_id", "n", "children", "leaves", "saved", "ends")

    def __init__(self, above: _Node | None, turn: bytes, border: bool) -> None:
        self.key = hashlib.blake2b((above.key if above else b"") + turn, digest_size=16).digest()
        self.chars = int.from_bytes(turn[16:], "big")
        self.border = border  # whether another range may hold a part of it
        self.conv_id: int | None = None
        self.n = self.children = self.leaves = self.saved = 0
        self.ends: str | None = None

    def add(self, conv_id: int | None, n: int, children: int, leaves: int, saved: int, ends: str | None) -> None:
        if conv_id is not None:
            self.conv_id = conv_id if self.conv_id is None else min(self.conv_id, conv_id)
        self.n += n
        self.children += children
        self.leaves += leaves
        self.saved += saved
        self.ends = ends or self.ends


def _peeler(whole: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Peel a sorted range of paths; ``whole`` if there is no other range.

    Finished nodes come without their path. Nodes that another range may hold a part of come
    with it, and count only what is finished below them.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nodes: list[_Node] = []
        at, out = b"", []

        def strip() -> None:
            node, depth = nodes.pop(), len(nodes)
            above = nodes[-1] if nodes else None
            parent = above.key if above else None
            if node.border:
                own = (node.conv_id, node.n, node.children, node.leaves, node.saved, node.ends)
                out.append((at[: depth * _TURN], node.key, parent, depth, *own))
                return
            saved = node.saved + (node.n - 1) * node.chars
            leaves = node.leaves or 1
            out.append((None, node.key, parent, depth, node.conv_id, node.n, node.children, leaves, saved, node.ends or _NO_ENDS))
            if above:
                above.add(node.conv_id, node.n, 1, leaves, saved, None)

        for batch in batches:
            for path, *ended in zip(*(c.to_pylist() for c in batch.columns)):
                first = not nodes and not whole
                shared = _shared_turns(at, path) if nodes else -1
                while len(nodes) - 1 > shared:
                    strip()
                while len(nodes) * _TURN <= len(path):
                    depth = len(nodes)
                    nodes.append(_Node(nodes[-1] if nodes else None, path[(depth - 1) * _TURN : depth * _TURN] if depth else b"", first))
                nodes[-1].add(*ended)
                at = path
                if len(out) >= _ROWS:
                    yield _batch(out)
                    out.clear()
        for node in nodes:
            node.border = not whole
        while nodes:
            strip()
            if len(out) >= _ROWS:
                yield _batch(out)
                out.clear()
        if out:
            yield _batch(out)

    return run


def _shared_turns(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their beginning."""
    low, high = 0, min(len(a), len(b)) // _TURN
    while low < high:
        middle = (low + high + 1) // 2
        if a[low * _TURN : middle * _TURN] == b[low * _TURN : middle * _TURN]:
            low = middle
        else:
            high = middle - 1
    return low


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), _TYPES)], names=_NAMES)


def _joined_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the ids of sorted (leaf, conv_id) rows into long texts, each with its first id."""
    names = ["leaf", "first", "ids"]
    for batch in batches:
        rows: list[tuple[str, int, list[str]]] = []
        for leaf, conv_id in zip(*(c.to_pylist() for c in batch.columns)):
            if not rows or rows[-1][0] != leaf:
                rows.append((leaf, conv_id, []))
            rows[-1][2].append(str(conv_id))
        if rows:
            leaves, firsts, ids = zip(*rows)
            yield pa.RecordBatch.from_arrays([pa.array(leaves), pa.array(firsts), pa.array([",".join(i) for i in ids])], names=names)


def _hashed_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each leaf's texts, which come in order, joined by commas."""
    now, digest = None, None
    for batch in batches:
        out = []
        for leaf, ids in zip(*(c.to_pylist() for c in batch.columns)):
            if leaf == now:
                digest.update(b",")
            else:
                if digest:
                    out.append((now, digest.hexdigest()))
                now, digest = leaf, hashlib.sha256()
            digest.update(ids.encode())
        if out:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out)], names=["leaf", "ends"])
    if digest:
        yield pa.RecordBatch.from_arrays([pa.array([now]), pa.array([digest.hexdigest()])], names=["leaf", "ends"])


def _ended(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """One row per different conversation: path, its smallest conv_id, how many there are, and the digest of their ids."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32)
    turn = F.concat(digest, F.lpad(F.hex(F.length(text)), 8, "0"))
    rows = turns.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), F.struct("turn", turn.alias("is")).alias("turn"))
    if conversations is not None:
        ids = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"))
        rows = rows.unionByName(ids, allowMissingColumns=True)
    in_order = F.transform(F.array_sort(F.collect_list("turn")), lambda t: t["is"])
    paths = rows.groupBy("conv_id").agg(F.unhex(F.array_join(in_order, "")).alias("path"))
    paths = staged(paths.withColumn("leaf", F.sha2("path", 256)), "trie")

    own = F.sha2(F.min("conv_id").cast("string").cast("binary"), 256)
    ended = paths.groupBy("leaf", "path").agg(F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n"), own.alias("own"))
    ended = staged(ended, "trie")
    # Ids of equal conversations are sorted over all tasks, and only long joined texts of them meet in one.
    repeated = ended.where("n > 1").select("leaf")
    ids = paths.select("leaf", "conv_id").join(repeated, "leaf", "left_semi").orderBy("leaf", "conv_id")
    ids = staged(ids.mapInArrow(_joined_ids, "leaf string, first bigint, ids string"), "trie")
    ids = ids.repartition("leaf").sortWithinPartitions("leaf", "first").select("leaf", "ids")
    hashes = ids.mapInArrow(_hashed_ids, "leaf string, ends string")
    nothing = F.lit(0).cast("bigint")
    return ended.join(hashes, "leaf", "left").select(
        "path", "conv_id", "n", nothing.alias("n_children"), nothing.alias("n_leaves"), nothing.alias("saved_tokens"),
        F.coalesce("ends", "own").alias("ends_sha256"),
    )


def prefix_nodes(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    least_rows: int = 1000,
    range_rows: int = 500_000,
    many_children: int = 100_000,
) -> DataFrame:
    """One row per different beginning of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text, a row per turn. ``conversations``, if given, has the conv_id of
    all conversations, so that those without turns count too. Members of a node are the conversations that begin
    with its turns. Returns conv_id (the smallest member), depth, parent_conv_id (the parent's conv_id, null for the empty
    beginning), n_convs (members), n_children, n_leaves (nodes without children from here down, itself included), saved_tokens
    (over all nodes from here down: members but one, times the code points of the node's last text) and ends_sha256 (of the
    ids of the members that end here, ascending and joined by commas).

    Turns are taken in their order, null first; rows with equal turns are ordered by a digest of role and text. Null roles and texts are
    empty. Rows without conv_id are left out. Other columns are ignored, and an empty table gives an empty one. The digests
    of one conversation's turns, 20 bytes each, must fit into a row.

    The first round has as many ranges as a shuffle has partitions, of at least ``least_rows`` rows. Later ones, which only see
    nodes at borders, have ranges of at least ``range_rows`` rows. Parents with over
    ``many_children`` are sent to the tasks that hold their children, so that no task gets all of them.
    """
    rows = staged(_ended(turns, conversations), "trie")
    ranges = max(1, min(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), rows.count() // least_rows))
    nodes = None
    while True:
        if ranges > 1:
            ordered = rows.repartitionByRange(ranges, "path").sortWithinPartitions("path")
        else:
            ordered = rows.coalesce(1).sortWithinPartitions("path")
        peeled = staged(ordered.mapInArrow(_peeler(ranges == 1), _PEELED), "trie")
        done = peeled.where("path is null").drop("path")
        nodes = done if nodes is None else nodes.unionByName(done)
        if ranges == 1:
            break
        rows = peeled.where("path is not null").drop("node", "parent", "depth")
        ranges = max(1, min(ranges // 2, rows.count() // range_rows))

    above = nodes.where("n_children > 0").select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"), "n_children")
    large = staged(above.where(F.col("n_children") > many_children).drop("n_children"), "trie")
    large = sent_if_small(large, 1_000_000)
    small = above.where(F.col("n_children") <= many_children).drop("n_children")
    below = nodes.join(large, "parent").unionByName(nodes.join(large, "parent", "left_anti").join(small, "parent", "left"), True)
    return below.select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"
    )
