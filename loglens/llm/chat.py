"""Conversations as one stream of training tokens in which shared beginnings occur once.

Conversations that begin with the same turns form a prefix tree. Its turns are written depth first, each
once. A turn carries its place in the stream, the position of its first token as its
conversation counts, and the stretches of the stream that hold the turns before it, to which
its tokens may attend.

A user's turn is written ``[INST] text [/INST]``, an assistant's ``text</s>``, and any other
``[ROLE]role[/ROLE]text</s>``. Where a text itself holds such a mark, a backslash is put behind the
mark's first character, and one more where there were some already.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.llm.staging import running_totals, staged
from loglens.llm.tokens import word_tokenizer

_MARK = r"(/?(?:INST|ROLE)\]|/?s>|\|endoftext\|>)"
_PLAIN, _ESCAPED = re.compile(r"([\[<])(\\*)" + _MARK), re.compile(r"([\[<])\\(\\*)" + _MARK)
_TURN = re.compile(r"\[INST\] (.*) \[/INST\]|(?:\[ROLE\](.*?)\[/ROLE\])?(.*)</s>", re.DOTALL)


def escape(text: str) -> str:
    return _PLAIN.sub(r"\1\\\2\3", text)


def unescape(text: str) -> str:
    return _ESCAPED.sub(r"\1\2\3", text)


def write_turn(role: str, text: str) -> tuple[str, str, str]:
    """The marks before a turn's text, the escaped text, and the marks behind it."""
    if role == "user":
        return "[INST] ", escape(text), " [/INST]"
    return "" if role == "assistant" else f"[ROLE]{escape(role)}[/ROLE]", escape(text), "</s>"


def read_turn(written: str) -> tuple[str, str]:
    """Role and text of a written turn."""
    user, role, text = _TURN.fullmatch(written).groups()
    if user is not None:
        return "user", unescape(user)
    return "assistant" if role is None else unescape(role), unescape(text)


def _prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number the turns of sorted conversations and name each by a digest of all turns up to it."""
    now, depth, node = None, 0, b""
    for batch in batches:
        rows = []
        for conv_id, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != now:
                now, depth, node = conv_id, 0, b""
            turn = f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")
            node = hashlib.blake2b(node + turn, digest_size=16).digest()
            rows.append((depth, node.hex()))
            depth += 1
        depths, nodes = zip(*rows) if rows else ((), ())
        columns = [batch.column(0), pa.array(depths, pa.int64()), pa.array(nodes, pa.string()), *batch.columns[1:]]
        yield pa.RecordBatch.from_arrays(columns, names=["conv_id", "depth", "node", "role", "text"])


def prefix_tree(conversations: DataFrame, tokenizer: str) -> tuple[DataFrame, DataFrame]:
    """Format conversations as a depth-first stream of tokens.

    ``conversations`` has conv_id, turn, role and text, a row per turn; ``tokenizer`` is the file of a byte-level BPE tokenizer.
    Returns two tables. The tree has one row per different beginning: node, start (its place in the
    stream), length, position (of its first token in its conversations), attends (the
    stretches [start, end_at) of its ancestors), input_ids (little-endian unsigned 32-bit numbers), and
    loss_start and loss_end, the tokens of an assistant's text. The other has conv_id, depth and node for
    each turn of each conversation.

    Null roles and texts are empty. Rows with equal turns are ordered by role and
    text, null turns come first, and rows without conv_id are left out. Equal conversations share all
    nodes. An empty table gives two empty ones. Other columns are ignored.
    """
    texts = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")]
    rows = conversations.where("conv_id is not null").select(F.col("conv_id").cast("bigint"), "turn", *texts)
    rows = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").drop("turn")
    turns = rows.mapInArrow(_prefixes, "conv_id bigint, depth bigint, node string, role string, text string")
    turns = staged(turns, "chat")

    # In the order of their paths, each conversation adds the turns that it does not share with the one before.
    path = F.transform(F.array_sort(F.collect_list(F.struct("depth", "node"))), lambda t: t["node"])
    paths = turns.groupBy("conv_id").agg(path.alias("path"))
    paths = paths.groupBy(F.element_at("path", -1).alias("leaf")).agg(
        F.min("conv_id").alias("conv_id"), F.min_by("path", "conv_id").alias("path")
    )
    paths = running_totals(paths.withColumn("one", F.lit(1)), [F.col("path")], {"rank": "one"}, "chat")
    earlier = paths.select((F.col("rank") + 1).alias("rank"), F.col("path").alias("earlier"))
    shared = F.coalesce(F.size(F.array_intersect("path", "earlier")), F.lit(0))
    paths = staged(
        paths.join(earlier, "rank", "left").select("rank", "conv_id", F.slice("path", 1, shared).alias("shared")), "chat"
    )

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_tokenizer(tokenizer)
        for batch in batches:
            out = []
            for role, text in zip(batch.column(3).to_pylist(), batch.column(4).to_pylist()):
                before, body, behind = map(encoder.encode, write_turn(role, text))
                loss = (len(before) // 4, (len(before) + len(body)) // 4) if role == "assistant" else (0, 0)
                out.append((before + body + behind, (len(before) + len(body) + len(behind)) // 4, *loss))
            columns = zip(zip(*out), (pa.binary(), pa.int64(), pa.int64(), pa.int64())) if out else ()
            columns = [*batch.columns[:3], *(pa.array(c, t) for c, t in columns)]
            if out:
                names = ["rank", "depth", "node", "input_ids", "length", "loss_start", "loss_end"]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    new = turns.join(paths, "conv_id").where(F.col("depth") >= F.size("shared"))
    nodes = new.select("rank", "depth", "node", "role", "text").mapInArrow(
        encode,
        "rank bigint, depth bigint, node string, input_ids binary, length bigint, loss_start bigint, loss_end bigint",
    )
    nodes = running_totals(staged(nodes, "chat"), [F.col("rank"), F.col("depth")], {"start": "length"}, "chat")

    above = paths.select("rank", F.posexplode("shared").alias("depth", "node"))
    above = above.join(nodes.select("node", "start", "length"), "node").groupBy("rank")
    stretch = F.struct("depth", "start", (F.col("start") + F.col("length")).alias("end_at"))
    above = above.agg(F.sum("length").alias("above"), F.array_sort(F.collect_list(stretch)).alias("of"))
    joined = F.aggregate("of", F.array().cast("array<struct<start: bigint, end_at: bigint>>"), _join_stretch)
    begin = F.min("start").over(Window.partitionBy("rank"))
    own = F.when(F.col("start") > F.col("begin"), F.array(F.struct(F.col("begin").alias("start"), F.col("start").alias("end_at"))))
    nothing = F.array().cast("array<struct<start: bigint, end_at: bigint>>")
    tree = nodes.withColumn("begin", begin).join(above.select("rank", "above", joined.alias("of")), "rank", "left")
    tree = tree.select(
        "node",
        "start",
        "length",
        (F.coalesce("above", F.lit(0)) + F.col("start") - F.col("begin")).alias("position"),
        F.concat(F.coalesce("of", nothing), F.coalesce(own, nothing)).alias("attends"),
        "input_ids",
        "loss_start",
        "loss_end",
    )
    return tree, turns.select("conv_id", "depth", "node")


def _join_stretch(done, new):
    """Add a stretch to ascending ones, joined with the last where they touch."""
    last = F.element_at(done, -1)
    fresh = F.struct(new["start"].alias("start"), new["end_at"].alias("end_at"))
    longer = F.struct(last["start"].alias("start"), new["end_at"].alias("end_at"))
    touches = (F.size(done) > 0) & (F.get(done, F.size(done) - 1)["end_at"] == new["start"])
    return F.when(touches, F.concat(F.slice(done, 1, F.size(done) - 1), F.array(longer))).otherwise(
        F.concat(done, F.array(fresh))
    )


def read_conversations(tree: DataFrame, turns: DataFrame, tokenizer: str) -> DataFrame:
    """Read conversations back from the tree's tokens and describe each.

    Returns conv_id, n_turns, turns_sha256 (of role, line feed, text, line feed for each turn), loss_chars and loss_sha256 (of
    the text under the loss mask), and formatted_chars (of the text as written). Conversations are read turn by turn.
    """
    columns = "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, loss_sha256 string, formatted_chars bigint"

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from tokenizers import Tokenizer

        decoder, now, counts = Tokenizer.from_file(tokenizer), None, [0, 0, 0]
        hashes = [hashlib.sha256(), hashlib.sha256()]
        types = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
        names = [c.split()[0] for c in columns.split(", ")]

        def result(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

        def finished() -> tuple:
            return now, counts[0], hashes[0].hexdigest(), counts[1], hashes[1].hexdigest(), counts[2]

        for batch in batches:
            rows = []
            for conv_id, ids, loss_start, loss_end in zip(*(c.to_pylist() for c in batch.columns)):
                if conv_id != now:
                    if now is not None:
                        rows.append(finished())
                    now, counts, hashes = conv_id, [0, 0, 0], [hashlib.sha256(), hashlib.sha256()]
                ids = np.frombuffer(ids, "<u4").tolist()
                written = decoder.decode(ids, skip_special_tokens=False)
                role, text = read_turn(written)
                loss = unescape(decoder.decode(ids[loss_start:loss_end], skip_special_tokens=False))
                hashes[0].update(f"{role}\n{text}\n".encode())
                hashes[1].update(loss.encode())
                counts = [counts[0] + 1, counts[1] + len(loss), counts[2] + len(written)]
            if rows:
                yield result(rows)
        if now is not None:
            yield result([finished()])

    rows = turns.join(tree, "node").repartition("conv_id").sortWithinPartitions("conv_id", "depth")
    return rows.select("conv_id", "input_ids", "loss_start", "loss_end").mapInArrow(read, columns)


def formatted_conversations(conversations: DataFrame, tokenizer: str) -> DataFrame:
    """Format conversations as a prefix tree and describe each as read back from it."""
    return read_conversations(*prefix_tree(conversations, tokenizer), tokenizer)
