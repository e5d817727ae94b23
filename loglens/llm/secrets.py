"""Secrets in texts: all rules scanned together by one automaton."""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.llm.automaton import Automaton, compile_patterns

_BYTES = 8 << 20  # scanned at a time


@dataclass(frozen=True)
class Rule:
    """A kind of secret.

    A text's matches of ``pattern`` are taken from the left, none overlapping
    another of its kind; then those whose ``group`` has fewer than
    ``least`` characters are dropped. ``scan``, if given, is a pattern that
    begins wherever a match that will be kept begins, and in fewer other
    places.
    """

    kind: str
    pattern: str
    least: int = 1
    group: int = 0
    scan: str | None = None


RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        least=6,
        group=2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"[0-9a-f]+", least=24, scan=r"[0-9a-f]{24}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", least=20),
    Rule("forge_token", r"gh[opsu]_[A-Za-z0-9]+", least=40),
)


def _spans(automaton: Automaton, rules: Sequence[tuple], data: memoryview, ends: np.ndarray) -> Iterator[tuple]:
    """(text number, rule number, start, end) in bytes; text i ends at ends[i] and the next begins there."""
    at, bits = automaton.starts(np.frombuffer(data, np.uint8))
    for number, (regex, least, group) in enumerate(rules):
        starts, free, i = at[bits & (1 << number) != 0], 0, 0
        while i < len(starts):
            start = int(starts[i])
            text = int(np.searchsorted(ends, start, "right"))
            match = regex.match(data, start, int(ends[text]))
            if match:
                if len(match[group]) >= least:
                    yield text, number, start, match.end()
                free = match.end()
            i = max(i + 1, int(np.searchsorted(starts, free)))


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Every secret in every document's whole text.

    Returns one row per input row: doc_id and spans, an array of (kind, start,
    end_at) by start and then by the rules' order. Offsets count code points and the
    end is exclusive. Null and empty texts have no spans; equal rows give equal
    results; other columns are ignored.
    """
    automaton = compile_patterns([r.scan or r.pattern for r in rules])
    plain = [(r.pattern, r.least, r.group) for r in rules]
    kinds = [r.kind for r in rules]
    result = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end_at", pa.int64())]))

    def scan(texts: pa.Array) -> pa.Array:
        """The spans of some texts, which lie one after the other in Arrow's buffer."""
        compiled = [(re.compile(p.encode()), least, group) for p, least, group in plain]
        texts = texts.fill_null("")
        offsets = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1]
        data = memoryview(texts.buffers()[2] or b"")[offsets[0] : offsets[-1]]
        found: list[list] = [[] for _ in range(len(texts))]
        begins, ends = offsets[:-1] - offsets[0], offsets[1:] - offsets[0]
        for text, number, start, end in _spans(automaton, compiled, data, ends) if len(data) else ():
            found[text].append((start, number, end))
        for text, spans in enumerate(found):
            if spans:
                # A code point begins at every byte that does not continue one.
                raw = np.frombuffer(data[begins[text] : ends[text]], np.uint8)
                points = np.concatenate([[0], np.cumsum(raw & 0xC0 != 0x80)])
                found[text] = [
                    {"kind": kinds[k], "start": points[s - begins[text]], "end_at": points[e - begins[text]]}
                    for s, k, e in sorted(spans)
                ]
        return pa.array(found, result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, int(_BYTES / max(1, batch.nbytes / max(1, batch.num_rows))))
            for at in range(0, batch.num_rows, rows):
                part = batch.slice(at, rows)
                yield pa.RecordBatch.from_arrays([part.column(0), scan(part.column(1))], names=["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string")).mapInArrow(
        run, "doc_id bigint, spans array<struct<kind string, start bigint, end_at bigint>>"
    )


def _of_kinds(spans: Column, kinds: Sequence[str]) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def joined_spans(spans: Column, kinds: Sequence[str] | None = None) -> Column:
    """Spans as text, kind:start:end joined by commas; only those of ``kinds`` if given."""
    kept = _of_kinds(spans, kinds) if kinds else spans
    return F.array_join(F.transform(kept, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end_at"])), ",")


def secret_summary(docs: DataFrame, base: Sequence[str] = ("assign", "access", "hex")) -> DataFrame:
    """Per document: the count of each ``base`` kind, a digest of the base spans, and all spans as text."""
    found = find_secrets(docs)
    counts = [F.size(_of_kinds(F.col("spans"), [kind])).cast("bigint").alias(f"n_{kind}") for kind in base]
    digest = F.sha2(joined_spans(F.col("spans"), base), 256)
    return found.select("doc_id", *counts, digest.alias("base_sha256"), joined_spans(F.col("spans")).alias("spans"))
