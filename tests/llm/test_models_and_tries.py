"""Conversation trie, target resampling and quality rules against brute force and held-out labels, on rows made up here."""

from __future__ import annotations

import gc
import hashlib
import math
import random
import re
import weakref
import zlib
from collections import Counter, defaultdict

import pytest

from loglens.llm import quality, resampling, tokens, toxicity, trie
from loglens.llm.queries import tokenizer_file

TURNS = "conv_id bigint, turn int, role string, text string, node string, depth int"  # the last two clash with names used inside


def trie_by_hand(conversations):
    """The rows of the trie of {conv_id: [(role, text), ...]}, by visiting every beginning."""
    nodes, below = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes[tuple(turns[:depth])].append(conv_id)
            if depth:
                below[tuple(turns[: depth - 1])].add(tuple(turns[:depth]))
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        leaves[node] = sum(leaves[n] for n in below[node]) or 1
        own = (len(nodes[node]) - 1) * len(node[-1][1]) if node else 0
        saved[node] = own + sum(saved[n] for n in below[node])
    out = []
    for node, members in nodes.items():
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(node))
        parent = min(nodes[node[:-1]]) if node else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        out.append((min(members), len(node), parent, len(members), len(below[node]), leaves[node], saved[node], digest))
    return Counter(out)


@pytest.mark.parametrize("sizes", [{}, {"least_rows": 5, "range_rows": 7, "many_children": 3}])
def test_conversation_trie_equals_visiting_every_beginning(spark, sizes):
    """Made-up turns: many share beginnings, one conversation is long and logged after each of its turns."""
    rng, conversations = random.Random(3), {}
    for conv_id in range(150):
        conversations[conv_id] = [("user" if i % 2 else "", rng.choice(["a", "bb", "", "é😀"])) for i in range(rng.randrange(6))]
    for conv_id in range(150, 190):
        conversations[conv_id] = [("user", f"turn {i}") for i in range(conv_id - 149)]
    rows = [
        (c, i if i else None, role or None, text or None, "x", 1)
        for c, turns in conversations.items()
        for i, (role, text) in enumerate(turns)
    ]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "x", "x", 1)], TURNS)
    ids = spark.createDataFrame([(c,) for c in [*conversations, None]], "conv_id bigint")
    assert Counter(map(tuple, trie.prefix_nodes(turns, ids, **sizes).collect())) == trie_by_hand(conversations)
    assert trie.prefix_nodes(turns.where("false")).count() == 0


def word_runs(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)
    return len(words), [" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def random_texts(rng, n):
    pieces = ["ab", "Cd", " ", "  ", "é", "1", ".", "x" * 70, "zz ", " the ", "\n", "Ü"]
    return [None, "", " . ", "a", "a b", *("".join(rng.choice(pieces) for _ in range(rng.randrange(60))) for _ in range(n))]


@pytest.mark.parametrize("chunk_bytes", [1 << 22, 50, 7])
def test_word_runs_are_found_in_chunks_of_any_size(chunk_bytes):
    texts = random_texts(random.Random(1), 300)
    found = [Counter() for _ in texts]
    for of, crcs, _ in resampling.word_runs(texts, resampling.WordScanner(20), chunk_bytes):
        for row, crc in zip(of.tolist(), crcs.tolist()):
            found[row][crc] += 1
    assert found == [Counter(zlib.crc32(run.encode()) for run in word_runs(t)[1]) for t in texts]


def test_resampling_equals_counting_all_runs(spark):
    texts, buckets = random_texts(random.Random(2), 400), 50
    targets = [None, "zz the zz the 1", "the ab"]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id bigint, text string, words int").repartition(3)
    target = spark.createDataFrame([(t,) for t in targets], "text string")
    counts = [Counter(zlib.crc32(r.encode()) % buckets for t in side for r in word_runs(t)[1]) for side in (texts, targets)]
    sums = [sum(c.values()) + buckets for c in counts]
    gains = [math.floor(1000 * math.log((counts[1][b] + 1) * sums[0] / ((counts[0][b] + 1) * sums[1]))) for b in range(buckets)]
    expected, long = {}, []
    for doc_id, text in enumerate(texts):
        words, runs = word_runs(text)
        weight = sum(gains[zlib.crc32(r.encode()) % buckets] for r in runs)
        chance = (int(hashlib.sha256(f"42:{doc_id}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[doc_id] = [len(runs), weight, weight + math.floor(-1000 * math.log(-math.log(chance))), None]
        long += [doc_id] * (words >= 8)
    long.sort(key=lambda i: (-expected[i][2], i))
    for rank, doc_id in enumerate(long[: len(long) * 30 // 100], 1):
        expected[doc_id][3] = rank
    found = resampling.resample(docs, target, percent=30, least_words=8, buckets=buckets).collect()
    assert {r.doc_id: list(r)[1:] for r in found} == expected and len(found) == len(texts)
    assert resampling.resample(docs.where("false"), target).count() == 0


def test_quality_rules_on_held_out_documents(spark):
    """Made-up prose, and junk that repeats itself or is full of symbols."""
    rng, texts = random.Random(4), [None, "", "😀"]
    for i in range(600):
        words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randrange(2, 9))) for _ in range(60)]
        texts.append(" ".join(words if i % 3 else words[:2] * 30 if i % 2 else [w + "$$#" for w in words]))
    rows = [(i, t, 0.5, "en") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, score double, symbols string")
    labels = spark.createDataFrame([(i, int((i - 3) % 3 > 0)) for i in range(3, 603)], "doc_id bigint, quality int")
    found = quality.quality_scores(docs, labels).collect()
    assert len(found) == len(texts)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 5 == 0) and 0 <= r.score <= 1 for r in found)
    assert all(r.predicted == int((r.doc_id - 3) % 3 > 0) for r in found if r.held_out and r.doc_id > 2)
    one_sided = quality.quality_scores(docs, labels.where("quality = 1"))
    assert {r.predicted for r in one_sided.collect()} == {1}
    assert quality.quality_scores(docs.where("false"), labels).count() == 0


def test_rules_follow_tree_paths():
    trees = (
        "Tree 0 (weight 1.0):\n    If (feature 0 <= 3.5)\n     If (feature 0 <= 1.5)\n      Predict: 0.0\n"
        "     Else (feature 0 > 1.5)\n      Predict: 1.0\n    Else (feature 0 > 3.5)\n     Predict: 0.0\n"
    )
    rules = [r.conditions for r in quality.tree_rules(trees, ["words"])]
    low, high = ("words", "<=", 3.5), ("words", ">", 3.5)
    assert rules == [(low,), (("words", "<=", 1.5),), (low, ("words", ">", 1.5)), (high,)]


def test_a_process_holds_the_words_of_one_job():
    words = weakref.ref(toxicity._known_words(("abc",)))
    assert words() is toxicity._known_words(("abc",))
    tokens.word_tokenizer(tokenizer_file())
    gc.collect()
    assert words() is None
