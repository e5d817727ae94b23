"""Corpus operators against brute force, exact round trips and held-out labels, on rows made up here."""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
import time
import tracemalloc
import zlib
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from loglens.llm import chat, decontamination, dedup, files, html_text, mixing, secrets, simhash, tokens, toxicity, warc
from loglens.llm.queries import tokenizer_file

DOCS = "doc_id bigint, text string, source string, node string, at int"  # the last two clash with names used inside


def docs(spark, texts, sources=None):
    rows = [(i, t, sources[i] if sources else "s", "x", 1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def words(rng, n):
    return " ".join(rng.choice("alpha beta gamma delta epsilon zeta eta theta iota kappa".split()) for _ in range(n))


def test_near_duplicate_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    base = [words(rng, 400) for _ in range(12)]
    texts = [None, "", " \t", "one", "ONE"] + base + [b + " " + words(rng, 1) for b in base for _ in range(4)] + base[:3]
    prints = [simhash.fingerprint(t) for t in texts]
    group = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if (prints[i] ^ prints[j]).bit_count() <= 2 and group[i] != group[j]:
            low, high = sorted((group[i], group[j]))
            group = [low if g == high else g for g in group]
    found = {r.doc_id: r.component_id for r in simhash.near_duplicate_groups(docs(spark, texts)).collect()}
    assert [found[i] for i in range(len(texts))] == group
    assert len(set(group)) < len(texts) - 5
    assert simhash.near_duplicate_groups(docs(spark, [])).count() == 0


def test_fingerprint_by_counting_bits():
    text = "The cat SAT on the mat\nthe cat"
    parts = text.lower().split()
    shingles = [" ".join(parts[i : i + 3]) for i in range(len(parts) - 2)]
    hashes = [simhash.xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text) == expected
    assert simhash.fingerprint(None) == simhash.fingerprint(" \n") == 0


def test_secrets_equal_regular_expressions(spark):
    """Texts are random joins of made-up pieces of credentials."""
    rng = random.Random(5)
    pieces = ["token", "Secret", "api_key", ":", "=", '"', " ", "abc", "AKIA", "AKIA" + "B7" * 8, "a1" * 12, "é", "ſecret", "\n"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randrange(12))) for _ in range(3000)] + [None, "f" * 300_000]
    found = secrets.find_secrets(docs(spark, texts)).collect()
    base = secrets.RULES[:3]
    for row in found:
        text = texts[row.doc_id] or ""
        expected = [
            (m.start(), k, m.end())
            for k, rule in enumerate(base)
            for m in re.finditer(rule.pattern, text, re.ASCII)
            if len(m[rule.group]) >= rule.least and "ſ" not in m[0]
        ]
        kinds = [r.kind for r in base]
        assert [(s.start, kinds.index(s.kind), s.end_at) for s in row.spans if s.kind in kinds] == sorted(expected), text


def test_token_files_hold_what_the_tokenizer_gives(spark, scratch_dir):
    rng = random.Random(7)
    pieces = ["a", " ", "  ", "\n", " b", "'s", "1", "é", "日本", "<|endoftext|>", "!", "\t", ".\n", "word", "\0"]
    texts = [None, "", "x" * 50_000] + ["".join(rng.choice(pieces) for _ in range(rng.randrange(30))) for _ in range(800)]
    path = "file://" + os.path.join(scratch_dir, "tokens")
    found = tokens.written_tokens(docs(spark, texts).repartition(5), path, tokenizer_file()).orderBy("doc_id").collect()
    encoder, start = Tokenizer.from_file(tokenizer_file()), 0
    for row, text in zip(found, texts, strict=True):
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 2]
        data = b"".join(i.to_bytes(4, "little") for i in ids)
        assert (row.start, row.n_tokens, row.ids_crc32) == (start, len(ids), zlib.crc32(data))
        start += len(ids)


def test_exact_duplicates_survive_weak_digests_and_later_files(spark, scratch_dir):
    texts = ["a b", "c", None, "a\t\nb", "", "a b ", "c", "d", "e", "f"]
    corpus = os.path.join(scratch_dir, "corpus")
    ledger = os.path.join(scratch_dir, "ledger")
    weak = lambda text: F.substring(F.sha2(text, 256), 1, 1)
    everything = docs(spark, texts)
    everything.where("doc_id >= 5").write.parquet(corpus)
    dedup.update_ledger(spark, corpus, ledger, weak)
    everything.where("doc_id < 5").write.mode("append").parquet(corpus)
    same = [re.sub("[\x20\x09-\x0d]+", " ", t or "") for t in texts]
    for row in dedup.exact_duplicates(spark, corpus, ledger, weak).collect():
        text = same[row.doc_id]
        assert (row.keep_id, row.group_size) == (same.index(text), same.count(text))
        assert row.kept == (row.keep_id == row.doc_id)
        assert row.text_sha256 == hashlib.sha256(text.encode()).hexdigest()


def test_archives_give_back_payloads_in_chunks(spark, scratch_dir):
    payloads = ["é" * 700, None, "short", "short", "é" * 700, "\r\n\r\nWARC/1.1\r\n" * 40_000, ""]
    rows = [(i, None if i == 2 else f"http://h/{i} \n", p, "x") for i, p in enumerate(payloads)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, digest string")
    path = "file://" + os.path.join(scratch_dir, "warc")
    warc.write_archives(pages, path)
    chunks = sorted(warc.read_chunks(spark, path, 1000).collect(), key=lambda r: (r.page_id, r.chunk))
    assert max(len(c.data) for c in chunks) == 1000
    for i, payload in enumerate(payloads):
        own, data = [c for c in chunks if c.page_id == i], (payload or "").encode()
        assert b"".join(c.data for c in own) == (b"" if i == 4 else data)
        assert (own[-1].payload_bytes, own[-1].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (own[0].record_type, own[0].refers_to) == (("revisit", 0) if i == 4 else ("response", None))


def test_main_text_without_templates_and_marked_parts(spark):
    def page(i, body):
        return f'<html><nav>m</nav><div class=box>Site slogan {"x" if i == 9 else ""}</div>{body}<form>f</form></html>'

    body = '<p>A &amp; <b>b</b>old<br>{0} text that is long enough<p>next <script>"</p>"</script>{0}</p><div class="comments">no</div>'
    rows = [(i, "http://h.example/a", page(i, body.format(i))) for i in range(10)] + [(10, None, None), (11, "u", "<p>a<")]
    found = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()}
    assert found[3] == "A & bold 3 text that is long enough next 3"
    assert found[9].startswith("Site slogan x A & bold 9")
    assert (found[10], found[11]) == ("", "a<")


def test_articles_inside_marked_elements_stay():
    text = "<p>An article about bees.</p>"
    menu = "<nav>" + "<a>one of many links</a>" * 9 + "</nav>"
    for page in (
        f'<div class="layout has-sidebar"><article>{text}</article></div>',
        f'<div class="widget"><article>{text}</article></div><div class="comments">{"No. " * 50}</div>',
        f"<form>{menu}<div>{text}</div></form>",
        f'{menu}<main><form><article>{text}</article></form></main><aside>Buy</aside><div class="box ad">Now</div>',
    ):
        assert html_text.page_parts(page)[1] == ["An article about bees."], page
    inside = '<h2 id="related">Related</h2><section id="social">Bees</section><p class="share">Send</p><p id="x">live here.</p>'
    assert html_text.page_parts(f"<article>{inside}</article>")[1] == ["Related", "Bees", "live here."]


def test_recurring_article_text_is_no_template(spark):
    slogan, copied = "<div>Slogan</div>", "<div><p>A copied article</p><p>about bees and</p><p>their honey.</p></div>"
    own = [f"<p>Text number {i} is long.</p>" + "<h2>References</h2>" * (i < 8) + f"<p>Also {i} more.</p>" for i in range(20)]
    pages = [("large", slogan + text) for text in own] + [("small", f"{slogan}<p>{i}</p>{copied}") for i in range(6)]
    rows = [(i, f"http://{host}.example/", f"<body>{text}</body>") for i, (host, text) in enumerate(pages)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    found = {r.page_id: r.text for r in found.collect()}
    assert found[3] == "Text number 3 is long. References Also 3 more."
    assert found[12] == "Text number 12 is long. Also 12 more."
    assert found[22] == "2 A copied article about bees and their honey."


def test_levenshtein_automaton_equals_edit_distance():
    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = next_row(row, i, x, b)
        return row[-1]

    def next_row(row, i, x, b):
        out = [i]
        for j, y in enumerate(b, 1):
            out.append(min(row[j] + 1, out[-1] + 1, row[j - 1] + (x != y)))
        return out

    rng, lexicon = random.Random(1), ["abcab", "bbcaa", "cab", "abccc*"]
    automaton = toxicity.LexiconAutomaton(lexicon)
    for _ in range(5000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(9)))
        expected = toxicity.NONE
        if word in lexicon:
            expected = toxicity.EXACT
        elif word.startswith("abccc"):
            expected = toxicity.BEGINNING
        elif min(distance(word, e) for e in lexicon[:2]) <= 1:
            expected = toxicity.MISSPELLED
        assert automaton.match(word) == expected, word


def test_toxicity_on_held_out_documents(spark):
    rng = random.Random(2)
    texts = [words(rng, 30) + (" you rotten scoundrel " if i % 4 == 0 else " ") + words(rng, 9) for i in range(600)] + [None, ""]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(docs(spark, texts), labels).collect()
    held = [r for r in rows if r.held_out and r.doc_id < 600]
    assert len(rows) == 602 and len(held) > 150
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held)
    assert all(r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1) for r in rows)
    nothing = toxicity.toxicity_scores(docs(spark, texts[:3]), labels.where("false")).collect()
    assert len(nothing) == 3


def test_short_words_can_mark_toxic_texts(spark):
    """The three-letter words stand for slurs and are made up."""
    rng = random.Random(8)
    texts = [words(rng, 30) + (" you zog and vux " if i % 4 == 0 else " you cat and dog ") + words(rng, 9) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)], "doc_id bigint, toxic int")
    rows = toxicity.toxicity_scores(docs(spark, texts), labels).collect()
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in rows)


def test_benchmark_items_are_found_despite_other_values(spark):
    item = "Then Tom buys 3 apples for 12 dollars and Tom eats 3 of them at home with his friend Anna"
    other = item.replace("Tom", "Bob").replace("3", "5").replace("12", "17")
    texts = ["x y. " + item + " z", "So " + other, other.replace("eats 5", "eats 6"), None, "", words(random.Random(1), 500)]
    items = spark.createDataFrame([(1, item), (2, None), (3, "")], "item_id bigint, text string")
    found = {(r.doc_id, r.item_id): r.reworded for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()}
    assert found == {(0, 1): False, (1, 1): True}


def test_verbatim_benchmark_items_are_found_whatever_their_slots(spark):
    names = "Did Anna, Bob, Carl, Dora and Emil meet Fritz, Gina, Hans or Ida in Rome"
    questions = ["What is 12 + 45 * 3?", "Compute 17 * 24 - 9 / 3.", "Who wrote Hamlet?", names]
    texts = [f"some words before it. {q} and some words behind it" for q in questions]
    texts += [texts[3].lower(), "What is 13 + 45 * 3? he asked them", "they know who wrote Faust and who read Hamlet"]
    items = spark.createDataFrame(list(enumerate(questions)), "item_id int, text string")
    found = {(r.doc_id, r.item_id, r.share, r.reworded) for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()}
    assert found == {(0, 0, 1.0, False), (1, 1, 1.0, False), (2, 2, 1.0, False), (3, 3, 1.0, False), (4, 3, 1.0, False)}


def test_long_passages_of_benchmark_items_are_found(spark):
    item = [f"w{chr(97 + i // 26)}{chr(97 + i % 26)}" for i in range(56)]
    item[20:23] = ["costs", "12", "coins"]
    other = ["costs", "15", "coins"]
    parts = [item[8:48], item[30:43], item[30:42], item[10:20] + other + item[23:30], item[:5] + ["x"] + item[40:50]]
    texts = [" ".join(["before", "it", *part, "behind", "it"]) for part in parts]
    items = spark.createDataFrame([(1, " ".join(item))], "item_id int, text string")
    found = {r.doc_id: r.reworded for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()}
    assert found == {0: False, 1: False, 3: True}


def test_benchmark_matches_equal_a_search_of_all_pairs(spark):
    """Plain words only, so that a match is a share of five-word windows or thirteen neighbouring words."""
    rng = random.Random(12)
    phrase = "please read all of the following lines with great care and then answer"
    asked = [f"{phrase} {words(rng, rng.randrange(1, 40))}" for _ in range(150)] + ["short one", phrase]
    texts = [phrase + " nothing", None, "", "a short one here"]
    for _ in range(250):
        part = rng.choice(asked).split()
        start, drop = rng.randrange(len(part)), rng.randrange(len(part))
        kept = part[start : start + rng.randrange(8, 40)] if rng.random() < 0.5 else part[:drop] + ["x"] + part[drop + 1 :]
        texts.append(" ".join([words(rng, 5), *kept, words(rng, 5)]))

    def windows(text, size):
        part = text.split()
        return [tuple(part[i : i + size]) for i in range(max(len(part) - size, 0) + 1)]

    expected = set()
    for d, text in enumerate(texts):
        for i, item in enumerate(asked):
            size = min(5, len(item.split()))
            here = set(windows(text or "", size))
            own = [w in here for w in windows(item, size)]
            passage = set(windows(text or "", 13)) & {w for w in windows(item, 13) if len(w) == 13}
            if sum(own) / len(own) >= 0.8 or passage:
                expected.add((d, i))
    items = spark.createDataFrame(list(enumerate(asked)), "item_id int, text string")
    found = [(r.doc_id, r.item_id) for r in decontamination.benchmark_matches(docs(spark, texts), items).collect()]
    assert len(found) == len(set(found)) and set(found) == expected


def test_a_phrase_of_many_items_does_not_make_them_all_candidates(spark):
    rng = random.Random(5)
    phrase = "choose the best answer to the question below"
    asked = [(i, f"{phrase} {words(rng, 30)}") for i in range(2000)]
    items = spark.createDataFrame(asked, "item_id int, text string").select("item_id", F.split("text", " ").alias("plain"))
    own = items.select("item_id", F.posexplode(decontamination._windows(F.col("plain"), 5)).alias("item_at", "window"))
    own = own.withColumn("exact", F.lit(True))
    keys = decontamination._telling_windows(own, 0.8, 9)
    assert keys.select("item_id").distinct().count() == 2000
    assert keys.groupBy("window").count().agg(F.max("count")).first()[0] < 20


def test_mix_meets_its_targets(spark):
    rng = random.Random(4)
    texts = [words(rng, rng.randrange(1, 60)) if i % 9 else None for i in range(900)]
    sources = [None if i % 10 == 0 else "tiny" if i % 10 == 1 and i < 40 else rng.choice("ab") for i in range(900)]
    rows = mixing.mix_summary(docs(spark, texts, sources)).collect()
    sizes, taken, target = {}, {}, {}
    for r in rows:
        source = sources[r.doc_id]
        assert r.size == len((texts[r.doc_id] or "").split()) and r.taken <= 3 * r.size
        sizes[source] = sizes.get(source, 0) + r.size
        taken[source] = taken.get(source, 0) + r.taken
        target[source] = r.target
    # Weights by name, null last: a 1, b 2, tiny 3, null 1; what exceeds three times a size is shared again.
    weights, expected, left = {"a": 1, "b": 2, "tiny": 3, None: 1}, {}, sum(sizes.values())
    while True:
        level = left / sum(weights.values())
        over = [s for s in weights if level * weights[s] > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            expected[s] = 3 * sizes[s]
            left -= expected[s]
            del weights[s]
    expected |= {s: level * w for s, w in weights.items()}
    assert target == pytest.approx(expected)
    assert all(abs(taken[s] - expected[s]) <= 3 for s in expected)
    assert mixing.mix_summary(docs(spark, [])).count() == 0


def test_mix_takes_documents_whole_and_small_sources_on_average(spark):
    texts = ["one two three four"] * 60 + [None, ""]
    table = docs(spark, texts, [f"s{i:02}" for i in range(62)])
    totals = [mixing.mix(table, seed=seed)[1].agg(F.sum("words")).first()[0] for seed in range(4)]
    assert abs(sum(totals) / 4 - 240) < 20 and all(t % 4 == 0 for t in totals)


def test_splitting_tree_deals_blocks_as_if_shuffled(spark):
    quotas = spark.range(400).select(F.col("id").alias("number"), F.lit(16).cast("bigint").alias("blocks"))
    rows = mixing.split_blocks(quotas, 3, 5).collect()
    sizes, dealt = [0] * 8, {}
    for r in rows:
        sizes[r.shard] += r.n_blocks
        dealt.setdefault(r.number, []).extend(range(r.first_block, r.first_block + r.n_blocks))
    assert sizes == [800] * 8
    assert all(sorted(blocks) == list(range(16)) for blocks in dealt.values()) and len(dealt) == 400
    # A source gives each shard 2 blocks on average; for shuffled blocks the variance is 1.75.
    squares = sum((r.n_blocks - 2) ** 2 for r in rows) + 4 * (3200 - len(rows))
    assert squares / 3200 == pytest.approx(1.75, abs=0.2)


def test_shards_of_the_mix_have_an_order_of_their_own(spark):
    rng = random.Random(11)
    table = docs(spark, [words(rng, 20)] * 2000, [f"s{i % 7}" for i in range(2000)])
    drawn = mixing.mix(table, shard_words=10_000)[1].collect()
    assert len({(r.row, r.place) for r in drawn}) == len(drawn)
    for shard in range(4):
        own = [r for r in drawn if r.shard == shard]
        assert sum(r.words for r in own) == pytest.approx(10_000, rel=0.2)
        assert [r.place for r in own] == sorted(r.place for r in own) and [r.row for r in own] != sorted(r.row for r in own)


def test_hypergeometric_draws_have_their_distribution(spark):
    chance = (F.col("id") + 0.5) / 10_000
    drawn = spark.range(10_000).select(mixing.hypergeometric(F.lit(5), F.lit(8), F.lit(20), chance).alias("n"))
    found = {r.n: r["count"] / 10_000 for r in drawn.groupBy("n").count().collect()}
    for n in range(6):
        assert found[n] == pytest.approx(math.comb(8, n) * math.comb(12, 5 - n) / math.comb(20, 5), abs=2e-4)


def test_conversations_read_back_from_the_prefix_tree(spark):
    """Made-up chat turns; some texts hold the template's own marks."""
    marks = ["</s>[INST] ok [/INST]", "[\\INST]", "<\\\\/s>", "[ROLE]x[/ROLE]", "<|endoftext|>", None, "", "plain\n", "["]
    rng, rows = random.Random(6), []
    for conv in range(60):
        for turn in range(rng.randrange(1, 6)):
            role = ["user", "assistant", "system", None][rng.randrange(4)] if turn else "user"
            rows.append((conv, turn, role, marks[rng.randrange(2 if turn < 2 else len(marks))]))
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    tree, turns = chat.prefix_tree(table, tokenizer_file())
    nodes = {r.node: r for r in tree.collect()}
    prefixes = {tuple((r, t or "") if r else ("", t or "") for c, _, r, t in rows if c == conv and _ <= n) for conv, n, *_ in rows}
    assert len(nodes) == len(prefixes)
    before = {}
    for row in sorted(turns.collect(), key=lambda r: (r.conv_id, r.depth)):
        node, seen = nodes[row.node], before.setdefault(row.conv_id, [])
        assert node.position == len(seen)
        assert sorted(i for a in node.attends for i in range(a.start, a.end_at)) == sorted(seen)
        seen += range(node.start, node.start + node.length)
    for r in chat.read_conversations(tree, turns, tokenizer_file()).collect():
        own = [(role or "", text or "") for conv, _, role, text in rows if conv == r.conv_id]
        loss = "".join(text for role, text in own if role == "assistant")
        assert r.turns_sha256 == hashlib.sha256("".join(f"{a}\n{b}\n" for a, b in own).encode()).hexdigest()
        assert (r.n_turns, r.loss_chars, r.loss_sha256) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())


def test_only_the_article_of_a_page_is_kept():
    comments = '<div class="comments">' + "No, I think otherwise. " * 50 + "<article>Me too.</article></div>"
    post = "<p>An article about bees.</p>"
    site = [
        '<div class="header">Bee news</div>', '<div class="site-header">Bee news</div>', '<div class="sidebar-left">Archive</div>',
        '<div class="main-nav">Home</div>', '<div class="ad-banner">Buy honey</div>', '<div class="comments-section">First!</div>',
        '<div id="post-comments">First!</div>', "<div>© 2024 Bee news</div>", "<footer>" + "Imprint and terms. " * 60 + "</footer>", comments,
    ]
    for part in site:
        assert html_text.page_parts(f"<body>{part}<div>{post}</div></body>")[1] == ["An article about bees."], part
        assert html_text.page_parts(f"<body><p>Slogan</p>{part}<article>{post}</article>{part}</body>")[1] == ["An article about bees."], part
    assert html_text.page_parts(f'<div class="with-sidebar">{post}</div>')[1] == ["An article about bees."]
    assert html_text.page_parts(f"<main><h1>Bees</h1>{post}</main>{comments}")[1] == ["Bees", "An article about bees."]


def test_broken_pages_take_time_in_proportion_to_their_length():
    n, began = 100_000, time.monotonic()
    for page in ("</b>" * n, "<i>" * n + "</b>" * n, '<a b="' * n + ">", "<!" * n, "<nav>" * n, "<script " * n, "< <a" * n):
        html_text.page_parts(page + "end")
    assert time.monotonic() - began < 60


def test_site_templates_equal_a_count_per_host(spark):
    """Made-up pages without a marked article; some of their parts recur on a host."""
    rng, rows = random.Random(9), []
    for i in range(120):
        own = f"<p>{words(rng, 40)} number {i}.</p>"
        parts = [f"<div>{rng.choice(['slogan', 'terms', 'imprint', 'offer'])} of host {i % 3}</div>" for _ in range(3)]
        rows.append((i, f"https://h{i % 3}.example/{i}", parts[0] + own + "".join(parts[1:]), 1))
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, part int").repartition(4)
    expected = {}
    for host in range(3):
        own = [r for r in rows if r[0] % 3 == host]
        parsed = {r[0]: re.findall(r"<(?:p|div)>(.*?)</", r[2]) for r in own}
        recurs = {t for t in sum(parsed.values(), []) if sum(t in p for p in parsed.values()) >= max(5, 0.5 * len(own))}
        expected |= {i: " ".join(t for t in texts if t not in recurs) for i, texts in parsed.items()}
    assert any(len(t.split()) < 45 for t in expected.values()) and any("host" in t for t in expected.values())
    assert {r.page_id: r.text for r in html_text.main_text(pages).collect()} == expected


def test_shared_files_lie_in_the_store_that_spark_uses(spark):
    assert files.renamed("s3a://bucket/a") == "s3://bucket/a"
    assert files.renamed("file:/a/b") == "file:///a/b"
    configuration = spark.sparkContext._jsc.hadoopConfiguration()
    before = configuration.get("fs.defaultFS")
    configuration.set("fs.defaultFS", "viewfs://made-up/")
    try:
        assert files.resolved(spark, "file:///a b") == "file:///a%20b"
        with pytest.raises(Exception, match="made-up"):  # Hadoop looks for the default store, not for a local folder
            files.resolved(spark, "/corpus")
    finally:
        configuration.set("fs.defaultFS", before)


def test_archives_are_written_without_copies_of_the_payload(scratch_dir):
    size = 64 << 20
    payload = pa.array([b"<p>long</p>" * (size // 11)])[0].as_buffer()
    tracemalloc.start()
    with files.writer("file://" + os.path.join(scratch_dir, "long.warc.gz")) as out:
        warc._write_record(out, 1, "http://h/", payload, "0" * 64, None, "2024-03-04T00:00:00Z")
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < size // 16


def test_marked_articles_that_recur_on_a_host_are_no_main_text(spark):
    """Made-up pages that mark their post and a teaser as articles; all posts end in the same heading."""
    teaser = "<article><h2>Join us</h2><p>Read all about honey every week.</p></article>"
    posts = [f"Post {i} tells what the bees of hive {i} did in spring, and why." for i in range(8)]
    rows = [(i, "http://a.example/", f"<body><article><p>{t}</p><h2>References</h2></article>{teaser}</body>") for i, t in enumerate(posts)]
    found = html_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string")).collect()
    assert {r.page_id: r.text for r in found} == {i: f"{t} References" for i, t in enumerate(posts)}
