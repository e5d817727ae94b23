"""The stages of the corpus pipeline on rows made up here: what each keeps, with odd rows and clashing column names."""

from __future__ import annotations

import os
import random

import pytest

import corpus_pipeline

SCHEMA = (
    "doc_id bigint, text string, source string, n_chars bigint, "
    "words int, _features string, toxicity_score double, toxicity_features int, mixed_shard int, row int, item_id int"
)
QUESTION = "How many apples does a farmer sell when every third tree of the northern orchard bears no fruit in a dry year"


def prose(rng, n):
    return " ".join("".join(rng.choice("abcdefghij") for _ in range(rng.randrange(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Texts by id: prose, toxic ones (with made-up slurs), copies of 300, and benchmark questions; null and empty texts and a null id."""
    rng, folder = random.Random(5), "file://" + str(tmp_path_factory.mktemp("corpus"))
    texts = {i: prose(rng, 60) for i in range(900)}
    toxic = set(range(0, 300, 5))
    for i in toxic:
        texts[i] += " you zogling vuxer " + prose(rng, 5)
    texts |= {900 + i: texts[301] for i in range(20)} | {930: f"{texts[302]} {QUESTION} {texts[303]}", 940: None, 941: ""}
    spark.createDataFrame([(i, int(i in toxic)) for i in range(600)], "doc_id bigint, toxic int").write.parquet(folder + "/labels.parquet")
    spark.createDataFrame([(1, QUESTION), (2, None)], "item_id int, text string").write.parquet(folder + "/benchmark.parquet")
    rows = [(i, t, f"s{i % 3}", len(t or ""), 1, "x", 0.5, 1, 1, 1, 1) for i, t in texts.items()]
    rows.append((None, prose(rng, 60), None, 0, 1, "x", 0.5, 1, 1, 1, 1))
    return spark.createDataFrame(rows, SCHEMA), folder, toxic


def kept(stage, spark, docs, folder):
    out = stage(spark, docs, folder)
    assert out.columns == docs.columns
    assert stage(spark, docs.where("false"), folder).count() == 0
    return [r.doc_id for r in out.collect()]


def test_toxic_documents_go(spark, corpus):
    docs, folder, toxic = corpus
    everything = {r.doc_id for r in docs.collect()}
    assert set(kept(corpus_pipeline.drop_toxic, spark, docs, folder)) == everything - toxic


def test_one_document_of_each_group_of_copies_stays(spark, corpus):
    docs, folder, _ = corpus
    left = kept(corpus_pipeline.drop_near_duplicates, spark, docs, folder)
    assert 301 in left and None in left and not set(range(900, 920)) & set(left)
    assert len(left) == docs.count() - 21  # 20 copies, and one of the two texts without words


def test_documents_with_benchmark_questions_go(spark, corpus):
    docs, folder, _ = corpus
    assert len(kept(corpus_pipeline.drop_benchmark_leaks, spark, docs, folder)) == docs.count() - 1


def test_the_mix_takes_whole_documents_and_leaves_those_without_id(spark, corpus):
    docs, folder, _ = corpus
    texts = {r.doc_id: r.text for r in docs.collect()}
    out = corpus_pipeline.mix_sources(spark, docs, folder)
    assert out.columns == docs.columns
    rows = out.collect()
    assert all(r.text == texts[r.doc_id] for r in rows) and [r.doc_id for r in rows].count(None) == 1
    weights = [sum(r.source == f"s{i}" for r in rows) for i in range(3)]
    assert weights[1] == pytest.approx(2 * weights[0], rel=0.1) and weights[2] == pytest.approx(3 * weights[0], rel=0.1)


def test_token_files_list_every_document(spark, corpus):
    docs, folder, _ = corpus
    listed = corpus_pipeline.encode_tokens(spark, docs, folder).collect()
    assert sorted(r.doc_id for r in listed if r.doc_id is not None) == sorted(r.doc_id for r in docs.collect() if r.doc_id is not None)
    assert os.environ["TOKENIZER_DIR"] and all(r.n_tokens >= 1 for r in listed)
