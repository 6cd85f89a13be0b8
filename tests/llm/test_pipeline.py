"""Each stage of the corpus pipeline on small tables. Texts and credentials are made up."""

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
#: Columns whose names the stages might use themselves.
CLASHING = ["lang_pred", "found_lang", "copies", "copy", "component_id", "spans", "size"]


def documents(spark, rows):
    docs = spark.createDataFrame([(k, text, lang, source, len(text or "")) for k, text, lang, source in rows], SCHEMA)
    return docs.select("*", *(F.lit(k).alias(c) for k, c in enumerate(CLASHING)))


def words(seed, n=60):
    draw = random.Random(seed)
    return " ".join(draw.choice(["the", "river", "rises", "over", "banks", "near", "old", "town", "bridge", "today"]) + draw.choice(["", "s", "ly"]) for _ in range(n))


@pytest.fixture()
def data_dir(spark, scratch):
    labels = spark.createDataFrame([(1, 1, 0), (2, 0, 0)], "doc_id long, quality int, toxic int")
    labels.write.parquet(f"{scratch}/labels.parquet")
    return scratch


def run(spark, stage, docs, data_dir):
    found = stage(spark, docs, data_dir)
    assert found.columns == docs.columns
    return sorted(found.collect(), key=str)


def test_texts_without_letters_go(spark, data_dir):
    rows = [(k, words(k), "en", "a") for k in range(5)] + [(10, None, "en", "a"), (11, "12 !", None, None), (12, words(12), None, "a"), (1, words(1), "en", "a")]
    kept = run(spark, pipeline.identify_languages, documents(spark, rows), data_dir)
    assert sorted(r.doc_id for r in kept) == [0, 1, 1, 2, 3, 4, 12] and {r.lang for r in kept} == {"en"}


def test_one_near_duplicate_stays(spark, data_dir):
    text = words(1, 200)
    rows = [(5, text, "en", "a"), (3, text + " more", "en", "b"), (8, text, None, None), (9, words(2), "en", "a"), (10, None, "en", "a"), (11, "", "en", "a")]
    assert [r.doc_id for r in run(spark, pipeline.drop_near_duplicates, documents(spark, rows), data_dir)] == [10, 11, 3, 9]


def test_secrets_are_masked_and_documents_stay(spark, data_dir):
    rows = [(1, "the password=hunter22x ends", "en", "a"), (2, None, None, None), (3, words(3), "en", "a"), (3, words(3), "en", "a")]
    found = run(spark, pipeline.redact_secrets, documents(spark, rows), data_dir)
    assert [r.doc_id for r in found] == [1, 2, 3, 3]
    assert "hunter22x" not in found[0].text and found[0].n_chars == len(found[0].text) and found[2].text == words(3)


def test_sources_reach_their_shares(spark, data_dir):
    rows = [(k, words(k), "en", "ab"[k >= 60]) for k in range(80)] + [(99, None, "en", "a")]
    found = run(spark, pipeline.mix, documents(spark, rows), data_dir)
    held = {s: sum(r.source == s for r in found) for s in "ab"}
    # Source b may weigh twice as much as a, and has a quarter of the words.
    assert abs(held["a"] - 80 / 3) <= 1 and abs(held["b"] - 160 / 3) <= 1
    assert max(sum(r.doc_id == k for r in found) for k in range(80)) <= 3


def test_all_documents_are_packed(spark, data_dir):
    rows = [(k, words(k), "en", "a") for k in range(20)] + [(3, words(3), "en", "a"), (50, None, None, None)]
    pieces = pipeline.pack(spark, documents(spark, rows), data_dir).collect()
    assert {(r.doc_id, r.copy) for r in pieces} == {(k, 0) for k in [*range(20), 50]} | {(3, 1)}
    assert sum(r.length for r in pieces) == sum({(r.doc_id, r.copy): r.doc_tokens for r in pieces}.values())


@pytest.mark.parametrize("name, stage", pipeline.STAGES)
def test_empty_tables(spark, data_dir, name, stage):
    assert stage(spark, documents(spark, []), data_dir).count() == 0


def test_all_stages_without_labelled_languages(spark, data_dir):
    documents(spark, [(1, words(1), None, "a")]).write.parquet(f"{data_dir}/documents.parquet")
    assert pipeline.run(spark, data_dir).count() == 0
