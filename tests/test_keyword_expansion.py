"""Word vectors from a text file, and the words nearest to tracked keywords. All vectors are made up."""

import random

import numpy as np
import pytest

from crisisflow.operators.features import parse_word_vectors
from crisisflow.operators.similar_words import mean_vectors, most_similar_words
from crisisflow.plans.feature_jobs import keyword_expansion
from crisisflow.sources.text_lines import read_numbered_lines


@pytest.fixture()
def small_splits(spark):
    names = ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"]
    old = {name: spark.conf.get(name) for name in names}
    for name in names:
        spark.conf.set(name, "2000")
    yield
    for name, value in old.items():
        spark.conf.set(name, value)


def test_lines_keep_their_numbers_across_splits(spark, scratch, small_splits):
    lines = [f"line {k} " + "é" * (k % 40) for k in range(1000)] + ["", "  ", "last"]
    for name, part in (("a.txt", lines[:700]), ("b.txt", lines[700:])):
        with open(f"{scratch}/{name}", "w") as file:
            file.write("\n".join(part) + "\n")
    assert spark.read.text(scratch).rdd.getNumPartitions() > 5
    assert [tuple(r) for r in read_numbered_lines(spark, scratch).orderBy("line_no").collect()] == list(enumerate(lines, 1))


def test_the_last_valid_line_of_a_word_wins(spark, scratch, small_splits):
    lines = [f"w{k % 90} {k} 0.5" for k in range(2000)] + ["w5 NaN 1", "w6 1.5f 1", "w7 0x1p3 1", "w8 1e99 1", "w9 1", "", "w10 -1.5e-2 .5"]
    with open(f"{scratch}/vectors.txt", "w") as file:
        file.write("\n".join(lines))
    vectors, rejects = parse_word_vectors(read_numbered_lines(spark, f"{scratch}/vectors.txt"), dim=2)
    found = {r.word: r.vector[0] for r in vectors.collect()}
    assert found.pop("w10") == np.float32(-0.015)
    assert found == {f"w{k % 90}": k for k in range(2000) if k % 90 != 10}
    assert [(r.line_no, r.reason) for r in rejects.orderBy("line_no").collect()] == [
        (2001, "not_a_number"), (2002, "not_a_number"), (2003, "not_a_number"), (2004, "not_a_number"), (2005, "wrong_count"), (2006, "blank")]


def cosine(a, b):
    a, b = np.array(a, float), np.array(b, float)
    return float(a @ b / np.sqrt((a @ a) * (b @ b)))


def test_similar_words_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr("crisisflow.operators.similar_words.BLOCK_NAMES", 3)
    monkeypatch.setattr("crisisflow.operators.similar_words.BLOCK_WORDS", 50)
    draw = random.Random(1)
    words = {f"w{k}": [draw.choice([-1.0, 0.0, 2.0]) for _ in range(4)] for k in range(400)}  # many ties
    words["zero"] = [0.0] * 4
    phrases = [(f"p{k}", [f"w{k}", f"w{k + 1}"]) for k in range(7)] + [("unknown", ["w1", "nowhere"]), ("zero", ["zero"]), ("none", [])]
    vectors = spark.createDataFrame(list(words.items()), "word string, vector array<float>").repartition(5)
    names = mean_vectors(spark.createDataFrame(phrases, "keyword string, terms array<string>"), vectors)
    means = {r.keyword: r.vector for r in names.collect()}
    expected = {name: np.mean([words[t] for t in terms], 0).tolist() for name, terms in phrases[:7]}
    assert means == {name: v for name, v in expected.items() if any(v)}
    found = most_similar_words(names, vectors, k=6).orderBy("keyword", "rank").collect()
    for name, mean in means.items():
        best = sorted(((-round(cosine(mean, v), 12), w) for w, v in words.items() if any(v)))[:6]
        own = [r for r in found if r.keyword == name]
        assert [r.rank for r in own] == list(range(1, 7))
        assert [r.similarity for r in own] == pytest.approx([-s for s, _ in best])
        assert [r.word for r in own] == [w for _, w in best]
    assert most_similar_words(names.limit(0), vectors).count() == 0


def test_tracked_terms_are_not_suggested(spark, scratch):
    rows = {"flood": 0, "Flood": 0, "fire": 1, "forest": 2, "blaze": 1, "river": 0}
    with open(f"{scratch}/vectors.txt", "w") as file:
        for word, place in rows.items():
            file.write(" ".join([word, *("1" if d == place else "0.25" for d in range(100))]) + "\n")
    spark.createDataFrame([("flood",), ("forest%20fire",), ("tsunami",)], "keyword string").write.parquet(f"{scratch}/tracked_keywords.parquet")
    found = keyword_expansion(spark, scratch, f"{scratch}/vectors.txt", k=2).orderBy("keyword", "rank").collect()
    assert [(r.keyword, r.word) for r in found] == [("flood", "Flood"), ("flood", "river"), ("forest fire", "blaze"), ("forest fire", "Flood")]
