"""Word index, sequences, padding, embeddings and bag-of-words."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from crisisflow.operators import features as FT


def _texts(spark, rows):
    return spark.createDataFrame(rows, "id bigint, text string")


def test_word_index_golden(spark):
    idx = FT.fit_word_index(_texts(spark, [(1, "b a b"), (2, "c a")]))
    got = {r.word: (r.word_id, r.freq) for r in idx.collect()}
    assert got == {"b": (1, 2), "a": (2, 2), "c": (3, 1)}


def test_word_index_ties_by_first_appearance_and_partitioning(spark):
    rows = [(i, " ".join(f"w{(i * 7 + j) % 50}" for j in range(5))) for i in range(200)]
    a = FT.fit_word_index(_texts(spark, rows).repartition(1)).collect()
    b = FT.fit_word_index(_texts(spark, rows).repartition(7)).collect()
    assert sorted(a) == sorted(b)
    ids = sorted(r.word_id for r in a)
    assert ids == list(range(1, len(ids) + 1))
    # brute force: freq desc, then first (id, pos)
    first, freq = {}, {}
    for i, t in sorted(rows):
        for p, w in enumerate(t.split(" ")):
            freq[w] = freq.get(w, 0) + 1
            first.setdefault(w, (i, p))
    expected = sorted(freq, key=lambda w: (-freq[w], first[w]))
    assert [r.word for r in sorted(a, key=lambda r: r.word_id)] == expected


def test_encode_and_pad(spark):
    idx = FT.fit_word_index(_texts(spark, [(1, "b a b"), (2, "c a")]))
    posts = _texts(spark, [(10, "c zzz b"), (11, "zzz"), (12, None)])
    seqs = {r.id: r.seq for r in FT.encode_sequences(posts, idx, ["id"]).collect()}
    assert seqs == {10: [3, 1], 11: [], 12: []}
    df = spark.createDataFrame([([1, 2],), ([1, 2, 3, 4, 5],)], "seq array<int>")
    assert [r[0] for r in df.select(FT.pad_pre(F.col("seq"), 3)).collect()] == [[0, 1, 2], [3, 4, 5]]
    assert [r[0] for r in df.select(FT.pad_post(F.col("seq"), 3)).collect()] == [[1, 2, 0], [3, 4, 5]]


def test_word_vectors_last_valid_line_wins(spark):
    v = " ".join(["0.5"] * 4)
    # made-up vector lines, dimension 4
    lines = [(1, "flood " + v), (2, "flood " + " ".join(["1.0"] * 4)), (3, ""), (4, "   "),
             (5, "fire 1 2 3"), (6, "fire 1 2 x 4"), (7, "Flood " + v), (8, "new york " + v)]
    df = spark.createDataFrame(lines, "line_no bigint, line string")
    vecs, rejects = FT.parse_word_vectors(df, dim=4)
    got = {r.word: (r.line_no, r.vector) for r in vecs.collect()}
    assert got == {"flood": (2, [1.0] * 4), "Flood": (7, [0.5] * 4)}
    assert sorted(r.line_no for r in rejects.collect()) == [3, 4, 5, 6, 8]


def test_embedding_matrix_and_pooling(spark):
    idx = FT.fit_word_index(_texts(spark, [(1, "b a b"), (2, "c a")]))
    vecs = spark.createDataFrame([("a", [1.0, -2.0]), ("c", [-1.0, -1.0])], "word string, vector array<float>")
    m = {r.word_id: (r.found, r.vector) for r in FT.embedding_matrix(idx, vecs, dim=2).collect()}
    assert m == {0: (False, [0.0, 0.0]), 1: (False, [0.0, 0.0]), 2: (True, [1.0, -2.0]),
                 3: (True, [-1.0, -1.0])}
    padded = spark.createDataFrame([(1, [0, 2, 3]), (2, [3, 3, 3]), (3, [0, 0, 0])],
                                   "id bigint, padded array<int>")
    matrix = FT.embedding_matrix(idx, vecs, dim=2)
    emb = FT.embed_sequences(padded, matrix, ["id"], dim=2)
    assert emb.count() == 9
    slow = {r.id: r.pooled for r in FT.max_pool(emb, ["id"], dim=2).collect()}
    fast = {r.id: r.pooled for r in FT.max_pool_sequences(padded, matrix, ["id"], dim=2).collect()}
    assert slow == fast == {1: [1.0, 0.0], 2: [-1.0, -1.0], 3: [0.0, 0.0]}


@pytest.mark.parametrize("small", [True, False])
def test_embedding_shuffles_each_post_once(spark, monkeypatch, small):
    if not small:
        monkeypatch.setattr(FT, "bounded_broadcast", lambda df, most=None: df)
    index = spark.createDataFrame([("a", 1), ("b", 2)], "word string, word_id int")
    matrix = spark.createDataFrame([(0, False, [0.0]), (1, True, [-2.0]), (2, False, [0.0])], "word_id int, found boolean, vector array<float>")
    # An id that comes twice, with other words, gives one sequence; posts may lack a text or a key.
    posts = spark.createDataFrame([(1, "a b"), (2, "x"), (2, "a"), (3, None), (None, "b a")], "id int, text string")
    padded = FT.encode_sequences(posts, index, ["id"]).select("id", FT.pad_pre(F.col("seq"), 2).alias("padded"))
    rows = FT.embed_sequences(padded, matrix, ["id"], dim=1)
    found = {(r.id, r.pos): (r.word_id, r.vector) for r in rows.collect()}
    assert rows.count() == len(found) and found == {
        (1, 0): (1, [-2.0]), (1, 1): (2, [0.0]), (2, 0): (0, [0.0]), (2, 1): (1, [-2.0]),
        (3, 0): (0, [0.0]), (3, 1): (0, [0.0]), (None, 0): (2, [0.0]), (None, 1): (1, [-2.0])}
    if small:
        plan = rows._jdf.queryExecution().executedPlan().toString().partition("Initial Plan")[0]
        assert plan.count(" Exchange ") == 1 and "Union" not in plan


def test_bag_of_words_train_vocabulary_only(spark):
    posts = spark.createDataFrame([(1, "Flood flood a", "train"), (2, "fire flood", "test")],
                                  "id bigint, text string, split string")
    got = sorted(tuple(r) for r in FT.bag_of_words(posts, ["id"], "text", F.col("split") == "train")
                 .collect())
    assert got == [(1, "flood", 2), (2, "flood", 1)]


def test_max_pool_over_dims(spark):
    rng = np.random.default_rng(0)
    vs = rng.normal(size=(4, 3)).astype(np.float32)
    emb = spark.createDataFrame([(1, i, [float(x) for x in vs[i]]) for i in range(4)],
                                "id bigint, pos int, vector array<float>")
    got = FT.max_pool(emb, ["id"], dim=3).first().pooled
    assert np.allclose(got, vs.max(axis=0))


def test_words_without_vectors_stay_out_of_the_lookup(spark, monkeypatch):
    monkeypatch.setattr(FT, "VECTOR_BROADCAST_ROWS", 1)
    monkeypatch.setattr(FT, "bounded_broadcast", lambda df, most: bounds.append((df.count(), most)) or df)
    bounds = []
    matrix = spark.createDataFrame([(0, False, [0.0]), (1, True, [-2.0]), (2, False, [0.0])], "word_id int, found boolean, vector array<float>")
    padded = spark.createDataFrame([(1, [1, 2]), (2, [1, 1])], "id int, padded array<int>")
    rows = FT.embed_sequences(padded, matrix, ["id"], dim=1).collect()
    assert sorted((r.id, r.pos, r.vector) for r in rows) == [(1, 0, [-2.0]), (1, 1, [0.0]), (2, 0, [-2.0]), (2, 1, [-2.0])]
    assert {r.id: r.pooled for r in FT.max_pool_sequences(padded, matrix, ["id"], dim=1).collect()} == {1: [0.0], 2: [-2.0]}
    assert bounds == [(1, 1), (1, 1)]
