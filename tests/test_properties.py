"""Property tests: each rule against a plain-Python statement of it."""

import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.posts import holdout_split
from crisisflow.sources import wire as W

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
TEXT = st.text(alphabet=st.sampled_from(list("abcXYZ019 _-:#@.,\n\té地🔥")), max_size=30)
FIELD = st.text(alphabet=st.sampled_from(list("abcXYZ019 ,.é地")), min_size=1, max_size=12).map(
    lambda s: s.strip(" ")).filter(lambda s: s not in ("", "None"))


@SETTINGS
@given(st.lists(st.tuples(FIELD, st.one_of(st.none(), FIELD),
                          st.one_of(st.none(), st.tuples(st.integers(-90, 90), st.integers(-180, 180)))),
                min_size=1, max_size=5))
def test_encode_then_decode_round_trips(spark, records):
    rows = [(t, loc, [float(c[0]) + 0.5, float(c[1]) - 0.25] if c else None) for t, loc, c in records]
    df = spark.createDataFrame(rows, "text string, location string, coords array<double>")
    line = "".join(r[0] for r in df.select(
        W.encode_wire_record(F.col("text"), F.col("location"), F.col("coords"))).collect())
    lines = spark.createDataFrame([(1, line)], "chunk_id bigint, value string")
    got = [(r.text, r.location, r.coords) for r in W.decode_wire_lines(lines).orderBy("pos").collect()]
    assert got == [(t, loc, c) for t, loc, c in rows]


@SETTINGS
@given(st.lists(TEXT, min_size=1, max_size=8))
def test_word_count_and_regex_tokens(spark, texts):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "id int, text string")
    got = df.orderBy("id").select(T.word_count("text").alias("n"), T.regex_tokens("text").alias("t")).collect()
    for text, row in zip(texts, got):
        assert row.n == len(text.split(" "))
        assert row.t == [p for p in re.split(r"[^a-z0-9_]+", text.lower()) if p]


@SETTINGS
@given(st.lists(st.integers(0, 10**12), min_size=1, max_size=40, unique=True))
def test_holdout_split_ignores_partitioning(spark, ids):
    df = spark.createDataFrame([(i,) for i in ids], "id bigint")
    one = {r.id: r.split for r in holdout_split(df.coalesce(1)).collect()}
    many = {r.id: r.split for r in holdout_split(df.repartition(5)).collect()}
    assert one == many and set(one) == set(ids)
