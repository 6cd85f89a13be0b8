"""Posts in CSV files, and wire streams that read and write text files."""

import os

from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.plans import model_jobs
from crisisflow.sources import posts_csv as C
from crisisflow.streaming import jobs as J
from crisisflow.streaming.common import read_batches


def test_csv_round_trip_over_several_files(spark, scratch):
    rows = [(1, "fire", None, 'a "quoted", text\r\nin two lines', 1), (2, None, "", " spaced ", 0),
            (3, "", "x", "", 1), (3, "", "x", "", 1)]
    posts = spark.createDataFrame(rows, C.LABELLED_SCHEMA).repartition(3)
    path = os.path.join(scratch, "posts")
    C.write_posts_csv(posts, path)
    assert len([f for f in os.listdir(path) if f.startswith("part-")]) > 1
    table, rejects = C.read_labelled_csv(spark, path)
    assert sorted(map(tuple, table.collect()), key=str) == sorted(rows, key=str)
    assert table.count() == 4 and rejects.count() == 0


def test_csv_rejects_keep_their_content(spark, scratch):
    # Rows made up for the test: a good one, a bad target, no text, and an id that is no number.
    with open(os.path.join(scratch, "posts.csv"), "w") as f:
        f.write('id,keyword,location,text,target\n1,"k","l","good",1\n2,"k","l","bad target",7\n3,"k","l",,0\nx,"k","l","bad id",1\n')
    table, rejects = C.read_labelled_csv(spark, os.path.join(scratch, "posts.csv"))
    assert [r.id for r in table.collect()] == [1]
    got = {r.reason: r for r in rejects.collect()}
    assert set(got) == {"bad_target", "no_text", "unparsable"}
    assert (got["bad_target"].id, got["bad_target"].text, got["bad_target"].target) == (2, "bad target", 7)
    assert got["no_text"].id == 3
    assert got["unparsable"].record == 'x,"k","l","bad id",1'


def test_wire_streams_read_text_and_write_alert_lines(spark, data_root, scratch):
    folder = os.path.join(data_root, "sf0.001")
    model = model_jobs.fit_tree_model(spark, folder, trees=3)
    source, out = os.path.join(scratch, "in"), os.path.join(scratch, "out")
    os.mkdir(source)
    # Records made up for the test; the second holds a line break.
    for i, text in enumerate(["fire near the bridge _split_ None _split_ None _row_end",
                              "flood\nin town _split_ Lowmarsh _split_ None _row_endNone _split_ None _split_ None _row_end"]):
        with open(os.path.join(source, f"{i}.txt"), "w") as f:
            f.write(text)
    no_keywords = spark.createDataFrame([], "keyword string, terms array<string>")
    J.wire_stream_score(spark, source, out, model, no_keywords, max_files_per_trigger=1, source_format="text", threshold=0.0)
    records = read_batches(spark, f"{out}/records")
    assert records.count() == 3 and records.where("error = 'no_text'").count() == 1
    scored = records.where(F.col("error").isNull()).count()
    alerts = spark.read.option("wholetext", True).text(f"{out}/alerts").collect()
    assert sum(a.value.count("POSSIBLE DISASTER: ") for a in alerts) == scored

    J.stream_clean_records(spark, source, os.path.join(scratch, "clean"), source_format="text")
    clean = spark.read.parquet(os.path.join(scratch, "clean", "records"))
    assert {r.clean for r in clean.collect()} == {"fire near the bridge", "flood\nin town", None}


def test_word_tokens_odd_cases(spark):
    cases = {
        "": [],
        "3,000 people: 'stay' away; $5!": ["3,000", "people", ":", "'stay", "'", "away", ";", "$", "5", "!"],
        "We cannot--'tis late...": ["We", "can", "not", "--", "'t", "is", "late", "..."],
        "cannoth DON'T gotta": ["cannoth", "DO", "N'T", "got", "ta"],
        "a" * 20_000: ["a" * 20_000],
    }
    df = spark.createDataFrame([(t,) for t in cases], "v string")
    assert {r.v: r.t for r in df.select("v", T.treebank_tokens("v").alias("t")).collect()} == cases
    assert spark.range(1).select(T.treebank_tokens(F.lit(None).cast("string"))).first()[0] is None


def test_digit_words_in_long_runs(spark):
    df = spark.createDataFrame([("a" * 100_000 + " b2b c",), ("x1 2y _3 é4é z",)], "v string")
    assert [r[0] for r in df.select(T.strip_digit_words("v")).collect()] == ["a" * 100_000 + "  c", "    z"]
