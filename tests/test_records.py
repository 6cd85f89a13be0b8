"""Wire records and status payloads."""

import json

from pyspark.sql import functions as F

from crisisflow.sources import statuses as S
from crisisflow.sources import wire as W


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "chunk_id bigint, value string")


def test_decode_all_records(spark):
    df = _lines(spark, ["a _split_ X _split_ None _row_endb _split_ None _split_ None _row_end",
                        "no delimiters", "  _row_end   _row_end"])
    got = [tuple(r) for r in W.decode_wire_lines(df).orderBy("chunk_id", "pos").collect()]
    assert got == [(0, 0, "a", "X", None), (0, 1, "b", None, None), (1, 0, "no delimiters", None, None)]


def test_coords_parse(spark):
    df = _lines(spark, ["t _split_ None _split_ [12.5, -3.25] _row_end",
                        "t _split_ None _split_ [1.5] _row_end",
                        "t _split_ None _split_ [x, 2] _row_end"])
    got = [r["coords"] for r in W.decode_wire_lines(df).orderBy("chunk_id").collect()]
    assert got == [[12.5, -3.25], None, None]


def test_encode_decode_round_trip(spark):
    rows = [("Bridge down", "Port Alder", [12.5, -3.25]), ("Fire", None, None), ("x", " y ", None)]
    df = spark.createDataFrame(rows, "text string, location string, coords array<double>")
    enc = df.select(W.encode_wire_record(F.col("text"), F.col("location"), F.col("coords"))
                    .alias("value"))
    line = "".join(r[0] for r in enc.collect())
    dec = W.decode_wire_lines(_lines(spark, [line])).orderBy("pos").collect()
    assert [(r.text, r.location, r.coords) for r in dec] == [
        ("Bridge down", "Port Alder", [12.5, -3.25]), ("Fire", None, None), ("x", "y", None)]


def test_coordinates_have_no_exponent(spark):
    numbers = [0.0001, -1.25e-7, 12.5, -3.0, 12345678.5, -1e20, 0.0, None]
    df = spark.createDataFrame([(k, x) for k, x in enumerate(numbers)], "k int, x double")
    got = [r[0] for r in df.orderBy("k").select(W.plain_decimal(F.col("x"))).collect()]
    assert got == ["0.0001", "-0.000000125", "12.5", "-3.0", "12345678.5", "-100000000000000000000.0", "0.0", None]


def test_first_record_only(spark):
    df = _lines(spark, ["a _split_ X _split_ None _row_endb _split_ Y _split_ None _row_end",
                        "bare text", "None _split_  _row_end"])
    got = [tuple(r) for r in W.first_record_only(df).orderBy("chunk_id").collect()]
    assert got == [(0, "a", "X"), (1, "bare text", None), (2, None, None)]


def _reassemble_brute(values):
    stream = "".join(v + "\n" for v in values)
    pieces = stream.split(" _row_end")
    out = []
    for seq, piece in enumerate(pieces):
        if piece.replace("\n", "").strip() == "" or not piece.replace("\n", "").strip(" \t\r\f\v\x1c\x1d\x1e\x1f\x85\xa0"):
            continue
        out.append((seq, piece.replace("\n", " ").strip(" ")))
    return out


def test_reassembly_matches_brute_force(spark):
    values = ["first part", "of a post _split_ None _split_ None _row_endnext _split_ A",
              "_split_ None _row_end", "bare", "bare2", "tail _split_ None _split_ None _row_end",
              "   ", "unfinished"]
    df = _lines(spark, values).repartition(3)
    got = [tuple(r) for r in W.reassemble_wire_stream(df, buckets=3).orderBy("seq").collect()]
    assert got == _reassemble_brute(values)


# The payloads below are made up for the test.
PAYLOADS = [
    (1, {"id": 10, "text": "short", "lang": "en", "created_at": "Fri May 01 00:02:35 +0000 2026",
         "user": {"id": 5, "location": ""}, "geo": {"type": "Point", "coordinates": [1.5, 2.5]}}),
    (2, {"id": 11, "text": "cut…", "extended_tweet": {"full_text": "the whole text"},
         "user": {"id": 6, "location": "Lowmarsh"}, "geo": {"coordinates": {"coordinates": [3.0, -4.0]}}}),
    (3, {"id": 12, "text": "", "geo": {"coordinates": None}}),
    (4, {"limit": {"track": 5}}),
    (5, {"delete": {"status": {"id": 1}}}),
    (6, {"id": 13, "lang": "en"}),
    (8, {"id": 10, "text": "short", "lang": "en", "created_at": "Fri May 01 00:02:35 +0000 2026",
         "user": {"id": 5, "location": ""}, "geo": {"type": "Point", "coordinates": [1.5, 2.5]}}),
]


def _raw(spark):
    rows = [(e, json.dumps(p)) for e, p in PAYLOADS] + [(7, "{'id': 1}"), (9, '{"id": 14, "text": "x"}\r')]
    df = spark.createDataFrame(rows, "event_id bigint, payload string")
    return df.withColumn("received_at", F.to_timestamp(F.lit("2026-05-01 01:00:00")))


def test_status_parse_and_rejects(spark):
    parsed = S.parse_status_payloads(_raw(spark))
    rejects = {r.event_id: r.reason for r in S.status_rejects(parsed).collect()}
    assert rejects == {4: "notice", 5: "notice", 6: "no_text", 7: "malformed"}
    st = {r.status_id: r for r in S.first_deliveries(S.accepted_deliveries(parsed)).collect()}
    assert set(st) == {10, 11, 12, 14}
    assert st[10].event_id == 1 and st[10].location is None and st[10].coords == [1.5, 2.5]
    assert str(st[10].created_at) == "2026-05-01 00:02:35"
    assert st[11].text == "the whole text" and st[11].coords == [3.0, -4.0]
    assert st[12].text == "" and st[12].coords is None and st[12].user_id is None


def test_status_values_are_taken_from_the_payload_once(spark):
    plan = S.parse_status_payloads(_raw(spark))._jdf.queryExecution().optimizedPlan().toString()
    for value in ("$.text, StringType", "$.extended_tweet.full_text, StringType", "$.id, DecimalType", "$.geo.coordinates, ArrayType"):
        assert plan.count(value) == 1, value


def test_coordinates_are_two_numbers(spark):
    # made-up positions
    points = ["[1.5, 2]", "[1, null]", "[1]", "[1, 2, 3]", "[]", "null", '{"coordinates": [3, 4]}', '{"coordinates": [3, null]}', '["1", "2"]']
    rows = [(k, None, '{"id": 1, "text": "flood", "geo": {"coordinates": %s}}' % p) for k, p in enumerate(points)]
    raw = spark.createDataFrame(rows, "event_id long, received_at timestamp, payload string")
    found = {r.event_id: r.coords for r in S.parse_status_payloads(raw).collect()}
    assert {k: c for k, c in found.items() if c is not None} == {0: [1.5, 2.0], 6: [3.0, 4.0]}


def test_redeliveries(spark):
    got = [tuple(r) for r in S.redeliveries(_raw(spark)).collect()]
    assert got == [(10, 2, 1, 8, True)]


def test_read_wire_text_keeps_line_breaks_inside_records(spark, scratch):
    # made-up producer output: the second post holds a line break
    raw = ("Bridge down _split_ Port Alder _split_ None _row_end"
           "Road closed\nwater rising _split_ None _split_ [1.5, 2.0] _row_end")
    path = f"{scratch}/wire.txt"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(raw)
    rows = W.read_wire_text(spark, path).collect()
    assert [r.value for r in rows] == ["Bridge down _split_ Port Alder _split_ None",
                                       "Road closed\nwater rising _split_ None _split_ [1.5, 2.0]"]
