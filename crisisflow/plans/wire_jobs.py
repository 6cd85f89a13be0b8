"""Jobs over the producer's wire records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.operators.matching import match_keywords
from crisisflow.plans.status_reports import _PARSED_STATUSES, feed_keywords, feed_statuses
from crisisflow.sources import wire as W
from crisisflow.sources.tables import WIRE_CHUNKS, read_table


def wire_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, WIRE_CHUNKS)


def wire_record_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record of every wire line, split into text, location, coords."""
    return W.decode_wire_lines(wire_lines(spark, data_dir))


def record_first_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Only the first record of each line (what a first-record reader sees)."""
    return W.first_record_only(wire_lines(spark, data_dir))


def wire_record_reassembly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records rebuilt across line breaks from the whole ordered stream."""
    return W.reassemble_wire_stream(wire_lines(spark, data_dir))


def status_wire_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """English statuses matching a tracked keyword, framed as wire records."""
    cols = ["lang", "text", "location", "coords"]
    st = feed_statuses(spark, data_dir, cols).where(F.col("lang") == "en")
    tokens = st.select("status_id", T.regex_tokens("text").alias("tokens"))
    hit = match_keywords(tokens, ["status_id"], "tokens", feed_keywords(spark, data_dir)).select(
        "status_id").distinct()
    kept = st.join(hit, "status_id", "left_semi")
    return kept.select("status_id",
                       W.encode_wire_record(F.col("text"), F.col("location"), F.col("coords"))
                       .alias("record"))


# ------------------------------------------- expected-result SQL (DuckDB)

# First record of each line: text and location, trimmed; empty or 'None' is NULL.
RECORD_FIRST_ONLY_SQL = """
WITH f AS (SELECT chunk_id, string_split(string_split(value, '_row_end')[1], '_split_') AS p
           FROM wire_chunks)
SELECT chunk_id,
       CASE WHEN trim(p[1], ' ') IN ('', 'None') THEN NULL ELSE trim(p[1], ' ') END AS text,
       CASE WHEN trim(p[2], ' ') IN ('', 'None') THEN NULL ELSE trim(p[2], ' ') END AS location
FROM f
"""

# Every non-blank record of every line with its text and location.
WIRE_RECORD_DECODE_SQL = """
WITH pieces AS (
  SELECT chunk_id, list_filter(string_split(value, '_row_end'),
                               lambda x: NOT regexp_full_match(x, '[\\s\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')) AS ps
  FROM wire_chunks),
r AS (SELECT chunk_id, CAST(generate_subscripts(ps, 1) - 1 AS INTEGER) AS pos, unnest(ps) AS piece
      FROM pieces),
f AS (SELECT chunk_id, pos, string_split(piece, '_split_') AS p FROM r),
g AS (SELECT chunk_id, pos, p, trim(p[3], ' ') AS c3 FROM f),
h AS (SELECT *, CASE WHEN regexp_full_match(c3, '\\[[^\\[\\]]*\\]')
                     THEN TRY_CAST(c3 AS DOUBLE[]) END AS c FROM g)
SELECT chunk_id, pos,
       CASE WHEN trim(p[1], ' ') IN ('', 'None') THEN NULL ELSE trim(p[1], ' ') END AS text,
       CASE WHEN trim(p[2], ' ') IN ('', 'None') THEN NULL ELSE trim(p[2], ' ') END AS location,
       CASE WHEN len(c) = 2 AND c[1] IS NOT NULL AND c[2] IS NOT NULL THEN c END AS coords
FROM h
"""

# The whole read stream (each line plus a line feed, in chunk order) cut
# after every ' _row_end'; blank pieces dropped, line feeds made spaces.
WIRE_RECORD_REASSEMBLY_SQL = """
WITH s AS (SELECT string_agg(value || chr(10), '' ORDER BY chunk_id) AS stream FROM wire_chunks),
pieces AS (SELECT string_split(stream, ' _row_end') AS ps FROM s),
r AS (SELECT CAST(generate_subscripts(ps, 1) - 1 AS BIGINT) AS seq, unnest(ps) AS piece FROM pieces)
SELECT seq, trim(replace(piece, chr(10), ' '), ' ') AS record FROM r
WHERE NOT regexp_full_match(replace(piece, chr(10), ''),
  '[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]*')
"""

# English first deliveries matching a tracked keyword, framed as records.
STATUS_WIRE_ENCODE_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(location, event_id) AS location,
         arg_min(CASE WHEN has_coords THEN coord_list END, event_id) AS coords
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
      FROM s WHERE lang = 'en'),
kws AS (SELECT DISTINCT list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords)
SELECT status_id,
       text || ' _split_ ' || coalesce(location, 'None') || ' _split_ ' ||
       coalesce('[' || CAST(coords[1] AS VARCHAR) || ', ' || CAST(coords[2] AS VARCHAR) || ']', 'None')
       || ' _row_end' AS record
FROM t WHERE EXISTS (SELECT 1 FROM kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms))
"""

_NON_SPACE_WIRE = ("[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                   "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x1C-\\x1F]")

# Every decoded record with its text through the social cleaner.
STREAM_CLEAN_RECORDS_SQL = "WITH d AS (" + WIRE_RECORD_DECODE_SQL + f""")
SELECT chunk_id, pos,
       replace(replace(replace(regexp_replace(regexp_replace(text, 'http{_NON_SPACE_WIRE}+', '', 'g'),
               '@[A-Za-z0-9_]+', '', 'g'), '#', ''), 'RT', ''), ':', '') AS clean,
       location, coords
FROM d
"""
