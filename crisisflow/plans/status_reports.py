"""Reports over the live feed's status payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.timeutc import utc_date, utc_hour
from crisisflow.operators.matching import match_keywords
from crisisflow.operators.quantiles import quantiles
from crisisflow.session import checkpoint_root, fresh_path
from crisisflow.sources import statuses as S
from crisisflow.sources.keywords import load_keyword_list
from crisisflow.sources.tables import STATUS_RAW, TRACKED_KEYWORDS, read_table


def feed_statuses(spark: SparkSession, data_dir: str, columns: list[str] | None = None) -> DataFrame:
    """First deliveries of accepted statuses, carrying only ``columns``."""
    return S.ingest_statuses(read_table(spark, data_dir, STATUS_RAW), columns)


def feed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_keyword_list(read_table(spark, data_dir, TRACKED_KEYWORDS, spread=False))


def keyword_matches(statuses: DataFrame, keywords: DataFrame, text_col: str = "text",
             carry: list[str] | None = None) -> DataFrame:
    """(status_id, keyword, carry...) for every tracked keyword a status's
    text matches."""
    carry = list(carry or [])
    tokens = statuses.select("status_id", *carry, T.regex_tokens(text_col).alias("tokens"))
    return match_keywords(tokens, ["status_id"], "tokens", keywords, carry)


def status_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed status table (one row per status_id, from its first delivery).

    Writes the table and the rejects under the shared folder and returns the
    written table, so later steps read typed Parquet rather than JSON.
    """
    raw = read_table(spark, data_dir, STATUS_RAW)
    out = fresh_path(spark, "status_ingest")
    # One parse writes accepted and rejected deliveries apart; only rejects keep their payload.
    parsed = (S.parse_status_payloads(raw)
              .withColumn("payload", F.when(F.col("reason").isNotNull(), F.col("payload")))
              .withColumn("accepted", F.col("reason").isNull()))
    parsed.write.partitionBy("accepted").parquet(f"{out}/deliveries")
    deliveries = spark.read.schema(parsed.schema).parquet(f"{out}/deliveries")
    S.status_rejects(deliveries.where("not accepted")).write.parquet(f"{out}/rejects")
    S.first_deliveries(deliveries.where("accepted")).select(*S.STATUS_COLUMNS).write.parquet(f"{out}/statuses")
    return spark.read.parquet(f"{out}/statuses")


def status_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every payload that is not an accepted status, with the reason."""
    return S.status_rejects(S.parse_status_payloads(read_table(spark, data_dir, STATUS_RAW)))


def redelivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statuses delivered more than once, with their deliveries."""
    return S.redeliveries(read_table(spark, data_dir, STATUS_RAW))


def language_filter(spark: SparkSession, data_dir: str,
                    languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Statuses whose lang is one of ``languages`` (exact, case-sensitive)."""
    st = feed_statuses(spark, data_dir, ["lang", "text"])
    return st.where(F.col("lang").isin(list(languages))).select("status_id", "lang", "text")


def language_mix(spark: SparkSession, data_dir: str,
                 languages: tuple[str, ...] = ("en",)) -> DataFrame:
    """Statuses per language per UTC day, and how many the filter keeps."""
    st = feed_statuses(spark, data_dir, ["lang", "created_at"])
    kept = F.col("lang").isin(list(languages))
    return (st.groupBy(utc_date("created_at").alias("day"), "lang")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count(F.when(kept, 1)).alias("kept")))


def keyword_mentions_slice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which tracked keywords appear in English statuses, in how many, and how
    many of those give a location?

    Text is cleaned by the social cleaner with whole-word 'RT' removal before
    matching, so words such as 'EARTHQUAKE' keep their letters.
    """
    st = feed_statuses(spark, data_dir, ["lang", "text", "location"]).where(F.col("lang") == "en")
    cleaned = st.select("status_id", "location",
                        T.regex_tokens(T.clean_social("text", whole_word_rt=True)).alias("tokens"))
    m = match_keywords(cleaned, ["status_id"], "tokens", feed_keywords(spark, data_dir), ["location"])
    return (m.groupBy("keyword")
            .agg(F.count(F.lit(1)).alias("posts"),
                 F.count("location").alias("with_location")))


def location_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per keyword and language: matching statuses with a location, with
    coordinates, and the share with coordinates."""
    st = feed_statuses(spark, data_dir, ["lang", "text", "location", "coords"])
    joined = keyword_matches(st, feed_keywords(spark, data_dir), carry=["lang", "location", "coords"])
    agg = joined.groupBy("keyword", "lang").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("location").alias("with_location"),
        F.count("coords").alias("with_coords"))
    return agg.withColumn("share_geo", F.col("with_coords") / F.col("posts"))


def status_text_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """One line per English status matching a tracked keyword: its full text
    with line feeds and carriage returns turned into spaces."""
    st = feed_statuses(spark, data_dir, ["lang", "text"]).where(F.col("lang") == "en")
    hit = keyword_matches(st, feed_keywords(spark, data_dir)).select("status_id").distinct()
    return (st.join(hit, "status_id", "left_semi")
            .select("status_id", F.regexp_replace("text", "[\r\n]", " ").alias("line")))


def arrival_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from creation to arrival, per UTC hour of arrival: count, late
    (over 600 s), maximum and interpolated median."""
    st = feed_statuses(spark, data_dir, ["received_at", "created_at"])
    lag = (F.unix_micros("received_at") - F.unix_micros("created_at")) / F.lit(1e6)
    checkpoint_root(spark)
    # Every statistic comes from these counts, so payloads are parsed once.
    lags = (st.groupBy(utc_hour("received_at").alias("hour"), lag.alias("lag"))
            .agg(F.count(F.lit(1)).alias("statuses")).checkpoint())
    stats = lags.groupBy("hour").agg(
        F.sum("statuses").alias("n"),
        F.sum(F.when(F.col("lag") > 600, F.col("statuses")).otherwise(0)).alias("late"),
        F.max("lag").alias("max_lag"))
    med = quantiles(lags, "lag", [0.5], ["hour"], count_col="statuses").select(
        "hour", F.col("value").alias("median_lag"))
    return stats.join(med, "hour", "left").select("hour", "n", "late", "max_lag", "median_lag")


# ------------------------------------------------------------- estimates

def approx_distinct_authors(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per keyword: exact matching statuses and an HyperLogLog++ estimate of
    distinct authors (relative standard deviation ``rsd``).

    The sketch is merged map-side, so a hot account costs one register, and
    the estimate is clamped to the exact bounds 1..(statuses with an author).
    """
    st = feed_statuses(spark, data_dir, ["text", "user_id"])
    m = keyword_matches(st, feed_keywords(spark, data_dir), carry=["user_id"])
    agg = m.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("posts"),
        F.count("user_id").alias("_with_author"),
        F.approx_count_distinct("user_id", rsd).alias("_est"))
    authors = F.when(F.col("_with_author") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(F.col("_est"), F.lit(1)), F.col("_with_author")))
    return agg.select("keyword", "posts", authors.cast("long").alias("authors"))


def approx_length_quantiles(spark: SparkSession, data_dir: str,
                            probs: tuple[float, ...] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
                            accuracy: int = 10000) -> DataFrame:
    """Percentiles of status length in words (``percentile_approx``, rank
    error at most n/accuracy), with the exact count n."""
    st = feed_statuses(spark, data_dir, ["text"]).select(T.word_count("text").alias("w"))
    agg = st.agg(F.percentile_approx("w", list(probs), accuracy).alias("_v"),
                 F.count(F.lit(1)).alias("n"))
    pairs = F.arrays_zip(F.array(*[F.lit(float(q)) for q in probs]).alias("q"), F.col("_v").alias("v"))
    return agg.select(F.inline(pairs), "n").select(
        F.col("q").cast("double"), F.col("v").cast("int").alias("value"), "n")


def approx_top_keywords(spark: SparkSession, data_dir: str, share: float = 0.02) -> DataFrame:
    """Per UTC day, the tracked keywords with at least ``share`` of that day's
    (status, keyword) matches, with their counts.

    The key space is the tracked list times the days, so the per-day counts
    are exact and come from one partially aggregated pass.
    """
    st = feed_statuses(spark, data_dir, ["lang", "text", "created_at"]).where(F.col("lang") == "en")
    m = keyword_matches(st.withColumn("day", utc_date("created_at")), feed_keywords(spark, data_dir),
                 carry=["day"])
    counts = m.groupBy("day", "keyword").agg(F.count(F.lit(1)).alias("estimate"))
    per_day = counts.groupBy("day").agg(F.sum("estimate").alias("_n_day"))
    return (counts.join(per_day, "day")
            .where(F.col("estimate") >= F.lit(share) * F.col("_n_day"))
            .select("day", "keyword", F.col("estimate").cast("long")))


def location_burst_alerts(spark: SparkSession, data_dir: str, min_posts: int = 20) -> DataFrame:
    """Places with at least ``min_posts`` English keyword-matching statuses in
    one hour of creation time, with their distinct authors."""
    cols = ["lang", "text", "location", "user_id", "created_at"]
    st = feed_statuses(spark, data_dir, cols).where(F.col("lang") == "en")
    hit = keyword_matches(st, feed_keywords(spark, data_dir)).select("status_id").distinct()
    place = T.place_name("location")
    rows = (st.join(hit, "status_id", "left_semi")
            .select(F.window("created_at", "1 hour").start.alias("window_start"),
                    place.alias("place"), "user_id")
            .where(F.col("place").isNotNull() & (F.col("place") != "")))
    agg = rows.groupBy("window_start", "place").agg(
        F.count(F.lit(1)).alias("posts"), F.count_distinct("user_id").alias("users"))
    return agg.where(F.col("posts") >= min_posts)


# ------------------------------------------- expected-result SQL (DuckDB)

# Every payload parsed: object check, text, id, lang, creation day and reason.
_PARSED_STATUSES = r"""
WITH r AS (SELECT event_id, received_at, payload,
                  coalesce(json_valid(payload) AND regexp_matches(payload, '^\s*\{'), false) AS obj FROM status_raw),
f AS (SELECT event_id, received_at, payload, obj,
        CASE WHEN obj THEN coalesce(json_extract_string(payload, '$.extended_tweet.full_text'),
                                    json_extract_string(payload, '$.text')) END AS text,
        CASE WHEN obj THEN TRY_CAST(json_extract(payload, '$.id') AS BIGINT) END AS status_id,
        CASE WHEN obj THEN json_extract_string(payload, '$.lang') END AS lang,
        CASE WHEN obj THEN nullif(json_extract_string(payload, '$.user.location'), '') END AS location,
        CASE WHEN obj THEN coalesce(
          json_type(payload, '$.geo.coordinates') = 'ARRAY'
            AND json_array_length(payload, '$.geo.coordinates') = 2
            AND json_type(payload, '$.geo.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(payload, '$.geo.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
          OR json_type(payload, '$.geo.coordinates.coordinates') = 'ARRAY'
            AND json_array_length(payload, '$.geo.coordinates.coordinates') = 2
            AND json_type(payload, '$.geo.coordinates.coordinates[0]') IN ('DOUBLE', 'BIGINT', 'UBIGINT')
            AND json_type(payload, '$.geo.coordinates.coordinates[1]') IN ('DOUBLE', 'BIGINT', 'UBIGINT'),
          false) END AS has_coords,
        CASE WHEN obj AND json_type(payload, '$.geo.coordinates') = 'ARRAY'
             THEN TRY_CAST(json_extract(payload, '$.geo.coordinates') AS DOUBLE[])
             WHEN obj THEN TRY_CAST(json_extract(payload, '$.geo.coordinates.coordinates') AS DOUBLE[])
        END AS coord_list,
        CASE WHEN obj THEN CAST(try_strptime(substr(json_extract_string(payload, '$.created_at'), 5),
                                             '%b %d %H:%M:%S +0000 %Y') AS DATE) END AS day,
        CASE WHEN obj THEN CAST(try_strptime(substr(json_extract_string(payload, '$.created_at'), 5),
                                             '%b %d %H:%M:%S +0000 %Y') AS TIMESTAMP) END AS created_at,
        CASE WHEN obj THEN TRY_CAST(json_extract(payload, '$.user.id') AS BIGINT) END AS user_id,
        CASE WHEN obj THEN (json_extract(payload, '$.limit') IS NOT NULL
                            OR json_extract(payload, '$.delete') IS NOT NULL) END AS notice
      FROM r),
p AS (SELECT *, CASE WHEN NOT obj THEN 'malformed'
                     WHEN text IS NULL AND notice THEN 'notice'
                     WHEN text IS NULL OR status_id IS NULL THEN 'no_text' END AS reason FROM f)
"""

# Payloads that are not accepted statuses, with the reason.
STATUS_REJECTS_SQL = _PARSED_STATUSES + """
SELECT event_id, reason, payload FROM p WHERE reason IS NOT NULL
"""

# English statuses, one per status id from its first delivery.
LANGUAGE_FILTER_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text
  FROM p WHERE reason IS NULL GROUP BY status_id)
SELECT status_id, lang, text FROM s WHERE lang = 'en'
"""

# Statuses per creation day and language, and how many are English.
LANGUAGE_MIX_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(day, event_id) AS day
  FROM p WHERE reason IS NULL GROUP BY status_id)
SELECT day, lang, count(*) AS n, count(*) FILTER (WHERE lang = 'en') AS kept FROM s GROUP BY day, lang
"""

# Accepted statuses delivered more than once.
REDELIVERY_REPORT_SQL = _PARSED_STATUSES + """
SELECT status_id, count(*) AS deliveries, min(event_id) AS first_event, max(event_id) AS last_event,
       min(payload) = max(payload) AS identical
FROM p WHERE reason IS NULL GROUP BY status_id HAVING count(*) >= 2
"""

_STATUS_NON_SPACE = ("[^\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
                     "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x1C-\\x1F]")

# English first deliveries, the tracked keywords they match after the social
# cleaner, and how many of the matching statuses give a location.  Removing a
# whole-word 'RT' cannot change the keyword tokens, so it is left out here.
KEYWORD_MENTIONS_SLICE_SQL = _PARSED_STATUSES + f""", s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(location, event_id) AS location
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT status_id, location,
             list_filter(regexp_split_to_array(lower(replace(replace(regexp_replace(regexp_replace(
               text, 'http{_STATUS_NON_SPACE}+', '', 'g'), '@[A-Za-z0-9_]+', '', 'g'), '#', ''), ':', '')),
               '[^a-z0-9_]+'), lambda x: x <> '') AS toks
      FROM s WHERE lang = 'en'),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords)
SELECT kws.keyword, count(*) AS posts, count(t.location) AS with_location
FROM t, kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms) GROUP BY kws.keyword
"""

# English first deliveries matching a tracked keyword, one line each.
STATUS_TEXT_FEED_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT status_id, text, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'),
                                          lambda x: x <> '') AS toks FROM s WHERE lang = 'en'),
kws AS (SELECT DISTINCT list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords)
SELECT status_id, regexp_replace(text, '[\r\n]', ' ', 'g') AS line FROM t
WHERE EXISTS (SELECT 1 FROM kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms))
"""

# Matching first deliveries per keyword and language, with location and
# coordinate counts (raw text, any language).
LOCATION_COVERAGE_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(location, event_id) AS location, arg_min(has_coords, event_id) AS has_coords
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
      FROM s),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords)
SELECT kws.keyword, t.lang, count(*) AS posts, count(t.location) AS with_location,
       count(*) FILTER (WHERE t.has_coords) AS with_coords,
       count(*) FILTER (WHERE t.has_coords) / count(*) AS share_geo
FROM t, kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms) GROUP BY kws.keyword, t.lang
"""

# The typed status table: first delivery of each accepted status.
STATUS_INGEST_SQL = _PARSED_STATUSES + """
SELECT status_id, min(event_id) AS event_id,
       CAST(timezone('UTC', arg_min(received_at, event_id)) AS TIMESTAMP) AS received_at,
       arg_min(created_at, event_id) AS created_at, arg_min(lang, event_id) AS lang,
       arg_min(user_id, event_id) AS user_id, arg_min(text, event_id) AS text,
       arg_min(location, event_id) AS location,
       arg_min(CASE WHEN has_coords THEN coord_list END, event_id) AS coords
FROM p WHERE reason IS NULL GROUP BY status_id
"""

# Arrival delay per UTC hour of arrival: count, late (> 600 s), max, median.
ARRIVAL_LAG_PROFILE_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, CAST(timezone('UTC', arg_min(received_at, event_id)) AS TIMESTAMP) AS received,
         arg_min(created_at, event_id) AS created
  FROM p WHERE reason IS NULL GROUP BY status_id),
l AS (SELECT date_trunc('hour', received) AS hour,
             (epoch_us(received) - epoch_us(created)) / 1e6 AS lag FROM s)
SELECT hour, count(*) AS n, count(*) FILTER (WHERE lag > 600) AS late, max(lag) AS max_lag,
       quantile_cont(lag, 0.5) AS median_lag
FROM l GROUP BY hour
"""

# Per UTC creation day, tracked keywords with at least 2% of that day's
# (status, keyword) matches of English statuses, with exact counts.
APPROX_TOP_KEYWORDS_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(day, event_id) AS day
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
      FROM s WHERE lang = 'en'),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords),
c AS (SELECT t.day, kws.keyword, count(*) AS estimate FROM t, kws
      WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms) GROUP BY t.day, kws.keyword),
d AS (SELECT day, sum(estimate) AS n_day FROM c GROUP BY day)
SELECT c.day, c.keyword, c.estimate FROM c JOIN d USING (day) WHERE c.estimate >= 0.02 * d.n_day
"""

_WS_CLASS = ("[\\t\\n\\x0B\\f\\r \\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
             "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]")

# English first deliveries per UTC creation hour and tracked keyword.
KEYWORD_WINDOW_COUNTS_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(created_at, event_id) AS created_at
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks
      FROM s WHERE lang = 'en' AND created_at IS NOT NULL),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords)
SELECT date_trunc('hour', t.created_at) AS window_start, kws.keyword, count(*) AS posts
FROM t, kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms)
GROUP BY 1, 2
"""

# Places (trimmed, lower-cased) with at least 20 matching English statuses in
# one UTC creation hour, with distinct authors.
LOCATION_BURST_ALERTS_SQL = _PARSED_STATUSES + f""", s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(created_at, event_id) AS created_at, arg_min(location, event_id) AS location,
         arg_min(user_id, event_id) AS user_id
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks,
             lower(regexp_replace(location, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS place
      FROM s WHERE lang = 'en'),
kws AS (SELECT DISTINCT list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords),
h AS (SELECT * FROM t WHERE place IS NOT NULL AND place <> '' AND created_at IS NOT NULL
        AND EXISTS (SELECT 1 FROM kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms)))
SELECT date_trunc('hour', created_at) AS window_start, place, count(*) AS posts,
       count(DISTINCT user_id) AS users
FROM h GROUP BY 1, 2 HAVING count(*) >= 20
"""
