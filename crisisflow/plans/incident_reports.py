"""Incidents on the live feed, and how the alert service dealt with them.

An incident is a run of English statuses that match one tracked keyword and
come from one place, without a pause longer than a given gap.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crisisflow.functions import text as T
from crisisflow.functions.timeutc import utc_date, utc_hour
from crisisflow.operators.quantiles import quantiles
from crisisflow.operators.sessions import session_starts, time_slot
from crisisflow.plans.feature_jobs import _INDEX_TOKENS, word_index
from crisisflow.plans.status_reports import (_PARSED_STATUSES, _WS_CLASS, feed_keywords, feed_statuses,
                                             keyword_matches)
from crisisflow.session import written
from crisisflow.sources.tables import ALERT_LOG, read_table

DEFAULT_GAP = timedelta(hours=1)
_INCIDENT = ["keyword", "place", "session_start"]


def _incident_statuses(spark: SparkSession, data_dir: str, gap: timedelta) -> DataFrame:
    """(keyword, place, slot, status_id, user_id, created_at, received_at) of
    the statuses that can belong to an incident, once for each keyword."""
    carry = ["location", "user_id", "created_at", "received_at"]
    statuses = feed_statuses(spark, data_dir, ["lang", "text", *carry]).where(
        (F.col("lang") == "en") & F.col("created_at").isNotNull())
    placed = (statuses.withColumn("location", T.place_name("location"))
              .where(F.col("location") != ""))
    matches = keyword_matches(placed, feed_keywords(spark, data_dir), carry=carry)
    return written(matches.select("keyword", F.col("location").alias("place"), time_slot("created_at", gap).alias("slot"),
                                   "status_id", "user_id", "created_at", "received_at"), "incident_statuses")


def _with_incidents(statuses: DataFrame, gap: timedelta) -> DataFrame:
    starts = session_starts(statuses, ["keyword", "place"], "created_at", gap)
    return statuses.join(starts, ["keyword", "place", "slot"])


def incident_sessions(spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """When each incident began, whether it lasts, and how many posted about it."""
    statuses = _incident_statuses(spark, data_dir, gap)
    # One row per author and slot: a busy place shrinks before anything is sorted or joined.
    authors = statuses.groupBy("keyword", "place", "slot", "user_id").agg(
        F.count(F.lit(1)).alias("posts"), F.max("created_at").alias("last_seen"),
        F.min(F.struct("created_at", "status_id")).alias("first"))
    starts = session_starts(statuses, ["keyword", "place"], "created_at", gap)
    return (authors.join(starts, ["keyword", "place", "slot"]).groupBy(*_INCIDENT)
            .agg(F.max("last_seen").alias("last_seen"), F.sum("posts").alias("posts"),
                 F.count_distinct("user_id").alias("users"), F.min("first").alias("first"))
            .select("keyword", "place", F.col("session_start").alias("first_seen"), "last_seen", "posts", "users",
                    F.col("first.status_id").alias("first_status")))


def first_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """(status_id, alerted_at): the earliest alert on each status."""
    return read_table(spark, data_dir, ALERT_LOG).groupBy("status_id").agg(F.min("alerted_at").alias("alerted_at"))


def incident_alert_delay(spark: SparkSession, data_dir: str, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """How long each incident's first alert took, and how many posts came before it.

    Incidents without any alert stay, with no delay.
    """
    statuses = _with_incidents(_incident_statuses(spark, data_dir, gap), gap)
    statuses = written(statuses.join(first_alerts(spark, data_dir), "status_id", "left"), "alerted_statuses")
    incidents = statuses.groupBy(*_INCIDENT).agg(
        F.count(F.lit(1)).alias("posts"), F.count("alerted_at").alias("alerted"), F.min("alerted_at").alias("first_alert"))
    # Only statuses of incidents with an alert are compared with its time.
    alerts = incidents.where("alerted > 0").select(*_INCIDENT, "first_alert")
    before = (statuses.join(alerts, _INCIDENT).groupBy(*_INCIDENT)
              .agg(F.count(F.when(F.col("received_at") < F.col("first_alert"), 1)).alias("posts_before")))
    delay = (F.unix_micros("first_alert") - F.unix_micros("session_start")) / F.lit(1e6)
    return (incidents.join(before, _INCIDENT, "left")
            .select("keyword", "place", F.col("session_start").alias("first_seen"), "posts", "alerted", "first_alert",
                    delay.alias("delay"), "posts_before"))


def alert_latency_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay from a status's creation, and from its arrival, to its first
    alert, per UTC hour of the alert: counts, exact medians and maximum."""
    statuses = feed_statuses(spark, data_dir, ["created_at", "received_at"])
    # Whole microseconds until the end, so that medians between two delays are exact.
    since = lambda at: F.unix_micros("alerted_at") - F.unix_micros(at)
    seconds = lambda c: (F.col(c) / F.lit(1e6)).alias(c)
    matched = F.col("created_at").isNotNull()
    alerts = written(first_alerts(spark, data_dir).join(statuses, "status_id", "left").select(
        utc_hour("alerted_at").alias("hour"), F.when(matched, since("created_at")).alias("delay"),
        F.when(matched, since("received_at")).alias("service_delay")), "alert_delays")
    hours = alerts.groupBy("hour").agg(
        F.count(F.lit(1)).alias("alerts"), F.count(F.when(F.col("delay").isNull(), 1)).alias("unmatched"),
        F.max("delay").alias("max_delay"))
    median = lambda col: quantiles(alerts, col, [0.5], ["hour"]).select("hour", F.col("value").alias(f"median_{col}"))
    return (hours.join(median("delay"), "hour", "left").join(median("service_delay"), "hour", "left")
            .select("hour", "alerts", "unmatched", seconds("median_delay"), seconds("max_delay"), seconds("median_service_delay")))


#: So many of the training posts' most frequent words are sent to every task.
COMMON_WORDS = 100_000


def live_vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per UTC day, how many of the words in matching English statuses the
    training posts never used, and how many statuses have no known word."""
    statuses = feed_statuses(spark, data_dir, ["lang", "text", "created_at"]).where(
        (F.col("lang") == "en") & F.col("created_at").isNotNull())
    statuses = written(statuses.select("status_id", "text", utc_date("created_at").alias("day")), "daily_statuses")
    hit = keyword_matches(statuses, feed_keywords(spark, data_dir)).select("status_id").distinct()
    index = word_index(spark, data_dir)
    # Frequent words are looked up in place and only counted; no text and no frequent word is shuffled or sorted.
    common = F.broadcast(index.where(F.col("word_id") <= COMMON_WORDS).select("word", F.lit(True).alias("common")))
    words = (statuses.select("status_id", "day", F.explode_outer(T.index_tokens("text")).alias("word"))
             .join(common, "word", "left"))
    rare = index.where(F.col("word_id") > COMMON_WORDS).select("word")
    counted = lambda df, tokens, known: df.select("status_id", "day", tokens.cast("long").alias("tokens"), known.cast("long").alias("known"))
    found = counted(words, F.col("word").isNotNull(), F.col("common").isNotNull()).unionByName(
        counted(words.where("common IS NULL").join(rare, "word"), F.lit(0), F.lit(1)))
    per_status = (found.groupBy("status_id", "day").agg(F.sum("tokens").alias("tokens"), F.sum("known").alias("known"))
                  .join(hit, "status_id", "left_semi"))
    days = per_status.groupBy("day").agg(
        F.count(F.lit(1)).alias("statuses"), F.sum("tokens").alias("tokens"),
        F.sum(F.col("tokens") - F.col("known")).alias("unknown"), F.count(F.when(F.col("known") == 0, 1)).alias("blind"))
    return days.select("day", "statuses", "tokens", "unknown", F.try_divide("unknown", "tokens").alias("unknown_share"), "blind")


# ------------------------------------------- expected-result SQL (DuckDB)

# First deliveries of English statuses with the keywords they match.
_MATCHES = _PARSED_STATUSES + f""", s AS (
  SELECT status_id, arg_min(lang, event_id) AS lang, arg_min(text, event_id) AS text,
         arg_min(created_at, event_id) AS created_at,
         CAST(timezone('UTC', arg_min(received_at, event_id)) AS TIMESTAMP) AS received_at,
         arg_min(location, event_id) AS location, arg_min(user_id, event_id) AS user_id
  FROM p WHERE reason IS NULL GROUP BY status_id),
t AS (SELECT *, list_filter(regexp_split_to_array(lower(text), '[^a-z0-9_]+'), lambda x: x <> '') AS toks,
             lower(regexp_replace(location, '^{_WS_CLASS}+|{_WS_CLASS}+$', '', 'g')) AS place
      FROM s WHERE lang = 'en' AND created_at IS NOT NULL),
kws AS (SELECT DISTINCT lower(url_decode(keyword)) AS keyword,
               list_filter(string_split(lower(url_decode(keyword)), ' '), lambda x: x <> '') AS terms
        FROM tracked_keywords),
m AS (SELECT t.*, kws.keyword FROM t, kws WHERE len(kws.terms) > 0 AND list_has_all(t.toks, kws.terms))
"""

# Matches numbered by incident: one begins after more than an hour's pause.
_INCIDENT_MATCHES = _MATCHES + """, g AS (
  SELECT *, created_at - lag(created_at) OVER w > INTERVAL 1 HOUR AS gap FROM m WHERE place <> ''
  WINDOW w AS (PARTITION BY keyword, place ORDER BY created_at, status_id)),
i AS (SELECT *, count(*) FILTER (WHERE gap) OVER (PARTITION BY keyword, place ORDER BY created_at, status_id) AS incident
      FROM g)
"""

INCIDENT_SESSIONS_SQL = _INCIDENT_MATCHES + """
SELECT keyword, place, min(created_at) AS first_seen, max(created_at) AS last_seen, count(*) AS posts,
       count(DISTINCT user_id) AS users, arg_min(status_id, (created_at, status_id)) AS first_status
FROM i GROUP BY keyword, place, incident
"""

# Each incident with its statuses' first alerts.
INCIDENT_ALERT_DELAY_SQL = _INCIDENT_MATCHES + """,
a AS (SELECT status_id, min(CAST(timezone('UTC', alerted_at) AS TIMESTAMP)) AS alerted_at FROM alert_log GROUP BY status_id),
j AS (SELECT i.*, a.alerted_at, min(a.alerted_at) OVER (PARTITION BY keyword, place, incident) AS first_alert
      FROM i LEFT JOIN a USING (status_id))
SELECT keyword, place, min(created_at) AS first_seen, count(*) AS posts, count(alerted_at) AS alerted, first_alert,
       (epoch_us(first_alert) - epoch_us(min(created_at))) / 1e6 AS delay,
       CASE WHEN first_alert IS NOT NULL THEN count(*) FILTER (WHERE received_at < first_alert) END AS posts_before
FROM j GROUP BY keyword, place, incident, first_alert
"""

# Delays of first alerts per UTC hour of the alert.
ALERT_LATENCY_PROFILE_SQL = _PARSED_STATUSES + """, s AS (
  SELECT status_id, arg_min(created_at, event_id) AS created_at,
         CAST(timezone('UTC', arg_min(received_at, event_id)) AS TIMESTAMP) AS received_at
  FROM p WHERE reason IS NULL GROUP BY status_id),
a AS (SELECT status_id, min(CAST(timezone('UTC', alerted_at) AS TIMESTAMP)) AS alerted_at FROM alert_log GROUP BY status_id),
d AS (SELECT date_trunc('hour', alerted_at) AS hour, epoch_us(alerted_at) - epoch_us(created_at) AS delay,
             CASE WHEN created_at IS NOT NULL THEN epoch_us(alerted_at) - epoch_us(received_at) END AS service
      FROM a LEFT JOIN s USING (status_id))
SELECT hour, count(*) AS alerts, count(*) - count(delay) AS unmatched, quantile_cont(delay, 0.5) / 1e6 AS median_delay,
       max(delay) / 1e6 AS max_delay, quantile_cont(service, 0.5) / 1e6 AS median_service_delay
FROM d GROUP BY hour
"""

# Words of matching statuses that no labelled post has, per UTC day.
LIVE_VOCABULARY_DRIFT_SQL = _MATCHES + f""",
k AS (SELECT DISTINCT unnest({_INDEX_TOKENS}) AS word FROM labelled_posts),
q AS (SELECT DISTINCT status_id, CAST(created_at AS DATE) AS day, text FROM m),
w AS (SELECT status_id, day, unnest({_INDEX_TOKENS}) AS word FROM q),
n AS (SELECT status_id, count(*) AS tokens, count(k.word) AS known FROM w LEFT JOIN k USING (word) GROUP BY status_id)
SELECT day, count(*) AS statuses, coalesce(sum(tokens), 0)::BIGINT AS tokens,
       coalesce(sum(tokens - known), 0)::BIGINT AS unknown,
       CASE WHEN sum(tokens) > 0 THEN sum(tokens - known) / sum(tokens) END AS unknown_share,
       count(*) FILTER (WHERE coalesce(known, 0) = 0) AS blind
FROM q LEFT JOIN n USING (status_id) GROUP BY day
"""


def named_places(texts: DataFrame, names: DataFrame) -> DataFrame:
    """(status_id, place, first_pos) of the places that texts name.

    ``texts`` holds (status_id, tokens) and ``names`` (place, size), a place
    being ``size`` tokens joined by spaces.  A name inside a longer one doesn't
    count.  Names are found by equality: a token that begins names brings their
    sizes, and each size one candidate.
    """
    sizes = names.select(F.substring_index("place", " ", 1).alias("token"), "size").distinct()
    begun = texts.select("status_id", "tokens", F.posexplode("tokens").alias("pos", "token")).join(sizes, "token")
    candidates = begun.where(F.col("pos") + F.col("size") <= F.size("tokens")).select(
        "status_id", "pos", (F.col("pos") + F.col("size")).alias("end"), F.array_join(F.slice("tokens", F.col("pos") + 1, F.col("size")), " ").alias("place"))
    found = candidates.join(names.select("place"), "place")
    earlier = Window.partitionBy("status_id").orderBy("pos", F.desc("end")).rowsBetween(Window.unboundedPreceding, -1)
    outer = found.withColumn("reach", F.max("end").over(earlier)).where(F.col("reach").isNull() | (F.col("reach") < F.col("end")))
    return outer.groupBy("status_id", "place").agg(F.min("pos").cast("int").alias("first_pos"))


def incident_places(spark: SparkSession, data_dir: str, min_users: int = 5) -> DataFrame:
    """Places named in the text of incident statuses that carry no location.

    The names are learned from the feed: what at least ``min_users`` users give
    as their location, up to the first comma.
    """
    statuses = written(feed_statuses(spark, data_dir, ["lang", "text", "location", "coords", "user_id"]), "statuses")
    place = T.regex_tokens(F.substring_index("location", ",", 1))
    names = written(statuses.select(F.array_join(place, " ").alias("place"), F.size(place).alias("size"), "user_id").where("size > 0")
                    .groupBy("place", "size").agg(F.count_distinct("user_id").alias("users")).where(F.col("users") >= min_users), "place_names")
    unplaced = statuses.where((F.col("lang") == "en") & F.col("coords").isNull() & (F.coalesce(T.place_name("location"), F.lit("")) == ""))
    matched = keyword_matches(unplaced, feed_keywords(spark, data_dir)).select("status_id").distinct()
    texts = unplaced.join(matched, "status_id", "left_semi").select("status_id", T.regex_tokens("text").alias("tokens"))
    return named_places(texts, names).join(names, "place").select("status_id", "place", "first_pos", "users")
