"""Status payloads from the filtered live feed.

A payload is one JSON object per row.  It is parsed once into a VARIANT
(``try_parse_json``), and only the fields the jobs use are extracted from it,
so the JSON text is scanned a single time per row and nothing else of the
object is materialised.  Parsing is stateless and therefore identical in
batch and in Structured Streaming; collapsing redeliveries is a separate,
keyed step.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STATUS_COLUMNS = ["status_id", "event_id", "received_at", "created_at", "lang",
                  "user_id", "text", "location", "coords"]

REASON_MALFORMED = "malformed"
REASON_NOTICE = "notice"
REASON_NO_TEXT = "no_text"


def _get(path: str, type_name: str) -> Column:
    return F.expr(f"try_variant_get(_v, '{path}', '{type_name}')")


def _typed(path: str, type_name: str, json_type: str) -> Column:
    """The value at ``path`` if its own JSON type matches ``json_type``; no
    number is taken from a string, and no text from a number."""
    return F.when(F.expr(f"schema_of_variant(try_variant_get(_v, '{path}', 'variant'))").rlike(f"^{json_type}$"),
                  _get(path, type_name))


def _pair(arr: Column) -> Column:
    """The array when it holds exactly two non-NULL numbers, else NULL."""
    return F.when((F.size(arr) == 2) & F.get(arr, 0).isNotNull() & F.get(arr, 1).isNotNull(), arr)


def parse_status_payloads(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse every payload; accepted rows have ``reason`` NULL.

    Output columns: event_id, received_at, payload, reason, and the typed
    status fields (status_id, created_at, lang, user_id, text, location,
    coords).  ``reason`` is 'malformed' for anything that is not one valid
    JSON object, 'notice' for limit/delete notices without text, and
    'no_text' for other objects without a usable text.
    """
    # An object may repeat a key; the last value counts.
    raw.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    payload = F.col(payload_col)
    # The parser ignores what follows a value, so the payload is read as the
    # first element of an array that must go on with the end mark.
    v = raw.withColumn("_a", F.expr(f"try_parse_json('[' || {payload_col} || ',\"~end~\"]')")).withColumn(
        "_v", F.expr("CASE WHEN try_variant_get(_a, '$[1]', 'string') = '~end~' THEN try_variant_get(_a, '$[0]', 'variant') END"))
    is_object = F.col("_v").isNotNull() & payload.rlike(r"^\s*\{")
    numbers = r"ARRAY<(BIGINT|DOUBLE|DECIMAL.*)>"
    # Values used more than once below are columns of their own, so that each is taken from the object once.
    v = v.withColumns({
        "_text": F.coalesce(_typed("$.extended_tweet.full_text", "string", "STRING"), _typed("$.text", "string", "STRING")),
        "_number": _typed("$.id", "decimal(38,9)", "(BIGINT|DOUBLE|DECIMAL.*)"),
        "_point": _typed("$.geo.coordinates", "array<double>", numbers),
        "_inner_point": _typed("$.geo.coordinates.coordinates", "array<double>", numbers)})
    # Any number without a fraction is an id, however it is written.
    v = v.withColumn("_id", F.when(F.col("_number") == F.floor("_number"), _get("$.id", "bigint")))
    text, status_id = F.col("_text"), F.col("_id")
    notice = _get("$.limit", "variant").isNotNull() | _get("$.delete", "variant").isNotNull()
    reason = (F.when(~is_object, F.lit(REASON_MALFORMED))
              .when(text.isNull() & notice, F.lit(REASON_NOTICE))
              .when(text.isNull() | status_id.isNull(), F.lit(REASON_NO_TEXT)))
    location = _get("$.user.location", "string")
    coords = F.coalesce(_pair(F.col("_point")), _pair(F.col("_inner_point")))
    # 'Fri May 01 00:02:35 +0000 2026': drop the weekday; the offset is
    # parsed, so the instant does not depend on the session time zone.
    created_at = F.expr("try_to_timestamp(substr(try_variant_get(_v, '$.created_at', 'string'), 5),"
                        " 'MMM dd HH:mm:ss Z yyyy')")
    fields = F.struct(
        reason.alias("reason"),
        status_id.alias("status_id"),
        created_at.alias("created_at"),
        _get("$.lang", "string").alias("lang"),
        _get("$.user.id", "bigint").alias("user_id"),
        text.alias("text"),
        F.nullif(location, F.lit("")).alias("location"),
        coords.alias("coords"),
    )
    # The one-element generator is a barrier for the optimizer: filters on
    # the parsed fields stay above it instead of being pushed down into the
    # scan with the JSON parse repeated once per referenced field.
    return v.select("event_id", "received_at", payload_col, F.inline(F.array(fields)))


def accepted_deliveries(parsed: DataFrame) -> DataFrame:
    """Every delivery of an accepted status (redeliveries included)."""
    return parsed.where(F.col("reason").isNull())


def status_rejects(parsed: DataFrame) -> DataFrame:
    """One row per rejected delivery: event_id, reason and the payload as is."""
    return parsed.where(F.col("reason").isNotNull()).select("event_id", "reason", "payload")


def first_deliveries(deliveries: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Collapse redeliveries: one row per status_id, from its lowest event_id.

    A keyed aggregation with ``min_by``: partial aggregation runs before the
    shuffle on status_id, and ids are unique per status, so no key is hot.
    ``columns`` limits the carried fields to those a job needs, which keeps
    the shuffle narrow.
    """
    wanted = STATUS_COLUMNS if columns is None else columns
    payload_cols = [c for c in STATUS_COLUMNS if c in wanted and c not in ("status_id", "event_id")]
    best = F.min_by(F.struct(*[F.col(c) for c in payload_cols]), F.col("event_id"))
    agg = (deliveries.groupBy("status_id")
           .agg(F.min("event_id").alias("event_id"), best.alias("_s")))
    return agg.select("status_id", "event_id", *[F.col(f"_s.{c}").alias(c) for c in payload_cols])


def ingest_statuses(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """The typed status table: accepted statuses, one per status_id (only
    ``columns`` when given; status_id and event_id are always kept)."""
    out = first_deliveries(accepted_deliveries(parse_status_payloads(raw)), columns)
    keep = [c for c in STATUS_COLUMNS if c in out.columns]
    return out.select(*keep)


def redeliveries(raw: DataFrame) -> DataFrame:
    """Accepted statuses delivered two or more times, with their deliveries.

    Payloads are compared by their SHA-256 digests, so none is shuffled.
    """
    acc = accepted_deliveries(parse_status_payloads(raw))
    return (acc.select("status_id", "event_id", F.sha2("payload", 256).alias("payload")).groupBy("status_id")
            .agg(F.count(F.lit(1)).alias("deliveries"),
                 F.min("event_id").alias("first_event"),
                 F.max("event_id").alias("last_event"),
                 (F.min("payload") == F.max("payload")).alias("identical"))
            .where(F.col("deliveries") >= 2))
