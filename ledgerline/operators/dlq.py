"""The dead-letter queue: stored entries, tombstones written by replays, listing and replay.

Stored entries are never edited: a replay request acts as a tombstone, so
the current queue is an anti-join of entries against requests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsontext
from ..functions.ranking import attach_scalars, top_k
from ..functions.timegrid import parse_instant


def retry_count_value(text) -> F.Column:
    """Integer value of text made only of ASCII digits, else NULL; so are numbers that no integer column can hold."""
    return F.when(text.rlike(r"^[0-9]+\z"), text.try_cast("int"))


def typed(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.withColumn("retry_count", retry_count_value(F.col("retry_count"))).withColumn(
        "dead_lettered_at", parse_instant(F.col("dead_lettered_at"))
    )


DLQ_COLUMNS = [
    "dlq_id", "original_stream", "original_id", "event_data", "error_message", "retry_count", "dead_lettered_at",
]


def current_dead_letters(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    gone = replays.select("dlq_id").distinct()
    return typed(dead_letters.join(gone, "dlq_id", "left_anti")).select(*DLQ_COLUMNS)


def id_order(dlq_id) -> list:
    """``<ms>-<n>`` ids ordered as two integers."""
    parts = F.split(dlq_id, "-", 2)
    return [F.try_element_at(parts, F.lit(1)).try_cast("long"), F.try_element_at(parts, F.lit(2)).try_cast("long"), dlq_id]


def list_dead_letters(current: DataFrame, n: int = 100) -> DataFrame:
    """The oldest ``n`` entries still queued, with the event decoded where possible."""
    order = id_order(F.col("dlq_id"))
    head = top_k(current, order, n, "position")
    head = head.withColumn("event", jsontext.parse_object(F.col("event_data")))
    return head.select(
        "position", "dlq_id", "original_stream", "original_id", "error_message", "retry_count", "dead_lettered_at",
        "event_data", "event",
    )


def dead_letter_count(current: DataFrame) -> DataFrame:
    return current.agg(F.count(F.lit(1)).alias("entries"))


def event_metric_type(event_data) -> F.Column:
    m = jsontext.parse_object(event_data)
    return F.coalesce(m["event_type"], m["type"], F.lit("unknown"))


def dead_lettered_counts(dead_letters: DataFrame) -> DataFrame:
    return dead_letters.groupBy(event_metric_type(F.col("event_data")).alias("metric_type")).agg(
        F.count(F.lit(1)).alias("count")
    )


def _requests(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    """Every request with its status; the earliest request of a known entry replays it."""
    known = dead_letters.select("dlq_id", "original_stream", "event_data")
    r = replays.join(known, "dlq_id", "left").withColumn("_known", F.col("event_data").isNotNull())
    w = Window.partitionBy("dlq_id").orderBy("requested_at", "request_id")
    r = r.withColumn("_rank", F.row_number().over(w))
    status = (
        F.when(~F.col("_known"), F.lit("not_found"))
        .when(F.col("_rank") == 1, F.lit("replayed"))
        .otherwise(F.lit("already_replayed"))
    )
    stream = F.coalesce(
        F.col("target_stream"), F.when(F.col("original_stream") != "", F.col("original_stream")), F.lit("events")
    )
    r = r.withColumn("status", status)
    return r.withColumn("resolved_stream", F.when(F.col("status") == "replayed", stream))


def replay_audit(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    return _requests(dead_letters, replays).select("request_id", "dlq_id", "requested_by", "status", "resolved_stream")


def replay_fields(event_data) -> F.Column:
    """Decoded event when it is a JSON object, else the single pair raw -> text."""
    return F.coalesce(jsontext.parse_object(event_data), F.create_map(F.lit("raw"), event_data))


def replay_dead_letters(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    """New log messages for replayed entries, stable across reruns, with the fingerprint to release."""
    r = _requests(dead_letters, replays).filter(F.col("status") == "replayed")
    fields = replay_fields(F.col("event_data"))
    out = r.select(
        "dlq_id", "request_id",
        F.concat(F.unix_millis("requested_at").cast("string"), F.lit("-r"), F.col("request_id").cast("string")).alias(
            "new_msg_id"
        ),
        F.col("resolved_stream").alias("target_stream"),
        F.col("requested_at").alias("arrival_ts"),
        fields.alias("fields"),
    )
    return out.withColumn("fingerprint", jsontext.fingerprint(F.col("fields")))


def dlq_hourly(dead_letters: DataFrame) -> DataFrame:
    return typed(dead_letters).groupBy(F.date_trunc("hour", "dead_lettered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("entries")
    )


def response_tier(entries) -> F.Column:
    """Documented response tier for an hourly dead-letter volume."""
    return F.when(entries < 5, F.lit("monitor")).when(entries <= 20, F.lit("investigate")).otherwise(F.lit("incident"))


def dlq_hourly_tier(dead_letters: DataFrame) -> DataFrame:
    per_hour = dlq_hourly(dead_letters).filter(F.col("hour").isNotNull())
    bounds = per_hour.agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    grid = bounds.select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    out = grid.join(per_hour, "hour", "left").withColumn("entries", F.coalesce("entries", F.lit(0)).cast("long"))
    return out.withColumn("tier", response_tier(F.col("entries"))).select("hour", "entries", "tier")


def dlq_age_report(current: DataFrame, dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    as_of = attach_scalars(
        typed(dead_letters).agg(F.max("dead_lettered_at").alias("a")), replays.agg(F.max("requested_at").alias("b"))
    ).select(F.greatest("a", "b").alias("as_of"))
    d = attach_scalars(current, as_of)
    age = F.unix_micros("as_of") - F.unix_micros("dead_lettered_at")
    hour = 3600 * 1_000_000
    bucket = (
        F.when(age < hour, F.lit("lt_1h")).when(age < 24 * hour, F.lit("1h_24h")).when(age < 7 * 24 * hour, F.lit("1d_7d"))
        .otherwise(F.lit("ge_7d"))
    )
    return d.groupBy("error_message", bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("entries"), F.min("dead_lettered_at").alias("oldest")
    )


def dlq_error_breakdown(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    named = replays.select("dlq_id").distinct().withColumn("_replayed", F.lit(1))
    d = dead_letters.join(named, "dlq_id", "left")
    return d.groupBy("original_stream", "error_message").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct(F.when(F.col("original_id") != "", F.col("original_id"))).alias("originals"),
        F.sum(F.coalesce("_replayed", F.lit(0))).cast("long").alias("replayed"),
        F.max(retry_count_value(F.col("retry_count"))).alias("max_retry_count"),
    )


# Reference SQL (DuckDB, tables as views) for the dead-letter reports.
CURRENT_DEAD_LETTERS_SQL = """
SELECT dlq_id, original_stream, original_id, event_data, error_message,
       CASE WHEN regexp_full_match(retry_count, '[0-9]+') THEN TRY_CAST(retry_count AS INTEGER) END AS retry_count,
       CAST(dead_lettered_at AS TIMESTAMPTZ) AS dead_lettered_at
FROM dead_letters
WHERE dlq_id NOT IN (SELECT dlq_id FROM dlq_replays)
"""

DEAD_LETTER_COUNT_SQL = """
SELECT count(*) AS entries FROM dead_letters WHERE dlq_id NOT IN (SELECT dlq_id FROM dlq_replays)
"""

REPLAY_AUDIT_SQL = """
WITH r AS (
  SELECT r.*, d.original_stream, d.dlq_id IS NOT NULL AS known,
         row_number() OVER (PARTITION BY r.dlq_id ORDER BY r.requested_at, r.request_id) AS k
  FROM dlq_replays r LEFT JOIN dead_letters d USING (dlq_id)
)
SELECT request_id, dlq_id, requested_by,
       CASE WHEN NOT known THEN 'not_found' WHEN k = 1 THEN 'replayed' ELSE 'already_replayed' END AS status,
       CASE WHEN known AND k = 1 THEN coalesce(target_stream, nullif(original_stream, ''), 'events') END
         AS resolved_stream
FROM r
"""

DLQ_ERROR_BREAKDOWN_SQL = """
SELECT original_stream, error_message, count(*) AS entries,
       count(DISTINCT nullif(original_id, '')) AS originals,
       count(*) FILTER (WHERE dlq_id IN (SELECT dlq_id FROM dlq_replays)) AS replayed,
       max(CASE WHEN regexp_full_match(retry_count, '[0-9]+') THEN TRY_CAST(retry_count AS INTEGER) END)
         AS max_retry_count
FROM dead_letters GROUP BY 1, 2
"""

DLQ_HOURLY_TIER_SQL = """
WITH h AS (
  SELECT time_bucket(INTERVAL 1 HOUR, CAST(dead_lettered_at AS TIMESTAMPTZ)) AS hour, count(*) AS entries
  FROM dead_letters GROUP BY 1
),
g AS (
  SELECT unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM h
)
SELECT g.hour, coalesce(h.entries, 0) AS entries,
       CASE WHEN coalesce(h.entries, 0) < 5 THEN 'monitor'
            WHEN coalesce(h.entries, 0) <= 20 THEN 'investigate' ELSE 'incident' END AS tier
FROM g LEFT JOIN h USING (hour)
"""
