"""Follow content through failures: what deduplication lost, which dead letters are missing or came back."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import jsontext, rules
from ..functions.timegrid import parse_instant
from . import dlq


def next_after(asked: DataFrame, events: DataFrame, key: str, time: str, order: str, name: str) -> DataFrame:
    """Add the earliest event of the same ``key`` after each row's ``time`` as a struct, NULL if there is none.

    Events at the same instant come by ``order``. A key's timeline is cut into days,
    so a key that makes up much of the table is spread over many tasks; where a
    day has no later event, the first one of the next day that has any is taken.
    """
    event = F.struct(time, order, *[c for c in events.columns if c not in (key, time, order)])
    rows = events.filter(F.col(time).isNotNull()).select(key, time, order, event.alias(name), F.lit(None).cast(asked.select(F.struct("*")).schema[0].dataType).alias("_row"))
    rows = rows.unionByName(asked.select(key, time, F.struct("*").alias("_row")), allowMissingColumns=True).withColumn("_day", F.to_date(time))
    # walking back in time, the last event passed is the next one; at one instant rows come before events
    back = Window.partitionBy(key, "_day").orderBy(F.desc(time), F.col("_row").isNull(), F.desc(order))
    rows = rows.withColumn("_next", F.last(name, ignorenulls=True).over(back.rowsBetween(Window.unboundedPreceding, 0)))
    days = rows.groupBy(key, "_day").agg(F.min(name).alias("_first"))
    later = Window.partitionBy(key).orderBy(F.desc("_day")).rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "_day", F.last("_first", ignorenulls=True).over(later).alias("_later"))
    found = rows.filter(F.col("_row").isNotNull()).select(key, "_day", "_row", "_next").join(days, [key, "_day"])
    return found.select("_row.*", F.coalesce("_next", "_later").alias(name))


def replay_recurrence(dead_letters: DataFrame, replays: DataFrame) -> DataFrame:
    """Per replayed dead letter, the next dead letter of the same content after the replay, if any."""
    content = jsontext.fingerprint(dlq.replay_fields(F.col("event_data")))
    entries = dead_letters.select(content.alias("fingerprint"), parse_instant(F.col("dead_lettered_at")).alias("at"), "dlq_id", "error_message")
    replayed = dlq.replay_dead_letters(dead_letters, replays).join(dead_letters.select("dlq_id", "error_message"), "dlq_id")
    replayed = replayed.select("fingerprint", F.col("arrival_ts").alias("at"), F.col("dlq_id").alias("replayed"), F.col("error_message").alias("failed"))
    out = next_after(replayed, entries, "fingerprint", "at", "dlq_id", "next")
    return out.select(
        F.col("replayed").alias("dlq_id"), "fingerprint", F.col("at").alias("replayed_at"), F.col("next").isNotNull().alias("returned"),
        F.col("next.dlq_id").alias("next_dlq_id"), F.col("next.error_message").alias("next_error_message"),
        (F.col("next.error_message") == F.col("failed")).alias("same_error"),
    )


def failed_for_good(attempts: DataFrame, max_retries: int = rules.MAX_RETRIES) -> DataFrame:
    """Messages with so many failed attempts that they were dead-lettered."""
    failed = attempts.filter(F.col("error_type").isNotNull()).groupBy("msg_id").agg(F.count(F.lit(1)).alias("_failed"))
    return failed.filter(F.col("_failed") >= max_retries).select("msg_id")


def lost_content_audit(ledger: DataFrame, attempts: DataFrame) -> DataFrame:
    """Kept copies that failed for good after later copies had been skipped in their favour.

    ``ledger`` needs the duplicate rule's columns (the wide ledger). ``recovered_by``
    is the next kept copy of the content that didn't fail for good. A content is kept at
    most once per claim lifetime, so following its kept copies stays small however
    often the content is sent.
    """
    lost = failed_for_good(attempts).withColumn("_lost", F.lit(True))
    kept = ledger.filter(~F.col("duplicate")).select("fingerprint", "arrival_ts", "seq", "msg_id", "claimed_at", "outcome")
    kept = kept.join(lost, "msg_id", "left").withColumn("_lost", F.coalesce("_lost", F.lit(False)) & (F.col("outcome") == "processed"))
    back = Window.partitionBy("fingerprint").orderBy(F.desc("arrival_ts"), F.desc("seq")).rowsBetween(Window.unboundedPreceding, -1)
    kept = kept.withColumn("recovered_by", F.last(F.when(~F.col("_lost"), F.col("msg_id")), ignorenulls=True).over(back))
    suppressed = ledger.filter("duplicate").groupBy(F.col("claim_id").alias("msg_id")).agg(
        F.count(F.lit(1)).alias("suppressed"), F.max("arrival_ts").alias("last_suppressed_at")
    )
    return kept.filter("_lost").join(suppressed, "msg_id").select(
        "msg_id", "fingerprint", "claimed_at", "suppressed", "last_suppressed_at", "recovered_by"
    )


def reconcile_dead_letters(owed: DataFrame, stored: DataFrame) -> DataFrame:
    """Dead letters that failures should have produced beside those stored, by original message."""
    entries = stored.groupBy("original_id").agg(F.count(F.lit(1)).alias("stored_entries"))
    owed = owed.select("original_id", "error_type", "retry_count", F.lit(True).alias("_owed"))
    out = owed.join(entries, "original_id", "full").withColumn("stored_entries", F.coalesce("stored_entries", F.lit(0).cast("long")))
    status: Column = (
        F.when(F.col("_owed").isNull(), F.lit("unexpected")).when(F.col("stored_entries") > 0, F.lit("matched")).otherwise(F.lit("missing"))
    )
    return out.select("original_id", status.alias("status"), "stored_entries", "error_type", "retry_count")


def missing_dead_letters(owed: DataFrame, stored: DataFrame) -> DataFrame:
    """Owed dead letters of messages without any stored entry."""
    return owed.join(stored.select("original_id").distinct(), "original_id", "left_anti")


def release_effect(new: DataFrame, released: DataFrame, unreleased: DataFrame) -> DataFrame:
    """Replayed messages that are no duplicates only because their content was released first.

    ``new`` are the replayed messages, ``released`` and ``unreleased`` the ledger rows
    of the same messages routed with and without releases.
    """
    accepted = released.filter(F.col("outcome") != "duplicate").select(F.col("msg_id").alias("new_msg_id"), "outcome")
    refused = unreleased.filter(F.col("outcome") == "duplicate").select(F.col("msg_id").alias("new_msg_id"), "claimed_at", "expires_at")
    return new.join(accepted, "new_msg_id").join(refused, "new_msg_id").select(
        "dlq_id", "request_id", "fingerprint", F.col("arrival_ts").alias("replayed_at"), "outcome", "claimed_at", "expires_at"
    )
