"""The message log as one string map per message, plus its quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext


def parse_rows(raw: DataFrame) -> DataFrame:
    """Every row with its body decoded into ``fields``; copies of a message are kept.

    ``readable`` is false (and ``fields`` NULL) for NULL, empty, invalid or
    non-object bodies.
    """
    return jsontext.with_parsed_object(raw, "fields_json", "fields").withColumn("readable", F.col("fields").isNotNull())


def one_per_message(rows: DataFrame) -> DataFrame:
    """Drop copies of a ``msg_id``. Call it after the columns are worked out, so that bodies nobody asks for aren't shuffled."""
    return rows.dropDuplicates(["msg_id"])


def read_events(raw: DataFrame) -> DataFrame:
    """One row per distinct ``msg_id`` with its body as a string map."""
    return one_per_message(parse_rows(raw).select("msg_id", "stream", "arrival_ts", "seq", "fields", "readable"))


def readable_events(raw: DataFrame) -> DataFrame:
    return read_events(raw).filter("readable").drop("readable")


def quarantine(raw: DataFrame) -> DataFrame:
    """Unreadable bodies with their text and the reason they cannot be read."""
    reason = jsontext.unreadable_reason(F.col("fields_json"))
    bad = parse_rows(raw).filter(~F.col("readable")).withColumn("reason", reason)
    return one_per_message(bad.select("msg_id", "stream", "arrival_ts", "seq", "fields_json", "reason"))


def quarantine_report(raw: DataFrame) -> DataFrame:
    return (
        quarantine(raw)
        .groupBy(F.to_date("arrival_ts").alias("day"), "reason")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def lookup_messages(ids: DataFrame, raw: DataFrame, id_col: str = "original_id") -> DataFrame:
    """Fetch log messages by exact id; ids that are gone give ``found`` false and NULLs.

    Only messages that are asked for are kept before copies are dropped, so
    the rest of the log is neither shuffled nor sorted with its bodies.
    """
    wanted = ids.select(F.col(id_col).alias("msg_id")).distinct()
    log = one_per_message(raw.join(wanted, "msg_id", "left_semi")).select(
        F.col("msg_id").alias("_mid"), "arrival_ts", "stream", "fields_json"
    )
    joined = ids.join(log, ids[id_col] == log["_mid"], "left")
    return joined.withColumn("found", F.col("_mid").isNotNull()).drop("_mid")


# Reference SQL (DuckDB, tables as views): dead letters looked up in the log by id.
LOOKUP_MESSAGES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, arrival_ts, stream, fields_json FROM raw_messages)
SELECT d.dlq_id, d.original_id, m.msg_id IS NOT NULL AS found, m.arrival_ts, m.stream, m.fields_json
FROM dead_letters d LEFT JOIN m ON m.msg_id = d.original_id
"""
