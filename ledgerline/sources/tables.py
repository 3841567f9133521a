"""Declared schemas of the service's tables and a loader that never infers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from ..session import ensure_utc


def _schema(*cols) -> StructType:
    types = {"s": StringType(), "t": TimestampType(), "l": LongType()}
    return StructType([StructField(n, types[t], True) for n, t in cols])


SCHEMAS: dict[str, StructType] = {
    "raw_messages": _schema(("msg_id", "s"), ("stream", "s"), ("arrival_ts", "t"), ("seq", "l"), ("fields_json", "s")),
    "deliveries": _schema(("delivery_id", "l"), ("msg_id", "s"), ("consumer", "s"), ("delivered_at", "t"), ("acked_at", "t")),
    "attempts": _schema(
        ("attempt_id", "l"), ("msg_id", "s"), ("worker", "s"), ("started_at", "t"), ("finished_at", "t"),
        ("error_type", "s"), ("error_message", "s"),
    ),
    "dead_letters": _schema(
        ("dlq_id", "s"), ("original_stream", "s"), ("original_id", "s"), ("event_data", "s"),
        ("error_message", "s"), ("retry_count", "s"), ("dead_lettered_at", "s"),
    ),
    "dlq_replays": _schema(
        ("request_id", "l"), ("dlq_id", "s"), ("requested_at", "t"), ("target_stream", "s"), ("requested_by", "s"),
    ),
    "fingerprint_releases": _schema(("release_id", "l"), ("fingerprint", "s"), ("released_at", "t"), ("reason", "s")),
    "log_writes": _schema(("write_id", "l"), ("msg_id", "s"), ("arrival_ts", "t"), ("written_at", "t")),
    "worker_events": _schema(("worker", "s"), ("ts", "t"), ("action", "s"), ("host", "s"), ("pid", "l")),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table of ``data_dir`` (``<name>.parquet``) with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def distinct_by(df: DataFrame, key: str) -> DataFrame:
    """Rows that repeat a key are copies; keep one. One shuffle on the key, no skew."""
    return df.dropDuplicates([key])


def messages(spark, data_dir):
    return distinct_by(load(spark, data_dir, "raw_messages"), "msg_id")


def deliveries(spark, data_dir):
    return distinct_by(load(spark, data_dir, "deliveries"), "delivery_id")


def attempts(spark, data_dir):
    return distinct_by(load(spark, data_dir, "attempts"), "attempt_id")
