"""How late the rows of a log are written, measured against the event time that a stream has reached."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import seconds_between


def lateness_report(writes: DataFrame) -> DataFrame:
    """Per hour of first writes: messages, the event-time limit, late messages and the lateness to allow.

    The limit of an hour is the latest arrival in all hours before it, and a
    message that arrived earlier is late. ``needed_lateness_seconds`` is the
    smallest allowance that would have lost no message so far. Only the first write of
    a message counts, by (written_at, write_id). Windows run over hours, never over
    rows, and the table of hours that rows are compared with grows with the period alone.
    """
    first = writes.groupBy("msg_id").agg(F.min(F.struct("written_at", "write_id", "arrival_ts")).alias("w"))
    first = first.select(F.date_trunc("hour", "w.written_at").alias("batch_hour"), F.col("w.arrival_ts").alias("arrival_ts"))
    hours = first.groupBy("batch_hour").agg(
        F.count(F.lit(1)).alias("messages"), F.max("arrival_ts").alias("_latest"), F.min("arrival_ts").alias("_earliest")
    )
    order = Window.orderBy("batch_hour")
    limit = F.max("_latest").over(order.rowsBetween(Window.unboundedPreceding, -1))
    hours = hours.withColumn("event_time_limit", limit)
    behind = F.greatest(seconds_between(F.col("event_time_limit"), F.col("_earliest")), F.lit(0.0))
    hours = hours.withColumn("max_behind_seconds", F.coalesce(behind, F.lit(0.0)))
    hours = hours.withColumn("needed_lateness_seconds", F.max("max_behind_seconds").over(order.rowsBetween(Window.unboundedPreceding, 0)))
    limits = hours.filter("max_behind_seconds > 0").select("batch_hour", "event_time_limit")
    late = first.join(F.broadcast(limits), "batch_hour").filter(F.col("arrival_ts") < F.col("event_time_limit"))
    late = late.groupBy("batch_hour").agg(F.count(F.lit(1)).alias("late"))
    return hours.join(late, "batch_hour", "left").fillna(0, ["late"]).select(
        "batch_hour", "messages", "event_time_limit", "late", "max_behind_seconds", "needed_lateness_seconds"
    )
