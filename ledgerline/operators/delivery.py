"""Deliveries and acknowledgements: pending work, redeliveries, throughput, latency.

Every aggregation here is keyed by msg_id, consumer or a time bucket; the
per-message reductions (latest delivery, earliest acknowledgement) are
``min``/``max`` of structs, so they are partial aggregations with no
per-key sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.ranking import global_row_number
from ..functions.timegrid import seconds_between


def _count_if(cond):
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def per_message(deliveries: DataFrame) -> DataFrame:
    """One row per msg_id: delivery count, consumers, ack state, latest delivery, deciding ack."""
    acked = F.col("acked_at").isNotNull()
    return deliveries.groupBy("msg_id").agg(
        F.count(F.lit(1)).cast("int").alias("deliveries"),
        F.count_distinct("consumer").alias("consumers"),
        F.max(acked).alias("any_acked"),
        F.max(F.struct("delivered_at", "delivery_id", "consumer")).alias("latest"),
        F.min(F.when(acked, F.struct("acked_at", "delivery_id", "delivered_at"))).alias("first_ack"),
        F.min("delivered_at").alias("first_delivered_at"),
    )


def pending(deliveries: DataFrame) -> DataFrame:
    """Messages delivered at least once and never acknowledged."""
    pm = per_message(deliveries).filter(~F.col("any_acked"))
    return pm.select(
        "msg_id", F.col("latest.consumer").alias("consumer"), F.col("latest.delivered_at").alias("last_delivered_at")
    )


def recover_pending(deliveries: DataFrame, messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending messages in log order with their routing outcome; ids that are gone are listed too.

    Positions are numbered block-wise by arrival day, so no single task
    ranks the whole list.
    """
    msgs = messages.select("msg_id", "arrival_ts", "seq")
    out = pending(deliveries).join(msgs, "msg_id", "left").withColumn("found", F.col("arrival_ts").isNotNull())
    out = out.join(ledger.select("msg_id", "outcome"), "msg_id", "left")
    block = F.coalesce(F.to_date("arrival_ts"), F.lit("9999-12-31").cast("date"))
    order = [F.col("arrival_ts").asc_nulls_last(), F.col("seq").asc_nulls_last(), F.col("msg_id")]
    out = global_row_number(out, block, order, "position")
    return out.select("position", "msg_id", "consumer", "last_delivered_at", "found", "outcome")


def pending_at_starts(worker_events: DataFrame, deliveries: DataFrame, worker: str | None = None, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Messages that each worker had taken but not acknowledged whenever it started: worker, started_at, msg_id, delivered_at.

    A delivery holds its message from the next instant on until the message is
    delivered again or one of its deliveries so far is acknowledged. So every
    delivery is one interval, and a start finds those of its own worker that it
    falls into. Each worker's start times travel as one sorted list, which is
    broadcast only when all lists together hold at most ``broadcast_limit`` starts.
    """
    starts = worker_events.filter(F.col("action") == "start").select("worker", "ts").distinct()
    if worker is not None:
        starts = starts.filter(F.col("worker") == worker)
    lists = starts.groupBy("worker").agg(F.array_sort(F.collect_list("ts")).alias("_starts"))
    if starts.count() <= broadcast_limit:
        lists = F.broadcast(lists)
    history = Window.partitionBy("msg_id").orderBy("delivered_at", "delivery_id")
    held = deliveries.select(
        "msg_id", F.col("consumer").alias("worker"), "delivered_at", F.lead("delivered_at").over(history).alias("_next"),
        F.min("acked_at").over(history.rowsBetween(Window.unboundedPreceding, 0)).alias("_acked"),
    )

    def pending(start):
        again, done = start > F.col("_next"), start >= F.col("_acked")
        return (start > F.col("delivered_at")) & ~F.coalesce(again, F.lit(False)) & ~F.coalesce(done, F.lit(False))

    found = held.join(lists, "worker").withColumn("started_at", F.explode(F.filter("_starts", pending)))
    return found.select("worker", "started_at", "msg_id", "delivered_at")


def restart_recovery(pending: DataFrame, messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Pending messages of every start in log order with their outcome; ids that are gone from the log have no position."""
    known = messages.join(pending.select("msg_id").distinct(), "msg_id", "left_semi").select("msg_id", "arrival_ts", "seq")
    out = pending.join(known, "msg_id", "left").withColumn("found", F.col("arrival_ts").isNotNull())
    out = out.join(ledger.select("msg_id", "outcome"), "msg_id", "left")
    block = F.coalesce(F.to_date("arrival_ts"), F.lit("9999-12-31").cast("date"))
    order = [F.col("arrival_ts").asc_nulls_last(), F.col("seq"), F.col("msg_id")]
    out = global_row_number(out, block, order, "position", within=("worker", "started_at"))
    position = F.when(F.col("found"), F.col("position")).alias("position")
    return out.select("worker", "started_at", "msg_id", "delivered_at", "found", "outcome", position)


def unfinished(messages: DataFrame, deliveries: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """Messages that still need work: never acknowledged, or the original of a dead letter in the queue."""
    acked = deliveries.filter(F.col("acked_at").isNotNull()).select("msg_id", F.lit(True).alias("_acked")).distinct()
    dead = dead_letters.select(F.col("original_id").alias("msg_id"), F.lit(True).alias("_dead")).distinct()
    ids = messages.select("msg_id", "stream", "arrival_ts", "seq").dropDuplicates(["msg_id"])
    found = ids.join(acked, "msg_id", "left").join(dead, "msg_id", "left").select(
        "msg_id", "stream", "arrival_ts", "seq", F.col("_acked").isNull().alias("unacknowledged"), F.col("_dead").isNotNull().alias("dead_lettered")
    )
    return found.filter("unacknowledged OR dead_lettered")


def pending_by_consumer(recovered: DataFrame) -> DataFrame:
    return recovered.groupBy("consumer").agg(
        F.count(F.lit(1)).alias("pending"), F.min("last_delivered_at").alias("oldest_delivered_at")
    )


def redelivery_stats(deliveries: DataFrame) -> DataFrame:
    pm = per_message(deliveries)
    return pm.groupBy("deliveries").agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(F.col("consumers") >= 2).alias("handed_over"),
        _count_if(F.col("any_acked")).alias("acked"),
    )


def consumer_throughput(deliveries: DataFrame) -> DataFrame:
    acked = F.col("acked_at").isNotNull()
    ack_s = F.when(acked, seconds_between(F.col("acked_at"), F.col("delivered_at")))
    return deliveries.groupBy("consumer", F.date_trunc("hour", "delivered_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("deliveries"), _count_if(acked).alias("acked"), F.avg(ack_s).alias("mean_ack_seconds")
    )


def processing_latency(ledger: DataFrame, deliveries: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Processed messages with the latency of their deciding delivery.

    The deciding delivery is the one with the earliest ``acked_at`` (ties:
    smaller delivery_id); latency = acked_at - delivered_at in seconds. ``keep``
    names more columns of the ledger to return.
    """
    acks = per_message(deliveries).filter(F.col("first_ack").isNotNull()).select(
        "msg_id", F.col("first_ack.acked_at").alias("acked_at"), F.col("first_ack.delivered_at").alias("delivered_at")
    )
    done = ledger.filter(F.col("outcome") == "processed").select("msg_id", "metric_type", "arrival_ts", *keep)
    out = done.join(acks, "msg_id")
    return out.withColumn("latency", seconds_between(F.col("acked_at"), F.col("delivered_at")))


def end_to_end_latency(ledger: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Any routed message with an acknowledgement: earliest acked_at - arrival_ts, in seconds."""
    acks = deliveries.filter(F.col("acked_at").isNotNull()).groupBy("msg_id").agg(F.min("acked_at").alias("acked_at"))
    out = ledger.select("msg_id", "metric_type", "arrival_ts").join(acks, "msg_id")
    return out.withColumn("latency", seconds_between(F.col("acked_at"), F.col("arrival_ts")))


# Reference SQL (DuckDB, tables as views) for the delivery reports.
REDELIVERY_STATS_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
m AS (
  SELECT msg_id, count(*) AS n, count(DISTINCT consumer) AS consumers, bool_or(acked_at IS NOT NULL) AS acked
  FROM d GROUP BY msg_id
)
SELECT CAST(n AS INTEGER) AS deliveries, count(*) AS messages,
       count(*) FILTER (WHERE consumers >= 2) AS handed_over, count(*) FILTER (WHERE acked) AS acked
FROM m GROUP BY n
"""

CONSUMER_THROUGHPUT_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries)
SELECT consumer, time_bucket(INTERVAL 1 HOUR, delivered_at) AS hour, count(*) AS deliveries,
       count(acked_at) AS acked,
       avg(epoch_us(acked_at) - epoch_us(delivered_at)) / 1e6 AS mean_ack_seconds
FROM d GROUP BY 1, 2
"""

PENDING_BY_CONSUMER_SQL = """
WITH d AS (SELECT DISTINCT * FROM deliveries),
p AS (SELECT msg_id FROM d GROUP BY msg_id HAVING count(acked_at) = 0),
l AS (
  SELECT d.*, row_number() OVER (PARTITION BY d.msg_id ORDER BY delivered_at DESC, delivery_id DESC) AS k
  FROM d JOIN p USING (msg_id)
)
SELECT consumer, count(*) AS pending, min(delivered_at) AS oldest_delivered_at FROM l WHERE k = 1 GROUP BY consumer
"""
