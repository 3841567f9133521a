"""The service's counters, gauges and latency histogram, kept current while its logs stream in.

Every table row is filed under a time slice: messages under that of their arrival,
deliveries and attempts under that of their message. Samples are sums over slices,
and a micro-batch works out the slices anew that its rows can change. So a late
message that turns another one into a duplicate takes back what that one had added.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timegrid import MICROS, parse_instant
from ..operators import delivery as DV
from ..operators import dlq
from ..operators import metrics as MT
from ..operators import series as SR
from ..session import child_names, saved
from . import sinks
from .jobs import route_batch, time_slice

TABLES = ["raw_messages", "deliveries", "attempts", "dead_letters", "worker_events"]
LABELS = ["event_type", "status", "error_type", "le"]
#: Deliveries and attempts of messages that haven't arrived yet wait in this slice.
WAITING = -1


def samples(rows: DataFrame, metric: str, value, **labels) -> DataFrame:
    """Rows as samples of one metric; labels are columns, missing ones are NULL."""
    named = [labels.get(c, F.lit(None)).cast("string").alias(c) for c in LABELS]
    return rows.select("_slice", F.lit(metric).alias("metric"), *named, value.cast("double").alias("value"))


def file_rows(rows: DataFrame, key: str, out_dir: str, name: str, batch_id: int) -> int | None:
    """Keep new rows, and those still waiting, under the slices of their messages; returns the first slice that got any."""
    spark = rows.sparkSession
    if batch_id and child_names(spark, f"{out_dir}/{name}/batch={batch_id - 1}/_slice={WAITING}"):
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(f"{out_dir}/{name}/batch={batch_id - 1}/_slice={WAITING}"))
    rows = rows.dropDuplicates([key])
    if child_names(spark, f"{out_dir}/routed"):
        known = spark.read.parquet(f"{out_dir}/routed").select("msg_id", "_slice")
        rows = rows.join(known, "msg_id", "left").withColumn("_slice", F.coalesce("_slice", F.lit(WAITING).cast("long")))
    else:
        rows = rows.withColumn("_slice", F.lit(WAITING).cast("long"))
    sinks.write_batch(rows, out_dir, name, batch_id, by=("_slice",))
    found = [int(n.split("=")[1]) for n in child_names(spark, f"{out_dir}/{name}/batch={batch_id}") if n.startswith("_slice=")]
    return min((s for s in found if s != WAITING), default=None)


def filed_rows(spark: SparkSession, out_dir: str, name: str, key: str, columns: str, batch_id: int, first: int) -> DataFrame:
    """Kept rows of the slices from ``first`` on, each ``key`` once."""
    path = f"{out_dir}/{name}"
    parts = [f"{path}/{b}/{s}" for b in child_names(spark, path) or [] if b.startswith("batch=") and int(b[6:]) <= batch_id
             for s in child_names(spark, f"{path}/{b}") if s.startswith("_slice=") and int(s[7:]) >= first]
    if not parts:
        return spark.createDataFrame([], columns + ", _slice long")
    rows = spark.read.schema(columns + ", _slice long").option("basePath", path).parquet(*parts)
    return rows.dropDuplicates([key])


DELIVERY = "delivery_id long, msg_id string, consumer string, delivered_at timestamp, acked_at timestamp"
ATTEMPT = "attempt_id long, msg_id string, error_type string"


def message_samples(ledger: DataFrame, deliveries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Samples of the messages in ``ledger`` by slice, from their outcomes, deliveries and failed attempts."""
    one = F.count(F.lit(1))

    def counted(rows, *labels):
        return rows.groupBy("_slice", *labels).agg(one.alias("n"))

    kind, error, n = F.col("metric_type"), F.col("error_type"), F.col("n")
    failed = ledger.filter(F.col("outcome") == "failed").select("_slice", "metric_type", "error_type")
    tried = attempts.filter(F.col("error_type").isNotNull()).select("msg_id", "error_type").join(ledger.select("_slice", "msg_id", "metric_type"), "msg_id")
    acked = ledger.join(deliveries.filter(F.col("acked_at").isNotNull()).select("msg_id").distinct(), "msg_id")
    latency = DV.processing_latency(ledger, deliveries, keep=("_slice",))
    # three metrics read the histogram: worked out once
    histogram = saved(MT.latency_histogram(latency, ("_slice", "metric_type")), "latency-histogram")
    total = histogram.filter(F.col("le") == rules.LATENCY_BOUND_LABELS[-1])
    seconds = "event_processing_latency_seconds"
    parts = [
        samples(counted(ledger.filter(F.col("outcome") == "processed"), "metric_type"), "events_processed_total", n, event_type=kind, status=F.lit("success")),
        samples(counted(failed.unionByName(tried.drop("msg_id")), "metric_type", "error_type"), "events_errors_total", n, event_type=kind, error_type=error),
        samples(counted(ledger.filter(F.col("outcome") == "duplicate")), "events_deduplicated_total", n),
        samples(counted(ledger), "event_backlog_size", n),
        samples(counted(acked), "event_backlog_size", -n),
        samples(histogram, f"{seconds}_bucket", F.col("bucket_count"), event_type=kind, le=F.col("le")),
        samples(total, f"{seconds}_sum", F.col("latency_sum"), event_type=kind),
        samples(total, f"{seconds}_count", F.col("latency_count"), event_type=kind),
    ]
    return reduce(DataFrame.unionByName, parts)


def waiting_samples(deliveries: DataFrame, attempts: DataFrame) -> DataFrame:
    """Samples of deliveries and attempts whose messages haven't arrived; also makes sure that every gauge has a sample."""
    spark = deliveries.sparkSession
    acked = deliveries.filter(F.col("acked_at").isNotNull()).agg(F.count_distinct("msg_id").alias("n"))
    errors = attempts.filter(F.col("error_type").isNotNull()).groupBy("error_type").agg(F.count(F.lit(1)).alias("n"))
    here, none = F.lit(WAITING).cast("long").alias("_slice"), spark.range(1).select(F.lit(0).alias("n"))
    parts = [
        samples(acked.select(here, "n"), "event_backlog_size", -F.col("n")),
        samples(none.select(here, "n"), "events_deduplicated_total", F.col("n")),
        samples(errors.select(here, "*"), "events_errors_total", F.col("n"), event_type=F.lit("unknown"), error_type=F.col("error_type")),
    ]
    return reduce(DataFrame.unionByName, parts)


def active_workers(events: DataFrame, period_end: str, step_s: int = 15) -> DataFrame:
    """Running workers at the last tick of the period."""
    end = F.unix_micros(F.lit(period_end).cast("timestamp"))
    step = step_s * MICROS
    changes = SR.worker_state_changes(events, step_s).filter(F.col("t") <= F.floor(end / step) * step)
    return samples(changes.agg(F.coalesce(F.sum("delta"), F.lit(0)).alias("n")).select(F.lit(0).cast("long").alias("_slice"), "n"), "active_workers", F.col("n"))


def absorb(batch: DataFrame, batch_id: int, out_dir: str, period_end: str, ttl: int = rules.DEDUP_TTL_SECONDS) -> None:
    """Bring the ``metrics`` table up to date with one micro-batch of all tables."""
    spark = batch.sparkSession

    def new(name):
        return batch.filter(F.col(name).isNotNull()).select(f"{name}.*")

    def replace(rows, part):
        sinks.replace_slices(rows.withColumn("part", F.lit(part)), f"{out_dir}/samples", ("part", "_slice"))

    changed = [
        route_batch(new("raw_messages"), batch_id, out_dir, ttl, bodies=False),
        file_rows(new("deliveries"), "delivery_id", out_dir, "deliveries", batch_id),
        file_rows(new("attempts").select("attempt_id", "msg_id", "error_type"), "attempt_id", out_dir, "attempts", batch_id),
    ]
    first = min((s for s in changed if s is not None), default=None)
    if first is not None:
        ledger = spark.read.parquet(f"{out_dir}/routed").filter(F.col("_slice") >= first)
        ledger = ledger.select("_slice", "msg_id", "arrival_ts", "metric_type", "outcome", "error_type")
        deliveries = filed_rows(spark, out_dir, "deliveries", "delivery_id", DELIVERY, batch_id, first).drop("_slice")
        attempts = filed_rows(spark, out_dir, "attempts", "attempt_id", ATTEMPT, batch_id, first).drop("_slice")
        replace(message_samples(ledger, deliveries, attempts), "messages")
    waiting = [
        spark.read.schema(columns + ", _slice long").parquet(f"{out_dir}/{name}/batch={batch_id}").filter(F.col("_slice") == WAITING)
        for name, columns in (("deliveries", DELIVERY), ("attempts", ATTEMPT))
    ]
    replace(waiting_samples(*waiting), "waiting")

    dead = new("dead_letters").select(
        "dlq_id", dlq.event_metric_type(F.col("event_data")).alias("metric_type"), parse_instant(F.col("dead_lettered_at")).alias("at")
    )
    sinks.write_batch(dead.select("dlq_id", "metric_type", time_slice("at", ttl).alias("_slice")), out_dir, "dead_letters", batch_id, by=("_slice",))
    touched = [int(n[7:]) for n in child_names(spark, f"{out_dir}/dead_letters/batch={batch_id}") if n.startswith("_slice=")]
    if touched:
        held = filed_rows(spark, out_dir, "dead_letters", "dlq_id", "dlq_id string, metric_type string", batch_id, min(touched))
        counts = held.groupBy("_slice", "metric_type").agg(F.count(F.lit(1)).alias("n"))
        replace(samples(counts, "events_dead_lettered_total", F.col("n"), event_type=F.col("metric_type")), "dead_letters")
    sinks.write_batch(new("worker_events"), out_dir, "worker_events", batch_id)
    replace(active_workers(sinks.up_to(spark, out_dir, "worker_events", batch_id), period_end), "workers")

    current = spark.read.parquet(f"{out_dir}/samples").groupBy("metric", *LABELS).agg(F.sum("value").alias("value"))
    current.write.mode("overwrite").parquet(f"{out_dir}/metrics")


def metrics_stream(tables: DataFrame, out_dir: str, period_end: str, checkpoint: str | None = None) -> None:
    """Keep the seven metrics of the service current in one table of labelled samples.

    ``tables`` is one stream of all five tables (see ``sinks.tables_stream``), so one
    checkpoint orders their rows. They may come in any order, however late, and more
    than once. To find the slice of a delivery's message, a micro-batch reads the ids
    of the routed table; everything else it reads starts at the first slice it changes.
    """
    sinks.consume(tables, lambda batch, n: absorb(batch, n, out_dir, period_end), checkpoint or f"{out_dir}/checkpoint")
