"""Continuous jobs over the message and delivery logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import jsontext, rules
from ..functions.timegrid import slice_index
from ..operators import dedup as D
from ..operators import routing as RT
from ..session import child_names, saved
from ..sources.events import one_per_message, parse_rows
from . import sinks


def time_slice(time: str, ttl: int) -> Column:
    """The time slice of a row; rows without a time belong to slice 0."""
    return F.coalesce(slice_index(F.col(time), ttl), F.lit(0).cast("long"))


def route_batch(batch: DataFrame, batch_id: int, out_dir: str, ttl: int = rules.DEDUP_TTL_SECONDS, bodies: bool = True) -> int | None:
    """Route one micro-batch of the message log; returns the first time slice that it changed, None if it was empty.

    A claim outlives only the slice it was made in, so new messages can change
    decisions in their earliest slice and later ones, and in no earlier one.
    These slices are decided anew from the log kept so far, starting from the claims
    of the slice before, and replaced in the ``routed`` table.

    Without ``bodies``, for jobs that read the ledger, decisions or claims only, a body
    is described once, as it comes, and neither kept nor shuffled.
    """
    spark = batch.sparkSession
    if not bodies:
        batch = RT.describe_narrow(batch, RT.LEDGER_COLUMNS)
    sinks.write_batch(batch.withColumn("_slice", time_slice("arrival_ts", ttl)), out_dir, "log", batch_id, by=("_slice",))
    if not [n for n in child_names(spark, f"{out_dir}/log/batch={batch_id}") if n.startswith("_slice=")]:
        return None
    log = sinks.up_to(spark, out_dir, "log", batch_id)
    first = log.filter(F.col("batch") == batch_id).agg(F.min("_slice")).first()[0]
    open_claims = None
    if child_names(spark, f"{out_dir}/routed"):
        before = spark.read.parquet(f"{out_dir}/routed").filter((F.col("_slice") == first - 1) & F.col("readable") & ~F.col("duplicate"))
        open_claims = before.select(
            "fingerprint", F.col("claimed_at").alias("claim_ts"), F.col("seq").alias("claim_seq"), F.col("msg_id").alias("claim_id")
        )
    log = log.filter(F.col("_slice") >= first).drop("batch", "_slice")
    if bodies:
        decisions = D.dedup_ttl(RT.fingerprints(log), ttl, carried=open_claims)
        routed = RT.to_store(RT.with_outcomes(RT.describe(parse_rows(one_per_message(log))), decisions, ttl))
    else:
        log = saved(one_per_message(log), "described-messages")
        readable = log.select("fingerprint", "arrival_ts", "seq", "msg_id").dropna(subset=["fingerprint", "arrival_ts"])
        routed = RT.with_outcomes(log, D.decide_by_span(readable, ["fingerprint"], ttl, open_claims), ttl)
        routed = routed.select(*RT.LEDGER_COLUMNS, "readable", "duplicate", "claimed_at", "expires_at")
    sinks.replace_slices(routed.withColumn("_slice", time_slice("arrival_ts", ttl)), f"{out_dir}/routed")

    written = spark.read.parquet(f"{out_dir}/routed").filter(F.col("_slice") >= first)
    counts = written.groupBy("_slice", "outcome", "metric_type").agg(F.count(F.lit(1)).alias("messages"))
    sinks.replace_slices(counts, f"{out_dir}/outcome_counts")
    arrived = spark.read.parquet(f"{out_dir}/log/batch={batch_id}").select("msg_id").distinct()
    kept = written.select("msg_id", F.lit(1).alias("kept"))
    report = arrived.join(kept, "msg_id", "left").agg(F.count(F.lit(1)).alias("messages"), (F.count(F.lit(1)) - F.count("kept")).alias("dropped"))
    sinks.write_batch(report, out_dir, "lateness", batch_id)
    return first


def route_stream(
    messages: DataFrame, out_dir: str, ttl: int = rules.DEDUP_TTL_SECONDS, checkpoint: str | None = None, bodies: bool = True
) -> None:
    """Route a streamed message log into one ``routed`` table, kept in time slices (see :func:`route_batch`).

    Rows may come in any order and however late: nothing is dropped, and what a
    late row changes is corrected, at the cost of the slices since its arrival.
    ``lateness`` counts the messages of every micro-batch and those of them that were
    dropped, which is always none. Read the tables that follow from the routed one
    with :func:`routed_table`.
    """
    sinks.consume(messages, lambda batch, n: route_batch(batch, n, out_dir, ttl, bodies), checkpoint or f"{out_dir}/checkpoint")


def routed_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """Ledger, decisions, claims, processed events, dead letters or quarantine as of the last finished micro-batch.

    The last three need a log that was routed with its bodies.
    """
    return RT.SINKS[name](spark.read.parquet(f"{out_dir}/routed").drop("_slice"))


def decisions(spark: SparkSession, out_dir: str) -> DataFrame:
    """The duplicate decision of every readable message, with the claim that made it."""
    return routed_table(spark, out_dir, "decisions")


def processed_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The processed counter per type label, summed over the slices."""
    per_slice = spark.read.parquet(f"{out_dir}/outcome_counts").filter(F.col("outcome") == "processed")
    return per_slice.groupBy("metric_type").agg(F.sum("messages").alias("count")).select(
        "metric_type", F.lit("success").alias("status"), "count"
    )


def parse_stream(messages: DataFrame, out_dir: str, checkpoint: str | None = None) -> None:
    """Parse a streamed message log into an ``events`` table and a ``quarantine`` of unreadable bodies."""

    def absorb(batch: DataFrame, batch_id: int) -> None:
        rows = parse_rows(batch)
        sinks.write_batch(rows.select("msg_id", "stream", "arrival_ts", "seq", "fields", "readable"), out_dir, "events", batch_id)
        bad = rows.filter(~F.col("readable")).withColumn("reason", jsontext.unreadable_reason(F.col("fields_json")))
        sinks.write_batch(bad.drop("fields", "readable"), out_dir, "quarantine", batch_id)

    sinks.consume(messages, absorb, checkpoint or f"{out_dir}/checkpoint")


def keep_rows(rows: DataFrame, out_dir: str, name: str, key: str) -> DataFrame:
    """Append a streamed table to ``name`` and return all of it so far, each ``key`` once."""
    spark = rows.sparkSession
    sinks.consume(rows, lambda batch, n: sinks.write_batch(batch, out_dir, name, n), f"{out_dir}/checkpoint-{name}")
    return spark.read.parquet(f"{out_dir}/{name}").drop("batch").dropDuplicates([key])
