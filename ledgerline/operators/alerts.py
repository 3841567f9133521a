"""Sustained-condition alerts: runs of true ticks, pending and firing state.

A run is a maximal stretch of consecutive grid ticks where the condition
holds; a false, NULL or missing tick ends it. Only true ticks are kept, so a
run starts wherever the previous true tick is not exactly one step earlier.
The window is partitioned by the alert's labels and runs over ticks, never
over raw events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.timegrid import MICROS


@dataclass(frozen=True)
class Rule:
    name: str
    severity: str
    threshold: float
    hold_s: int
    summary: str
    description: str


BACKLOG_HIGH = Rule("EventBacklogHigh", "warning", 1000, 300, "Event backlog is high",
                    "Backlog is {value} messages (above 1000 for 5 minutes)")
BACKLOG_CRITICAL = Rule("EventBacklogCritical", "critical", 5000, 120, "Event backlog is critical",
                        "Backlog is {value} messages (above 5000 for 2 minutes)")
HIGH_ERROR_RATE = Rule("HighErrorRate", "warning", 0.1, 180, "High error rate",
                       "Error rate is {value} per second for {labels}")
DLQ_GROWING = Rule("DLQGrowing", "warning", 10, 0, "Dead-letter queue is growing",
                   "{value} messages dead-lettered in the last hour for {labels}")
NO_WORKERS = Rule("NoActiveWorkers", "critical", 0, 60, "No active workers",
                  "No worker has been running for a minute")
HIGH_LATENCY = Rule("HighProcessingLatency", "warning", 5, 300, "High processing latency",
                    "95th percentile latency is {value} s for {labels}")


def run_ticks(true_ticks: DataFrame, labels: list[str], hold_s: int, step_s: int = 15) -> DataFrame:
    """Per true tick: active_since (first tick of its run) and state pending / firing."""
    w = Window.partitionBy(*labels).orderBy("tick")
    t_us = F.unix_micros("tick")
    prev = F.lag(t_us).over(w)
    d = true_ticks.withColumn("_start", F.when(prev.isNull() | (t_us - prev != step_s * MICROS), t_us))
    d = d.withColumn("_since", F.max("_start").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    d = d.withColumn("active_since", F.timestamp_micros("_since"))
    firing = (t_us - F.col("_since")) >= hold_s * MICROS
    d = d.withColumn("state", F.when(firing, F.lit("firing")).otherwise(F.lit("pending")))
    return d.drop("_start", "_since")


def runs(true_ticks: DataFrame, labels: list[str], hold_s: int, value: str, step_s: int = 15) -> DataFrame:
    """One row per run: active_since, last_true_tick, firing_since (NULL if never), peak value."""
    t = run_ticks(true_ticks, labels, hold_s, step_s)
    return t.groupBy(*labels, "active_since").agg(
        F.max("tick").alias("last_true_tick"),
        F.min(F.when(F.col("state") == "firing", F.col("tick"))).alias("firing_since"),
        F.max(value).alias("peak"),
    )


def rule_runs(series: DataFrame, labels: list[str], value: str, rule: Rule, step_s: int = 15, op: str = ">") -> DataFrame:
    cond = F.col(value) > F.lit(rule.threshold) if op == ">" else F.col(value) == F.lit(rule.threshold)
    true_ticks = series.filter(cond)
    out = runs(true_ticks, labels, rule.hold_s, value, step_s)
    return out.withColumn("alert", F.lit(rule.name)).withColumn("severity", F.lit(rule.severity))


def describe(df: DataFrame, rule: Rule, value_col: str, label_cols: list[str]) -> DataFrame:
    """Human-readable summary and description naming the rule, its labels and the peak value."""
    labels = (
        F.concat_ws(", ", *[F.concat(F.lit(c + "="), F.coalesce(F.col(c), F.lit(""))) for c in label_cols])
        if label_cols else F.lit("all")
    )
    value = F.format_number(F.col(value_col).cast("double"), 3)
    text = F.lit(rule.description)
    text = F.replace(F.replace(text, F.lit("{value}"), value), F.lit("{labels}"), labels)
    summary = F.concat(F.lit(rule.summary + " ("), F.lit(rule.name), F.lit(")"))
    return df.withColumn("summary", summary).withColumn("description", text)


def incidents(alerts: DataFrame, messages: DataFrame, dead_letters: DataFrame, step_s: int = 15) -> DataFrame:
    """Alerts that share an instant, also through others, merged into incidents, with the log rows inside each.

    ``alerts`` has alert, severity, firing_since and last_true_tick, both on the grid
    and both included. ``messages`` (arrival_ts) and ``dead_letters`` (dead_lettered_at)
    have one row per message and entry. Everything is reduced to ticks first: the
    unpartitioned window sees at most one row per tick, and since incidents don't
    overlap, their ticks are joined by equality and no row meets an incident it isn't in.
    """
    step = step_s * MICROS
    spans = alerts.groupBy("firing_since").agg(F.max("last_true_tick").alias("until"))
    w = Window.orderBy("firing_since")
    reached = F.max("until").over(w.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("firing_since") > reached), F.col("firing_since"))
    spans = spans.select("firing_since", begins.alias("_begin"))
    spans = spans.select("firing_since", F.max("_begin").over(w).alias("started_at"))
    merged = alerts.join(spans, "firing_since").groupBy("started_at").agg(
        F.max("last_true_tick").alias("ended_at"),
        F.when(F.max(F.col("severity") == "critical"), F.lit("critical")).otherwise(F.lit("warning")).alias("severity"),
        F.array_sort(F.collect_set("alert")).alias("alerts"), F.count(F.lit(1)).alias("alert_runs"),
    )
    first, last = (F.floor(F.unix_micros(c) / step).cast("long") for c in ("started_at", "ended_at"))
    ticks = merged.select("started_at", last.alias("_last"), F.explode(F.sequence(first, last)).alias("tick"))

    def inside(rows: DataFrame, time: str, name: str) -> DataFrame:
        us = F.unix_micros(time)
        # of the last tick only its very instant belongs to the incident
        per_tick = rows.groupBy(F.floor(us / step).cast("long").alias("tick")).agg(
            F.count(F.lit(1)).alias("_all"), F.count(F.when(us % step == 0, 1)).alias("_sharp")
        )
        counted = F.sum(F.when(F.col("tick") == F.col("_last"), F.col("_sharp")).otherwise(F.col("_all")))
        return ticks.join(per_tick, "tick").groupBy("started_at").agg(counted.alias(name))

    for rows, time, name in ((messages, "arrival_ts", "arrived"), (dead_letters, "dead_lettered_at", "dead_lettered")):
        merged = merged.join(inside(rows, time, name), "started_at", "left").fillna(0, [name])
    return merged.select("started_at", "ended_at", "severity", "alerts", "alert_runs", "arrived", "dead_lettered")
