"""Series on a fixed 15-second grid: gauges, cumulative counters and trailing increases.

Events are first reduced to one row per tick (a partial aggregation), and
only then joined to the grid, so the grid and the windows over it scale with
the time span, not with the data. The grid is generated day by day on the
executors, and running totals are computed block-wise (one block per day).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.ranking import running_sum
from ..functions.timegrid import MICROS, tick_micros
from ..session import saved

DAY_US = 86_400 * MICROS


def tick_grid(bounds: DataFrame, step_s: int = 15, lo: str = "lo", hi: str = "hi") -> DataFrame:
    """Every tick (epoch micros, column ``t``) from ``lo`` to ``hi`` of a one-row bounds frame.

    Days are exploded first and spread over partitions; each day is then
    expanded to its ticks by its own task.
    """
    step = step_s * MICROS
    days = bounds.select(
        F.col(lo).alias("lo"), F.col(hi).alias("hi"),
        F.explode(F.sequence(F.floor(F.col(lo) / DAY_US), F.floor(F.col(hi) / DAY_US))).alias("day"),
    ).repartition(F.col("day"))
    first = F.greatest(F.col("lo"), F.ceil(F.col("day") * DAY_US / step) * step)
    last = F.least(F.col("hi"), F.floor(((F.col("day") + 1) * DAY_US - 1) / step) * step)
    return days.filter(first <= last).select(
        F.explode(F.sequence(first.cast("long"), last.cast("long"), F.lit(step).cast("long"))).alias("t")
    )


def _cumulate(grid: DataFrame, counts: DataFrame, partition: list[str], value: str, name: str) -> DataFrame:
    g = grid.join(counts, [*partition, "t"], "left").withColumn(value, F.coalesce(F.col(value), F.lit(0)))
    return running_sum(g, partition, "t", value, F.floor(F.col("t") / DAY_US), name)


def backlog_series(messages: DataFrame, deliveries: DataFrame, step_s: int = 15) -> DataFrame:
    """stream_length (messages arrived) and backlog (arrived minus acknowledged) per tick.

    Both tables are read once: their counts per tick are stored, and the grid and
    the running totals, which need them several times, read them from there.
    """
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    arrived = messages.select(
        tick_micros(F.col("arrival_ts"), step_s).alias("t"), one.alias("n_arr"), zero.alias("n_ack"), F.lit(None).cast("long").alias("last")
    )
    # a message may be acknowledged again later: the grid reaches to the last acknowledgement, the counts use the first
    acks = deliveries.filter(F.col("acked_at").isNotNull()).groupBy("msg_id").agg(F.min("acked_at").alias("a"), F.max("acked_at").alias("z"))
    acked = acks.select(
        tick_micros(F.col("a"), step_s).alias("t"), zero.alias("n_arr"), one.alias("n_ack"), tick_micros(F.col("z"), step_s).cast("long").alias("last")
    )
    per_tick = saved(
        arrived.unionByName(acked).groupBy("t").agg(F.sum("n_arr").alias("n_arr"), F.sum("n_ack").alias("n_ack"), F.max("last").alias("last")),
        "backlog-ticks",
    )
    arrival = F.when(F.col("n_arr") > 0, F.col("t"))
    bounds = per_tick.agg(F.min(arrival).alias("lo"), F.greatest(F.max(arrival), F.max("last")).alias("hi"))
    counts = tick_grid(bounds, step_s).join(per_tick.drop("last"), "t", "left").fillna(0, ["n_arr", "n_ack"])
    counts = counts.withColumn("_d", F.col("n_arr") - F.col("n_ack"))
    block = F.floor(F.col("t") / DAY_US)
    out = running_sum(counts, [], "t", "n_arr", block, "stream_length")
    out = running_sum(out, [], "t", "_d", block, "backlog")
    return out.select(F.timestamp_micros("t").alias("tick"), "stream_length", "backlog")


def worker_state_changes(worker_events: DataFrame, step_s: int = 15) -> DataFrame:
    """+1 / -1 changes of the running-worker count, per tick.

    Per worker, events are ordered by time with a stop after a start at the
    same instant; repeated rows and repeated starts change nothing.
    """
    from pyspark.sql import Window

    ev = worker_events.select("worker", "ts", "action").distinct()
    ev = ev.withColumn("_ord", F.when(F.col("action") == "stop", 1).otherwise(0))
    w = Window.partitionBy("worker").orderBy("ts", "_ord")
    ev = ev.withColumn("_state", F.when(F.col("action") == "start", 1).otherwise(0))
    ev = ev.withColumn("_delta", F.col("_state") - F.coalesce(F.lag("_state").over(w), F.lit(0)))
    return ev.groupBy(tick_micros(F.col("ts"), step_s).alias("t")).agg(F.sum("_delta").alias("delta"))


def active_worker_series(worker_events: DataFrame, period_end, step_s: int = 15) -> DataFrame:
    changes = worker_state_changes(worker_events, step_s)
    end_us = F.unix_micros(F.lit(period_end).cast("timestamp"))
    bounds = changes.agg(F.min("t").alias("lo")).select("lo", (F.floor(end_us / (step_s * MICROS)) * (step_s * MICROS)).alias("hi"))
    grid = tick_grid(bounds, step_s)
    out = _cumulate(grid, changes, [], "delta", "active")
    return out.select(F.timestamp_micros("t").alias("tick"), F.col("active").cast("int"))


def sample_series(ledger: DataFrame, outcomes, step_s: int = 15) -> DataFrame:
    """Cumulative count per outcome at every tick, carried through quiet ticks.

    Outcomes are pivoted into one row per tick so a single block-wise
    running sum serves all of them; rows are unpivoted at the end.
    """
    t = tick_micros(F.col("arrival_ts"), step_s).alias("t")
    per_tick = ledger.groupBy(t).agg(
        *[F.sum(F.when(F.col("outcome") == o, 1).otherwise(0)).alias(f"_n{i}") for i, o in enumerate(outcomes)]
    )
    bounds = per_tick.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    g = tick_grid(bounds, step_s).join(per_tick, "t", "left").fillna(0)
    from pyspark.sql import Window

    block = F.floor(F.col("t") / DAY_US)
    d = g.withColumn("_block", block)
    w = Window.partitionBy("_block").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    n = len(outcomes)
    for i in range(n):
        d = d.withColumn(f"_c{i}", F.sum(f"_n{i}").over(w))
    totals = d.groupBy("_block").agg(*[F.sum(f"_n{i}").alias(f"_t{i}") for i in range(n)])
    wo = Window.orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select("_block", *[F.coalesce(F.sum(f"_t{i}").over(wo), F.lit(0)).alias(f"_o{i}") for i in range(n)])
    d = d.join(totals, "_block")
    pairs = [F.struct(F.lit(o).alias("outcome"), (F.col(f"_c{i}") + F.col(f"_o{i}")).alias("value")) for i, o in enumerate(outcomes)]
    out = d.select("t", F.explode(F.array(*pairs)).alias("p"))
    return out.select("p.outcome", F.timestamp_micros("t").alias("tick"), F.col("p.value").cast("long").alias("value"))


def trailing(per_tick: DataFrame, labels: list[str], range_s: int, step_s: int = 15) -> DataFrame:
    """Every per-tick row once for each tick ``T`` whose range (T - range, T] holds it.

    Rows are shuffled before they are copied, by labels and the day of ``T``. Group the
    copies by the labels, ``_day`` and ``T``: that needs no further shuffle.
    """
    step = step_s * MICROS
    last = F.col("t") + F.lit((range_s // step_s - 1) * step)
    days = F.sequence(F.floor(F.col("t") / DAY_US), F.floor(last / DAY_US))
    placed = per_tick.withColumn("_day", F.explode(days)).repartition(*labels, "_day")
    copies = placed.withColumn("T", F.explode(F.sequence(F.col("t"), last, F.lit(step).cast("long"))))
    return copies.filter(F.floor(F.col("T") / DAY_US) == F.col("_day"))


def trailing_sum(per_tick: DataFrame, labels: list[str], value: str, range_s: int, step_s: int = 15) -> DataFrame:
    """Sum of ``value`` over ticks in (T - range, T] for every T that has a non-empty range."""
    summed = trailing(per_tick, labels, range_s, step_s).groupBy(*labels, "_day", "T").agg(F.sum(value).alias(value))
    return summed.drop("_day")


def counter_rate(failures: DataFrame, labels: list[str], range_s: int = 300, step_s: int = 15) -> DataFrame:
    """Exact increase and per-second rate over trailing ranges; zero-increase ticks omitted."""
    per_tick = failures.groupBy(*labels, tick_micros(F.col("at"), step_s).alias("t")).agg(F.count(F.lit(1)).alias("n"))
    out = trailing_sum(per_tick, labels, "n", range_s, step_s).filter(F.col("n") > 0)
    return out.select(
        *labels, F.timestamp_micros("T").alias("tick"), F.col("n").cast("long").alias("increase"),
        (F.col("n") / F.lit(float(range_s))).alias("rate"),
    )


def throughput_series(messages: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Arrived, delivered and acknowledged per UTC minute, zeros included."""
    minute = 60 * MICROS

    def per_min(df, col, name):
        return df.filter(F.col(col).isNotNull()).groupBy(
            (F.floor(F.unix_micros(col) / minute) * minute).alias("t")
        ).agg(F.count(F.lit(1)).alias(name))

    a = per_min(messages, "arrival_ts", "arrived")
    d = per_min(deliveries, "delivered_at", "delivered")
    k = per_min(deliveries, "acked_at", "acked")
    allt = a.select("t").unionByName(d.select("t")).unionByName(k.select("t"))
    bounds = allt.agg(F.min("t").alias("lo"), F.max("t").alias("hi"))
    grid = tick_grid(bounds, 60)
    out = grid.join(a, "t", "left").join(d, "t", "left").join(k, "t", "left").fillna(0, ["arrived", "delivered", "acked"])
    return out.select(F.timestamp_micros("t").alias("minute"), "arrived", "delivered", "acked")


def worker_uptime(worker_events: DataFrame, period_end) -> DataFrame:
    """Per worker: restarts, running seconds and longest stop up to ``period_end``.

    Only state changes count (repeated rows and repeated starts are no-ops);
    at equal instants a stop is applied after a start.
    """
    from pyspark.sql import Window

    end = F.lit(period_end).cast("timestamp")
    ev = worker_events.select("worker", "ts", "action").distinct().filter(F.col("ts") <= end)
    ev = ev.withColumn("_ord", F.when(F.col("action") == "stop", 1).otherwise(0))
    ev = ev.withColumn("_state", F.when(F.col("action") == "start", 1).otherwise(0))
    w = Window.partitionBy("worker").orderBy("ts", "_ord")
    ev = ev.withColumn("_prev", F.coalesce(F.lag("_state").over(w), F.lit(0)))
    ch = ev.filter(F.col("_state") != F.col("_prev"))
    ch = ch.withColumn("_until", F.coalesce(F.lead("ts").over(Window.partitionBy("worker").orderBy("ts", "_ord")), end))
    secs = (F.unix_micros("_until") - F.unix_micros("ts")) / F.lit(float(MICROS))
    return ch.groupBy("worker").agg(
        (F.sum(F.col("_state")) - 1).cast("int").alias("restarts"),
        F.sum(F.when(F.col("_state") == 1, secs).otherwise(0.0)).alias("up_seconds"),
        F.coalesce(F.max(F.when(F.col("_state") == 0, secs)), F.lit(0.0)).alias("longest_down_seconds"),
    )


# Reference SQL (DuckDB, tables as views) for the 15-second backlog and the per-minute throughput.
BACKLOG_SERIES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, arrival_ts FROM raw_messages),
a AS (
  SELECT msg_id, min(acked_at) AS acked_at FROM (SELECT DISTINCT * FROM deliveries)
  WHERE acked_at IS NOT NULL GROUP BY msg_id
),
ta AS (SELECT CAST(ceil(epoch_us(arrival_ts) / 15000000.0) AS BIGINT) AS k, count(*) AS n FROM m GROUP BY 1),
tk AS (SELECT CAST(ceil(epoch_us(acked_at) / 15000000.0) AS BIGINT) AS k, count(*) AS n FROM a GROUP BY 1),
b AS (
  SELECT (SELECT min(k) FROM ta) AS lo, greatest((SELECT max(k) FROM ta), coalesce((SELECT CAST(ceil(epoch_us(max(acked_at)) / 15000000.0) AS BIGINT) FROM deliveries), 0)) AS hi
),
g AS (SELECT unnest(generate_series(lo, hi)) AS k FROM b)
SELECT make_timestamptz(g.k * 15000000) AS tick,
       CAST(sum(coalesce(ta.n, 0)) OVER w AS BIGINT) AS stream_length,
       CAST(sum(coalesce(ta.n, 0) - coalesce(tk.n, 0)) OVER w AS BIGINT) AS backlog
FROM g LEFT JOIN ta USING (k) LEFT JOIN tk USING (k)
WINDOW w AS (ORDER BY g.k ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

THROUGHPUT_SERIES_SQL = """
WITH m AS (SELECT DISTINCT msg_id, arrival_ts FROM raw_messages),
d AS (SELECT DISTINCT * FROM deliveries),
ar AS (SELECT time_bucket(INTERVAL 1 MINUTE, arrival_ts) AS minute, count(*) AS arrived FROM m GROUP BY 1),
de AS (SELECT time_bucket(INTERVAL 1 MINUTE, delivered_at) AS minute, count(*) AS delivered FROM d GROUP BY 1),
ac AS (
  SELECT time_bucket(INTERVAL 1 MINUTE, acked_at) AS minute, count(*) AS acked FROM d
  WHERE acked_at IS NOT NULL GROUP BY 1
),
b AS (
  SELECT min(minute) AS lo, max(minute) AS hi
  FROM (SELECT minute FROM ar UNION ALL SELECT minute FROM de UNION ALL SELECT minute FROM ac)
),
g AS (SELECT unnest(generate_series(lo, hi, INTERVAL 1 MINUTE)) AS minute FROM b)
SELECT g.minute, coalesce(arrived, 0) AS arrived, coalesce(delivered, 0) AS delivered, coalesce(acked, 0) AS acked
FROM g LEFT JOIN ar USING (minute) LEFT JOIN de USING (minute) LEFT JOIN ac USING (minute)
"""
