"""Latency histograms and quantiles.

Histograms are one aggregation with a conditional count per bucket bound.
Quantiles come in three kinds: interpolated from histogram buckets, exact
nearest-rank (two passes: bucket counts, then only the values of the bucket
holding each rank), and approximate with a bounded rank error.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import rules
from ..session import checkpoint_root


def bucket_counts(latency: Column, bounds=rules.LATENCY_BOUNDS) -> list[Column]:
    """Cumulative counts, one per finite bound (inclusive), as aggregate expressions."""
    return [F.sum(F.when(latency <= F.lit(b), 1).otherwise(0)).cast("long").alias(f"_le{i}") for i, b in enumerate(bounds)]


def latency_histogram(lat: DataFrame, labels=("metric_type",), bounds=rules.LATENCY_BOUNDS, labels_text=rules.LATENCY_BOUND_LABELS) -> DataFrame:
    """One row per (labels, le) with cumulative bucket_count, latency_sum and latency_count."""
    agg = lat.groupBy(*labels).agg(
        *bucket_counts(F.col("latency"), bounds),
        F.sum("latency").alias("latency_sum"),
        F.count(F.lit(1)).alias("latency_count"),
    )
    pairs = [F.struct(F.lit(labels_text[i]).alias("le"), F.col(f"_le{i}").alias("bucket_count")) for i in range(len(bounds))]
    pairs.append(F.struct(F.lit(labels_text[-1]).alias("le"), F.col("latency_count").alias("bucket_count")))
    out = agg.select(*labels, F.explode(F.array(*pairs)).alias("b"), "latency_sum", "latency_count")
    return out.select(*labels, "b.le", "b.bucket_count", "latency_sum", "latency_count")


def bucket_quantile(q: float, cum: list[Column], total: Column, bounds=rules.LATENCY_BOUNDS) -> Column:
    """Quantile interpolated linearly from cumulative bucket counts.

    rank = q * total; the first bucket whose cumulative count reaches it is
    interpolated linearly from its lower bound (0 for the first bucket); the
    +Inf bucket returns the highest finite bound; an empty range gives NULL.
    """
    rank = F.lit(q) * total
    out = None
    for i, upper in enumerate(bounds):
        lower = 0.0 if i == 0 else bounds[i - 1]
        below = F.lit(0) if i == 0 else cum[i - 1]
        inside = cum[i] - below
        val = F.lit(lower) + F.lit(upper - lower) * (rank - below) / inside
        cond = cum[i] >= rank
        out = F.when(cond, val) if out is None else out.when(cond, val)
    out = out.otherwise(F.lit(bounds[-1]))
    return F.when(total > 0, out)


def histogram_quantile(lat: DataFrame, group: list, q: float = 0.95, bounds=rules.LATENCY_BOUNDS) -> DataFrame:
    agg = lat.groupBy(*group).agg(*bucket_counts(F.col("latency"), bounds), F.count(F.lit(1)).alias("messages"))
    cum = [F.col(f"_le{i}") for i in range(len(bounds))]
    return agg.withColumn("p", bucket_quantile(q, cum, F.col("messages"), bounds))


def _coarse_bucket(v: Column) -> Column:
    """A monotone bucket of a non-negative value: eight buckets per doubling of microseconds."""
    us = F.greatest(F.round(v * 1_000_000), F.lit(0.0))
    return F.when(v < 0, F.lit(-1)).otherwise(F.floor(F.log2(us + 1) * 8)).cast("int")


def exact_percentiles(df: DataFrame, group: list[str], value: str, qs: dict[str, float]) -> DataFrame:
    """Nearest-rank percentiles: smallest v with at least ceil(q * n) values <= v.

    Pass one counts values per (group, coarse bucket) and finds the bucket
    holding each wanted rank; pass two looks only at the values of those
    buckets, reduced to (value, count) pairs, so no group is ever sorted or
    gathered whole.
    """
    checkpoint_root(df.sparkSession)
    # the narrow (group, value) input is read by both passes: write it once and cut the lineage
    d = df.select(*group, F.col(value).alias("_v")).withColumn("_b", _coarse_bucket(F.col("_v"))).checkpoint(eager=True)
    per_b = d.groupBy(*group, "_b").agg(F.count(F.lit(1)).alias("_nb"))
    w = Window.partitionBy(*group).orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)
    per_b = per_b.withColumn("_cum", F.sum("_nb").over(w)).withColumn("_n", F.sum("_nb").over(Window.partitionBy(*group)))
    targets = []
    for name, q in qs.items():
        k = F.ceil(F.lit(q) * F.col("_n")).cast("long")
        t = per_b.filter((F.col("_cum") >= k) & (F.col("_cum") - F.col("_nb") < k)).select(
            *group, "_b", "_n", F.lit(name).alias("_q"), (k - (F.col("_cum") - F.col("_nb"))).alias("_r")
        )
        targets.append(t)
    tg = targets[0]
    for t in targets[1:]:
        tg = tg.unionByName(t)
    wanted = tg.select(*group, "_b").distinct()
    vals = d.join(wanted, [*group, "_b"], "left_semi").groupBy(*group, "_b", "_v").agg(F.count(F.lit(1)).alias("_c"))
    wv = Window.partitionBy(*group, "_b").orderBy("_v").rowsBetween(Window.unboundedPreceding, 0)
    vals = vals.withColumn("_cc", F.sum("_c").over(wv))
    hit = vals.join(tg, [*group, "_b"]).filter((F.col("_cc") >= F.col("_r")) & (F.col("_cc") - F.col("_c") < F.col("_r")))
    piv = hit.groupBy(*group).agg(
        F.first("_n").alias("messages"), *[F.max(F.when(F.col("_q") == n, F.col("_v"))).alias(n) for n in qs]
    )
    return piv


def approx_percentiles(df: DataFrame, group: list, value: str, qs: dict[str, float], accuracy: int = 10_000) -> DataFrame:
    """Mergeable-sketch percentiles (rank error about 1/accuracy of n), plus the exact count."""
    names = list(qs)
    agg = df.groupBy(*group).agg(
        F.count(F.lit(1)).alias("messages"),
        F.percentile_approx(value, [qs[n] for n in names], accuracy).alias("_p"),
    )
    return agg.select(*group, "messages", *[F.col("_p")[i].alias(n) for i, n in enumerate(names)])