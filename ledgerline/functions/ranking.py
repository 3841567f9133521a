"""Ranks and running totals without a single-partition window over the data.

A global ``row_number`` or running ``sum`` over an un-partitioned window
moves every row into one task. Here rows are cut into ordered blocks (a day,
an hour, a slice of the sort key): each block is ranked or summed by its own
task, and a tiny table of per-block totals, one row per block, supplies the
offset of every block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _block_offsets(per_block: DataFrame, block: str, total: str, within: list[str]) -> DataFrame:
    w = Window.partitionBy(*within).orderBy(block).rowsBetween(Window.unboundedPreceding, -1)
    return per_block.withColumn("_offset", F.coalesce(F.sum(total).over(w), F.lit(0)))


def global_row_number(df: DataFrame, block: Column, order: list[Column], name: str = "position", within: tuple[str, ...] = ()) -> DataFrame:
    """1-based position of each row in ``order``, per group of the columns ``within``; ``block`` must be monotone in that order."""
    d = df.withColumn("_block", block)
    keys = [*within, "_block"]
    w = Window.partitionBy(*keys).orderBy(*order)
    d = d.withColumn("_rn", F.row_number().over(w))
    counts = _block_offsets(d.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")), "_block", "_n", [*within])
    out = d.join(counts.select(*keys, "_offset"), keys)
    return out.withColumn(name, (F.col("_rn") + F.col("_offset")).cast("int")).drop("_block", "_rn", "_offset")


def running_sum(df: DataFrame, partition: list[str], order: str, value: str, block: Column, name: str) -> DataFrame:
    """Running sum of ``value`` in ``order`` within ``partition``, computed block-wise."""
    d = df.withColumn("_block", block)
    w = Window.partitionBy(*partition, "_block").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    d = d.withColumn("_in_block", F.sum(value).over(w))
    totals = d.groupBy(*partition, "_block").agg(F.sum(value).alias("_t"))
    wo = Window.partitionBy(*partition).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.withColumn("_offset", F.coalesce(F.sum("_t").over(wo), F.lit(0)))
    out = d.join(totals.select(*partition, "_block", "_offset"), [*partition, "_block"])
    return out.withColumn(name, F.col("_in_block") + F.col("_offset")).drop("_block", "_in_block", "_offset")


def top_k(df: DataFrame, order: list[Column], k: int, name: str = "rank") -> DataFrame:
    """First ``k`` rows in ``order`` with a 1-based rank (per-partition top-k, then merge)."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(name, F.row_number().over(Window.orderBy(*order)).cast("int"))


def attach_scalars(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Attach the columns of a one-row aggregate to every row of ``df``.

    The one-row side is broadcast and joined on a constant key, so the plan
    is a broadcast hash join, never a cartesian product.
    """
    one = scalars.withColumn("_one", F.lit(1))
    return df.withColumn("_one", F.lit(1)).join(F.broadcast(one), "_one").drop("_one")
