"""Deal documents into shards that all hold the same mixture of sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .rows import table

ROWS_PER_BLOCK = 100_000


def interleave(
    docs: DataFrame, shards: int = 8, source: str = "source", order_by: tuple[str, ...] = ("doc_id",), seed: int = 20250301
) -> DataFrame:
    """Proportional stratified interleaving: adds ``shard`` and ``slot`` to every row.

    Rows are put in a seeded random order within their source. A row's
    fractional rank is its place there divided by the size of the source.
    Sorted by that fraction, any stretch of the sequence has the mixture of the
    whole, so the sequence is cut into ``shards`` runs whose row counts differ
    by one at most. ``slot`` counts from 0 within a shard.

    No source is ranked by one task: places are counted in blocks of the random
    order, and a small table of block sizes supplies each block's offset.

    NULL sources form one source. Rows equal in ``order_by`` are told apart by
    their other columns; exact copies may swap places, which changes nothing.
    An empty table gives an empty result. Columns named ``shard`` or ``slot``
    are replaced.
    """
    docs = docs.drop("shard", "slot")
    total = docs.count()
    blocks = 2 ** max(0, math.ceil(math.log2(max(1, total) / ROWS_PER_BLOCK)))
    stratum = F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))
    columns = docs.columns
    rows = (
        docs.withColumn("_stratum", stratum)
        .withColumn("_mix", F.xxhash64(F.lit(seed), *order_by))
        .withColumn("_all", F.xxhash64(*columns))
        .withColumn("_block", F.floor((F.col("_mix") / F.lit(2.0**64) + 0.5) * blocks))
    )
    before = Window.partitionBy("_stratum").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy("_stratum")
    offsets = (
        rows.groupBy("_stratum", "_block").agg(F.count(F.lit(1)).alias("_n"))
        .select("_stratum", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"), F.sum("_n").over(whole).alias("_size"))
    )
    place = F.row_number().over(Window.partitionBy("_stratum", "_block").orderBy("_mix", *order_by, "_all"))
    ranked = (
        rows.withColumn("_place", place).join(offsets, ["_stratum", "_block"])
        .withColumn("_share", (F.col("_place") + F.col("_before") - 0.5) / F.col("_size"))
        .withColumn("_run", F.floor(F.col("_share") * blocks))
    )
    runs = ranked.groupBy("_run").agg(F.count(F.lit(1)).alias("_m"))
    runs = runs.select("_run", F.coalesce(F.sum("_m").over(Window.orderBy("_run").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_start"))
    at = F.row_number().over(Window.partitionBy("_run").orderBy("_share", "_stratum", "_place")) - 1
    placed = ranked.withColumn("_at", at).join(runs, "_run").withColumn("_at", F.col("_at") + F.col("_start"))
    shard = F.expr(f"(_at * {shards}) div {max(1, total)}")
    first = F.expr(f"(shard * {total} + {shards - 1}) div {shards}")
    return (
        placed.withColumn("shard", shard.cast("int"))
        .withColumn("slot", (F.col("_at") - first).cast("long"))
        .select(*columns, "shard", "slot")
    )


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot among eight shards of equal row counts, with its size and checksum."""
    text = F.coalesce(F.col("text"), F.lit(""))
    docs = table(spark, data_dir, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32")
    )
    return interleave(docs, shards=8, order_by=("doc_id", "text_crc32")).select(
        "doc_id", "source", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard")
    )
