"""Streams over table files and the tables that their micro-batches write.

Every micro-batch writes what it read to a folder named after its own number,
and replaces whole time slices of the tables that follow from it. A batch that
is run again after a failure therefore replaces what it wrote and adds nothing twice.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import child_names, ensure_utc
from ..sources.tables import SCHEMAS, table_path


def table_stream(spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None) -> DataFrame:
    """One table of a data folder as a stream; the table may be a file or a folder of files."""
    ensure_utc(spark)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    path = table_path(data_dir, name)
    if child_names(spark, path) == [f"{name}.parquet"]:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
    return reader.parquet(path)


def tables_stream(spark: SparkSession, data_dir: str, names: list[str], files_per_batch: int | None = None) -> DataFrame:
    """Several tables as one stream with a column for each, so that one checkpoint covers them all."""
    parts = [table_stream(spark, data_dir, n, files_per_batch).select(F.struct("*").alias(n)) for n in names]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def consume(stream: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> None:
    """Hand every waiting row to ``sink`` in micro-batches, going on from the checkpoint."""
    query = stream.writeStream.foreachBatch(sink).option("checkpointLocation", checkpoint)
    query.trigger(availableNow=True).start().awaitTermination()


def write_batch(rows: DataFrame, out_dir: str, name: str, batch_id: int, by: tuple[str, ...] = ()) -> None:
    rows.write.mode("overwrite").option("compression", "zstd").partitionBy(*by).parquet(f"{out_dir}/{name}/batch={batch_id}")


def replace_slices(rows: DataFrame, path: str, by: tuple[str, ...] = ("_slice",)) -> None:
    """Replace the partitions that ``rows`` belong to and leave all others as they are."""
    rows.write.mode("overwrite").option("compression", "zstd").option("partitionOverwriteMode", "dynamic").partitionBy(*by).parquet(path)


def up_to(spark: SparkSession, out_dir: str, name: str, batch_id: int) -> DataFrame:
    """What the batches up to this one wrote; later ones are left out when a batch is run again."""
    return spark.read.parquet(f"{out_dir}/{name}").filter(F.col("batch") <= batch_id)
