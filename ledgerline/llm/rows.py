"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ..session import saved as saved

#: Characters of text that a worker handles at once; bounds the memory of array passes.
CHUNK_CHARS = 1_500_000


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a data folder."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def chunks(texts: list, limit: int = CHUNK_CHARS) -> Iterator[tuple[int, int]]:
    """Index ranges that cover ``texts``, each of about ``limit`` characters or a single text."""
    start = size = 0
    for i, text in enumerate(texts):
        length = len(text or "") + 1
        if size and size + length > limit:
            yield start, i
            start, size = i, 0
        size += length
    if start < len(texts):
        yield start, len(texts)


def add_columns(df: DataFrame, text: str, start: Callable[[], Callable], fields: str) -> DataFrame:
    """Append columns computed from whole texts, batch by batch, without a shuffle.

    ``start()`` runs once per task and returns a function from a list of texts
    (NULL becomes an empty text) to one Arrow array per new column. A new column
    replaces an input column of the same name, whatever its case.
    """
    new = StructType.fromDDL(fields)
    taken = {f.name.lower() for f in new}
    keep = [i for i, f in enumerate(df.schema) if f.name.lower() not in taken]
    schema = StructType([df.schema[i] for i in keep] + list(new))
    at = df.columns.index(text)

    def run(batches):
        work = start()
        for batch in batches:
            texts = [t or "" for t in batch.column(at).to_pylist()]
            for a, b in chunks(texts):
                rows = batch.slice(a, b - a)
                yield pa.RecordBatch.from_arrays([*(rows.column(i) for i in keep), *work(texts[a:b])], schema.names)

    return df.mapInArrow(run, schema)


def keeping_columns(docs: DataFrame, text: str, work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)`` with the columns of ``docs`` alone, as they were, whatever names ``work`` uses for its own."""
    names = [c if c == text else f"_{i}" for i, c in enumerate(docs.columns)]
    return work(docs.toDF(*names)).select(*names).toDF(*docs.columns)


def groups(batches, keys: int, most: int | None = None) -> Iterator[pa.Table]:
    """Tables of the rows that share the first ``keys`` columns; the input must be sorted by them.

    With ``most``, a larger group comes as several tables of at most so many rows.
    """
    if most:
        batches = (batch.slice(a, most) for batch in batches for a in range(0, batch.num_rows, most))
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        values = list(zip(*(batch.column(i).to_pylist() for i in range(keys)), strict=True))
        begin = 0
        for i, value in enumerate(values):
            if value != last or most and i - begin + sum(b.num_rows for b in held) >= most:
                if i > begin:
                    held.append(batch.slice(begin, i - begin))
                if held:
                    yield pa.Table.from_batches(held)
                held, begin, last = [], i, value
        held.append(batch.slice(begin))
    if held:
        yield pa.Table.from_batches(held)


def fold(key: str, parts: int):
    """Reproducible fold number of a row: CRC-32 of the key's text modulo ``parts`` (a NULL key counts as empty)."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % parts
