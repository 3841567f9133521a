"""Normalize, filter, enrich and validate events: pure column expressions.

All steps are projections over the ``fields`` map, so Spark fuses them into
one whole-stage-codegen projection with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions import text as T


def first_present(fields: Column, keys) -> Column:
    """Value of the first key of ``keys`` present in the map ('' counts as present)."""
    return F.coalesce(*[fields[k] for k in keys])


def raw_event_type(fields: Column, aliases=rules.FIELD_ALIASES) -> Column:
    """The winning type text exactly as written (before snake-casing)."""
    return first_present(fields, aliases["event_type"])


def metric_type(fields: Column) -> Column:
    """Counter label: raw ``event_type``, else ``type``, else 'unknown' (``eventType`` ignored)."""
    return F.coalesce(fields["event_type"], fields["type"], F.lit("unknown"))


def normalize_fields(df: DataFrame, fields: str = "fields", aliases=rules.FIELD_ALIASES) -> DataFrame:
    """Fold the key spellings into five canonical columns and keep the rest as metadata."""
    f = F.col(fields)
    out = df
    for name, keys in aliases.items():
        out = out.withColumn(name, first_present(f, keys))
    alias_keys = [k for keys in aliases.values() for k in keys]
    extra = F.map_filter(f, lambda k, v: ~k.isin(*alias_keys))
    return out.withColumn("metadata", F.when(F.size(extra) > 0, extra))


def normalize_event_type(df: DataFrame) -> DataFrame:
    return df.withColumn("event_type", T.snake_case(F.col("event_type")))


def drop_noise_predicate(noise=rules.NOISE_TYPES) -> Column:
    return ~T.is_noise(F.col("event_type"), noise)


def drop_empty_predicate() -> Column:
    return ~(T.blank(F.col("event_type")) & T.blank(F.col("data")))


def keep_predicate(noise=rules.NOISE_TYPES) -> Column:
    """True for events that pass both filters (noise types, empty type and data)."""
    return drop_noise_predicate(noise) & drop_empty_predicate()


def enrich(df: DataFrame, processed_at: Column | None = None) -> DataFrame:
    """processed_at, category, payload size (characters) and priority.

    ``processed_at`` defaults to the arrival time so that reruns and
    backfills reproduce their output exactly.
    """
    et = F.col("event_type")
    return (
        df.withColumn("processed_at", processed_at if processed_at is not None else F.col("arrival_ts"))
        .withColumn("category", T.categorize(et))
        .withColumn("data_size_bytes", F.length("data").cast("int"))
        .withColumn("priority", T.priority(et))
    )


def validate(df: DataFrame) -> DataFrame:
    """valid is false when a required field is missing; names the missing fields."""
    missing = F.array_compact(
        F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in rules.REQUIRED_FIELDS])
    )
    return df.withColumn("missing_fields", missing).withColumn("valid", F.size(missing) == 0)


def validation_message(missing: Column) -> Column:
    """The failure text, with the field list written like a Python list."""
    listed = F.concat(F.lit("['"), F.array_join(missing, "', '"), F.lit("']"))
    return F.concat(F.lit(rules.VALIDATION_MESSAGE_PREFIX), listed)


EVENT_COLUMNS = [
    "msg_id", "event_id", "event_type", "source", "source_timestamp", "data", "metadata",
    "processed_at", "category", "priority", "data_size_bytes", "valid",
]


def normalized(events: DataFrame) -> DataFrame:
    """Normalized columns for every readable message, with a ``kept`` flag (not filtered)."""
    out = normalize_event_type(normalize_fields(events))
    return out.withColumn("kept", keep_predicate())


def transform_events(events: DataFrame) -> DataFrame:
    """Readable events -> the fixed event shape; filtered events are dropped."""
    out = validate(enrich(normalized(events).filter("kept")))
    return out.select(*EVENT_COLUMNS)
