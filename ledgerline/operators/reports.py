"""Reports over the ledger, the parsed log and processed events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions import text as T
from ..functions.jsontext import canonical_text
from ..functions.ranking import top_k
from ..functions.timegrid import iso_utc_text, parse_source_time, seconds_between
from . import transform as TR


def _count_if(cond) -> F.Column:
    return F.sum(F.when(cond, 1).otherwise(0)).cast("long")


def outcome_counts_daily(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy(F.to_date("arrival_ts").alias("day"), "outcome").agg(F.count(F.lit(1)).alias("messages"))


def _outcome_split(ledger: DataFrame, keys) -> DataFrame:
    o = F.col("outcome")
    return ledger.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("messages"),
        *[_count_if(o == name).alias(name) for name in rules.OUTCOMES],
    )


def ledger_totals(ledger: DataFrame) -> DataFrame:
    return _outcome_split(ledger, ["stream"]).select("stream", "messages", *rules.OUTCOMES)


def source_health_daily(ledger: DataFrame) -> DataFrame:
    df = ledger.withColumn("day", F.to_date("arrival_ts"))
    return _outcome_split(df, ["day", "source"]).select(
        "day", "source", "messages", "processed", "filtered", "duplicate", "failed"
    )


def processed_counts(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(F.col("outcome") == "processed")
        .groupBy("metric_type")
        .agg(F.count(F.lit(1)).alias("count"))
        .select("metric_type", F.lit("success").alias("status"), "count")
    )


def duplicate_count(ledger: DataFrame) -> DataFrame:
    return ledger.agg(_count_if(F.col("outcome") == "duplicate").alias("duplicates"))


def filtered_breakdown(ledger: DataFrame) -> DataFrame:
    df = ledger.filter(F.col("outcome") == "filtered").withColumn("raw_type", TR.raw_event_type(F.col("fields")))
    reason = F.when(T.is_noise(F.col("event_type")), F.col("event_type")).otherwise(F.lit("empty"))
    return df.groupBy(reason.alias("reason")).agg(
        F.count(F.lit(1)).alias("messages"),
        (F.count_distinct("raw_type") + F.max(F.col("raw_type").isNull().cast("int"))).cast("long").alias("raw_types"),
    )


def event_type_catalog(events: DataFrame) -> DataFrame:
    """One row per raw type text with its normalized form, rules and volume."""
    counts = events.groupBy(TR.raw_event_type(F.col("fields")).alias("raw_type")).agg(
        F.count(F.lit(1)).alias("messages")
    )
    et = T.snake_case(F.col("raw_type"))
    return counts.select(
        "raw_type", et.alias("event_type"), T.categorize(et).alias("category"), T.priority(et).alias("priority"),
        T.is_noise(et).alias("noise"), "messages",
    )


def alias_conflicts(events: DataFrame, aliases=rules.FIELD_ALIASES) -> DataFrame:
    """Messages carrying two or more spellings of one field, and whether they disagree."""
    f = F.col("fields")
    per_field = []
    for field, keys in aliases.items():
        present = F.filter(
            F.array(*[F.struct(F.lit(k).alias("k"), f[k].alias("v")) for k in keys]), lambda e: e["v"].isNotNull()
        )
        per_field.append(F.struct(F.lit(field).alias("field"), present.alias("present")))
    df = events.select(F.explode(F.array(*per_field)).alias("x")).select("x.field", "x.present")
    df = df.filter(F.size("present") >= 2)
    df = df.select(
        "field",
        F.array_join(F.array_sort(F.transform("present", lambda e: e["k"])), ",").alias("keys"),
        F.col("present")[0]["k"].alias("winner"),
        (F.size(F.array_distinct(F.transform("present", lambda e: e["v"]))) > 1).alias("differs"),
    )
    return df.groupBy("field", "keys").agg(
        F.first("winner").alias("winner"), F.count(F.lit(1)).alias("messages"), _count_if(F.col("differs")).alias("disagree")
    )


def key_frequency(events: DataFrame) -> DataFrame:
    keys = events.select(F.explode(F.map_keys("fields")).alias("key_name"), "arrival_ts")
    return keys.groupBy("key_name").agg(
        F.count(F.lit(1)).alias("messages"),
        F.min("arrival_ts").alias("first_seen"),
        F.max("arrival_ts").alias("last_seen"),
    ).withColumn("alias", F.col("key_name").isin(*rules.ALIAS_KEYS))


def source_lag_report(events: DataFrame, late_seconds: int = 3600) -> DataFrame:
    f = F.col("fields")
    df = events.select(
        TR.first_present(f, rules.FIELD_ALIASES["source"]).alias("source"),
        TR.first_present(f, rules.FIELD_ALIASES["source_timestamp"]).alias("st"),
        "arrival_ts",
    )
    df = df.withColumn("_t", parse_source_time(F.col("st")))
    df = df.withColumn("lag", F.when(F.col("_t").isNotNull(), seconds_between(F.col("arrival_ts"), F.col("_t"))))
    return df.groupBy("source").agg(
        _count_if(F.col("st").isNotNull()).alias("with_time"),
        _count_if(F.col("st").isNotNull() & F.col("_t").isNull()).alias("unparsed"),
        _count_if(F.col("lag") > late_seconds).alias("late"),
        _count_if(F.col("lag") < 0).alias("ahead"),
        F.max("lag").alias("max_lag_seconds"),
    )


def duplicate_clusters(decided: DataFrame) -> DataFrame:
    return (
        decided.groupBy("fingerprint")
        .agg(
            F.count(F.lit(1)).alias("messages"),
            _count_if(~F.col("duplicate")).alias("kept"),
            _count_if(F.col("duplicate")).alias("duplicates"),
            F.min("arrival_ts").alias("first_arrival"),
            F.max("arrival_ts").alias("last_arrival"),
        )
        .filter(F.col("messages") >= 2)
    )


def top_duplicate_fingerprints(decided: DataFrame, raw: DataFrame, top: int = 20) -> DataFrame:
    """The ``top`` contents with the most duplicates and the fields of their earliest message.

    The earliest message of each selected content comes from the duplicate
    decisions; only those few bodies are fetched from the log and parsed.
    """
    from ..functions import jsontext

    clusters = duplicate_clusters(decided).filter(F.col("duplicates") > 0)
    head = top_k(clusters, [F.col("duplicates").desc(), F.col("fingerprint").asc()], top)
    # at most `top` fingerprints and message ids: bounded broadcasts
    firsts = (
        decided.join(F.broadcast(head.select("fingerprint")), "fingerprint", "left_semi")
        .groupBy("fingerprint")
        .agg(F.min(F.struct("arrival_ts", "seq", "msg_id")).alias("_first"))
        .select("fingerprint", F.col("_first.msg_id").alias("msg_id"))
    )
    bodies = raw.join(F.broadcast(firsts), "msg_id").dropDuplicates(["msg_id"])
    fields = jsontext.with_parsed_object(bodies, "fields_json", "fields").select("fingerprint", "fields")
    out = head.join(fields, "fingerprint", "left")
    return out.select("rank", "fingerprint", "duplicates", "messages", "fields")


WIRE_COLUMNS = [
    "event_id", "event_type", "source", "source_timestamp", "data", "metadata", "processed_at", "category",
    "data_size_bytes", "priority",
]


def processed_to_wire(processed: DataFrame) -> DataFrame:
    """The string map written to the output stream; absent (NULL) fields are left out.

    ``metadata`` is key-sorted JSON text, in the form that fingerprints are taken of.
    """
    processed = processed.withColumn("metadata", F.when(F.col("metadata").isNotNull(), canonical_text(F.col("metadata"), ())))
    values = {
        "processed_at": iso_utc_text(F.col("processed_at")),
        "data_size_bytes": F.col("data_size_bytes").cast("string"),
    }
    pairs = []
    for c in WIRE_COLUMNS:
        pairs += [F.lit(c), values.get(c, F.col(c))]
    wire = F.map_filter(F.create_map(*pairs), lambda k, v: v.isNotNull())
    return processed.select("msg_id", wire.alias("wire"), F.col("metadata").alias("metadata_json"))


def payload_size_stats(processed: DataFrame) -> DataFrame:
    size = F.col("data_size_bytes")  # NULL without a payload
    return processed.groupBy("category").agg(
        F.count(F.lit(1)).alias("messages"),
        _count_if(size.isNotNull()).alias("with_data"),
        F.min(size).cast("int").alias("min_size"),
        F.max(size).cast("int").alias("max_size"),
        F.avg(size).alias("mean_size"),
    )


def largest_payloads(processed: DataFrame, top: int = 100) -> DataFrame:
    df = processed.filter(F.col("data").isNotNull())
    out = top_k(df, [F.col("data_size_bytes").desc(), F.col("msg_id").asc()], top)
    return out.select("rank", "msg_id", "event_type", "source", "data_size_bytes")


def _local_heavy(period: str, item: str, share: float):
    """Per partition: items holding at least ``share`` of the partition's rows of their period."""
    import collections

    import pandas as pd

    def scan(batches):
        counts = collections.Counter()
        totals = collections.Counter()
        for pdf in batches:
            counts.update(zip(pdf[period], pdf[item]))
            totals.update(pdf[period])
        rows = [(p, i) for (p, i), n in counts.items() if n >= share * totals[p]]
        yield pd.DataFrame(rows, columns=[period, item])

    return scan


def heavy_hitters(df: DataFrame, period: str, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of a period's rows, with their exact counts.

    An item with ``share`` of a period overall holds at least ``share`` of that
    period's rows in some partition, so each partition proposes its locally
    heavy items (at most 1/share per period) and only those candidates are
    counted, with a partial aggregation. The shuffle carries candidates and
    their counts, not every (period, item) pair.
    """
    narrow = df.select(period, item)
    schema = f"{period} {narrow.schema[period].dataType.simpleString()}, {item} {narrow.schema[item].dataType.simpleString()}"
    candidates = narrow.mapInPandas(_local_heavy(period, item, share), schema).distinct()
    counts = narrow.join(candidates, [period, item], "left_semi").groupBy(period, item).agg(
        F.count(F.lit(1)).alias("estimate")
    )
    totals = df.groupBy(period).agg(F.count(F.lit(1)).alias("day_messages"))
    out = counts.join(F.broadcast(totals), period)
    return out.filter(F.col("estimate") >= F.lit(share) * F.col("day_messages"))
