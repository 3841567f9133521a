"""Give every message one outcome: duplicate, filtered, failed or processed.

The ledger built here is the single source all sinks and counters derive
from. Its plan: bodies are decoded and described row by row, then copies are
dropped by msg_id with only the columns a job asks for; the duplicate rule
runs on a narrow (fingerprint, time, id) table, and its decisions are joined
back on msg_id, the key the described log is already partitioned by.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext, rules
from ..functions.timegrid import add_seconds
from ..session import saved
from ..sources.events import one_per_message, parse_rows
from . import dedup as D
from . import transform as TR
from .retry import invalid_envelopes

LEDGER_COLUMNS = [
    "msg_id", "stream", "arrival_ts", "seq", "fingerprint", "metric_type", "outcome", "error_type", "error_message",
]


def unreadable_message(reason) -> F.Column:
    return F.concat(F.lit("unreadable message body: "), reason)


def describe(rows: DataFrame) -> DataFrame:
    """Everything about a message that its own body tells: labels, normalized and enriched columns, faults.

    Works row by row on the output of ``parse_rows``, so it can run before
    copies are dropped; columns that a job doesn't ask for are then never shuffled.
    """
    df = D.add_fingerprint(rows)
    label = F.when(F.col("readable"), TR.metric_type(F.col("fields"))).otherwise(F.lit("unknown"))
    df = TR.normalize_event_type(TR.normalize_fields(df.withColumn("metric_type", label)))
    df = TR.validate(TR.enrich(df.withColumn("kept", TR.keep_predicate())))
    return df.withColumn("unreadable_reason", F.when(~F.col("readable"), jsontext.unreadable_reason(F.col("fields_json"))))


def with_outcomes(described: DataFrame, decisions: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS) -> DataFrame:
    """Ledger rows: described messages with the duplicate decisions of the readable ones.

    Only duplicates are joined: any other readable message holds a claim from its own arrival.
    """
    dec = decisions.filter("duplicate").select("msg_id", "duplicate", "claimed_at", "expires_at", "claim_id")
    claims = F.col("readable") & F.col("duplicate").isNull() & F.col("arrival_ts").isNotNull() & F.col("msg_id").isNotNull()
    own = {
        "claimed_at": F.col("arrival_ts"), "expires_at": add_seconds(F.col("arrival_ts"), ttl), "claim_id": F.col("msg_id"), "duplicate": F.lit(False),
    }
    outcome = (
        F.when(~F.col("readable"), F.lit("failed"))
        .when(F.col("duplicate"), F.lit("duplicate"))
        .when(~F.col("kept"), F.lit("filtered"))
        .when(~F.col("valid"), F.lit("failed"))
        .otherwise(F.lit("processed"))
    )
    df = described.join(dec, "msg_id", "left").withColumns({c: F.when(claims, v).otherwise(F.col(c)) for c, v in own.items()})
    df = df.withColumn("outcome", outcome)
    failed = F.col("outcome") == "failed"
    error_type = F.when(~F.col("readable"), F.lit(rules.ERROR_PROCESSING)).when(failed, F.lit(rules.ERROR_TRANSFORMATION))
    error_message = F.when(~F.col("readable"), unreadable_message(F.col("unreadable_reason"))).when(
        failed, TR.validation_message(F.col("missing_fields"))
    )
    return df.withColumn("error_type", error_type).withColumn("error_message", error_message)


def fingerprints(raw: DataFrame) -> DataFrame:
    """msg_id, arrival_ts, seq and content fingerprint of every readable message."""
    rows = D.add_fingerprint(parse_rows(raw)).select("msg_id", "arrival_ts", "seq", "fingerprint")
    return one_per_message(rows).filter(F.col("fingerprint").isNotNull())


def full_ledger(raw: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS, releases: DataFrame | None = None, whole: bool = False) -> DataFrame:
    """Wide ledger: every column of the parsed, deduplicated and transformed message.

    With ``whole``, for jobs that want most columns, copies are dropped before bodies are
    described, so that each body is shuffled once and not with all that follows from it.
    """
    readable = fingerprints(raw)
    if releases is None:
        decisions = D.dedup_ttl(readable, ttl)
    else:
        decisions = D.dedup_ttl_released(readable, releases, ttl)
    described = describe(parse_rows(one_per_message(raw))) if whole else one_per_message(describe(parse_rows(raw)))
    return with_outcomes(described, decisions, ttl)


#: What the duplicate rule and the outcomes need to know about a message.
DECIDING_COLUMNS = ["msg_id", "arrival_ts", "seq", "fingerprint", "readable", "kept", "valid", "missing_fields", "unreadable_reason"]


def describe_narrow(raw: DataFrame, columns: list[str]) -> DataFrame:
    """The named columns of :func:`describe` and those that decide outcomes, for jobs that want no bodies; copies are kept."""
    described = describe(parse_rows(raw))
    return described.select(*[c for c in described.columns if c in DECIDING_COLUMNS or c in columns])


def narrow_ledger(raw: DataFrame, columns: list[str], ttl: int = rules.DEDUP_TTL_SECONDS) -> DataFrame:
    """The named columns of :func:`full_ledger`, for jobs that want no bodies.

    Every body is decoded once: what the columns and the duplicate rule need is
    written without bodies, and both read it from there.
    """
    described = saved(one_per_message(describe_narrow(raw, columns)), "described-messages")
    readable = described.select("fingerprint", "arrival_ts", "seq", "msg_id").dropna(subset=["fingerprint", "arrival_ts"])
    return with_outcomes(described, D.decide_by_span(readable, ["fingerprint"], ttl), ttl).select(*columns)


def route_events(raw: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS) -> DataFrame:
    return narrow_ledger(raw, LEDGER_COLUMNS, ttl)


def route_selected(
    raw: DataFrame, ids: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS, releases: DataFrame | None = None, known: DataFrame | None = None
) -> DataFrame:
    """Wide ledger rows of the messages named in ``ids`` (column ``msg_id``), as in :func:`full_ledger`.

    Whether a message is a duplicate depends only on messages with its content,
    so only those go through the duplicate rule, and only the named messages
    are described and joined. ``known`` are the stored :func:`fingerprints` of the
    log, if there are any; else they are worked out once and stored.
    """
    named = ids.select("msg_id").distinct()
    known = saved(fingerprints(raw), "fingerprints") if known is None else known
    contents = known.join(named, "msg_id", "left_semi").select("fingerprint").distinct()
    copies = known.join(contents, "fingerprint", "left_semi")
    decisions = D.dedup_ttl(copies, ttl) if releases is None else D.dedup_ttl_released(copies, releases, ttl)
    return with_outcomes(one_per_message(describe(parse_rows(raw.join(named, "msg_id", "left_semi")))), decisions, ttl)


PROCESSED_COLUMNS = [
    "msg_id", "stream", "arrival_ts", "seq", "event_id", "event_type", "source", "source_timestamp", "data",
    "metadata", "processed_at", "category", "priority", "data_size_bytes",
]


def processed_events(ledger: DataFrame) -> DataFrame:
    return ledger.filter(F.col("outcome") == "processed").select(*PROCESSED_COLUMNS)


def to_store(routed: DataFrame) -> DataFrame:
    """The wide ledger with each form of a body only where a table of :func:`sink_tables` shows it, so that none is stored twice."""
    shown = {
        "fields_json": ~F.col("readable"), "fields": F.col("error_type") == rules.ERROR_TRANSFORMATION,
        "data": F.col("outcome") == "processed", "metadata": F.col("outcome") == "processed",
    }
    return routed.withColumns({c: F.when(needed, F.col(c)) for c, needed in shown.items()})


#: The tables that routing feeds, by name, from the wide ledger.
SINKS = {
    "ledger": lambda routed: routed.select(*LEDGER_COLUMNS),
    "decisions": lambda routed: routed.filter("readable").select(
        "msg_id", "fingerprint", "arrival_ts", "duplicate", "claimed_at", "expires_at"
    ),
    "claims": lambda routed: routed.filter(F.col("readable") & ~F.col("duplicate")).select(
        "fingerprint", "msg_id", "seq", "claimed_at", "expires_at"
    ),
    "processed": processed_events,
    "dead_letters": invalid_envelopes,
    "quarantine": lambda routed: routed.filter(~F.col("readable")).select(
        "msg_id", "stream", "arrival_ts", "seq", "fields_json", F.col("unreadable_reason").alias("reason")
    ),
}


def sink_tables(routed: DataFrame) -> dict[str, DataFrame]:
    """All tables of ``SINKS``."""
    return {name: rows(routed) for name, rows in SINKS.items()}


def validation_failures(events: DataFrame) -> DataFrame:
    """Readable, unfiltered messages that fail validation, naming the missing fields.

    Works on readable events alone: validation does not depend on the
    duplicate rule, so no fingerprint or shuffle on content is needed.
    """
    df = TR.validate(TR.enrich(TR.normalized(events).filter("kept")))
    bad = df.filter(~F.col("valid"))
    return bad.select(
        "msg_id", "arrival_ts", "missing_fields", TR.validation_message(F.col("missing_fields")).alias("error_message")
    )


def category_priority_counts(ledger: DataFrame) -> DataFrame:
    return (
        ledger.filter(F.col("outcome") == "processed")
        .groupBy("category", "priority")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
