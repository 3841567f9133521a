"""Look for trouble that no alert rule covers: unusual traffic, failing combinations, events put out twice."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import rules
from ..functions.timegrid import add_seconds, add_seconds_col
from ..session import saved
from ..sources.events import one_per_message, parse_rows
from . import transform as TR
from .routing import describe

DAY = 86_400
PATTERN = ["metric_type", "source", "consumer", "stream"]


def traffic_anomalies(raw: DataFrame, days: int = 7, spread: int = 16) -> DataFrame:
    """Hours in which a source sent far more or fewer messages than usual at that time of day.

    Usual is the median of the same hour on the ``days`` days before. For counts
    that vary like a Poisson variable, a squared difference of ``spread`` times the
    usual count is ``sqrt(spread)`` standard deviations. An hour can only stand out
    if it or an hour it is compared with has messages, so each counted hour is handed
    to the hours that it bears on, and quiet sources cost nothing.
    """
    rows = parse_rows(raw).select("msg_id", "arrival_ts", "readable", TR.first_present(F.col("fields"), rules.FIELD_ALIASES["source"]).alias("source"))
    counts = one_per_message(rows).filter("readable").groupBy("source", F.date_trunc("hour", "arrival_ts").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    first, last = (F.date_trunc("hour", F.lit(t)) for t in raw.agg(F.min("arrival_ts"), F.max("arrival_ts")).first())
    seen = counts.select("source", "hour", "n", F.explode(F.sequence(F.lit(0), F.lit(days))).alias("back"))
    seen = seen.withColumn("hour", add_seconds_col(F.col("hour"), F.col("back").cast("long") * DAY))
    seen = seen.filter((F.col("hour") >= add_seconds(first, days * DAY)) & (F.col("hour") < last))
    judged = seen.groupBy("source", "hour").agg(
        F.coalesce(F.max(F.when(F.col("back") == 0, F.col("n"))), F.lit(0)).cast("long").alias("messages"),
        F.sort_array(F.collect_list(F.when(F.col("back") > 0, F.col("n"))), asc=False).alias("before"),
    )
    # days without messages have no entry and come last
    usual = F.coalesce(F.try_element_at("before", F.lit(days // 2 + 1)), F.lit(0)).cast("long")
    judged = judged.withColumn("expected", usual).withColumn("_over", F.col("messages") - F.col("expected"))
    return judged.filter(F.col("_over") * F.col("_over") > spread * F.greatest("expected", F.lit(1))).select(
        "source", "hour", "messages", "expected", F.when(F.col("_over") > 0, "surge").otherwise("drop").alias("direction")
    )


def _subsets(names: list[str]):
    """An array with every choice of the columns ``names`` that has no NULL among the chosen; the others are NULL."""
    choices = []
    for bits in range(1 << len(names)):
        chosen = [n for i, n in enumerate(names) if bits >> i & 1]
        whole = F.struct(*[(F.col(n) if n in chosen else F.lit(None).cast("string")).alias(n) for n in names])
        present = F.lit(True)
        for n in chosen:
            present = present & F.col(n).isNotNull()
        choices.append(F.when(present, whole))
    return F.array_distinct(F.array_compact(F.array(*choices)))


def _same(names: list[str], a: str, b: str):
    """Whether two frames agree in all of ``names``, NULLs included."""
    same = F.lit(True)
    for n in names:
        same = same & F.col(f"{a}.{n}").eqNullSafe(F.col(f"{b}.{n}"))
    return same


def failure_patterns(raw: DataFrame, deliveries: DataFrame, attempts: DataFrame, least: int = 5, times: int = 2) -> DataFrame:
    """Smallest combinations of type, source, first consumer and stream whose messages fail unusually often.

    A combination stands out with at least ``least`` failed messages and ``times``
    the failed share of all messages. It is left out if a part of it stands out by
    itself. Messages are counted once per full combination; the counts of the parts are
    sums over those few rows.
    """
    log = one_per_message(describe(parse_rows(raw)).select("msg_id", "metric_type", "source", "stream"))
    taken = deliveries.groupBy("msg_id").agg(F.min(F.struct("delivered_at", "delivery_id", "consumer"))["consumer"].alias("consumer"))
    failed = attempts.filter(F.col("error_type").isNotNull()).select("msg_id", F.lit(1).alias("_failed")).distinct()
    cells = log.join(taken, "msg_id").join(failed, "msg_id", "left").groupBy(*PATTERN).agg(
        F.count(F.lit(1)).alias("messages"), F.count("_failed").alias("failed")
    )
    sums = cells.select(F.explode(_subsets(PATTERN)).alias("p"), "messages", "failed").groupBy("p").agg(
        F.sum("messages").alias("messages"), F.sum("failed").alias("failed")
    ).select("p.*", "messages", "failed")
    empty = F.coalesce(*PATTERN).isNull()
    overall = sums.filter(empty).select((F.col("failed") / F.col("messages")).alias("share")).scalar()
    total = [sums.filter(empty).select(c).scalar().cast("decimal(19,0)") for c in ("messages", "failed")]
    exact = lambda c: F.col(c).cast("decimal(19,0)")
    out = sums.filter(~empty & (F.col("failed") >= least)).filter(exact("failed") * total[0] >= times * (exact("messages") * total[1]))
    # every part of a combination but itself
    parts = out.select(F.struct(*PATTERN).alias("w"), F.explode(_subsets(PATTERN)).alias("p")).filter(~_same(PATTERN, "w", "p"))
    implied = parts.alias("x").join(out.alias("o"), _same(PATTERN, "p", "o")).select("w.*").distinct()
    left = out.alias("o").join(implied.alias("i"), _same(PATTERN, "o", "i"), "left_anti")
    return left.select(*PATTERN, "messages", "failed", (F.col("failed") / F.col("messages") / overall).alias("times_overall"))


def repeated_output_events(ledger: DataFrame, raw: DataFrame) -> DataFrame:
    """Event ids that several processed messages carry, and the keys whose changed values let them pass as new.

    ``ledger`` needs msg_id, arrival_ts, fingerprint, event_id and outcome. Only messages whose
    event id comes again are looked up in ``raw`` for their values, which are compared by their SHA-256.
    """
    out = saved(ledger.filter((F.col("outcome") == "processed") & (F.col("event_id") != "")).select("msg_id", "event_id", "arrival_ts", "fingerprint"), "output-events")
    ids = saved(out.groupBy("event_id").agg(
        F.count(F.lit(1)).alias("outputs"), F.min("arrival_ts").alias("first_arrival"), F.max("arrival_ts").alias("last_arrival"),
        F.count_distinct("fingerprint").alias("fingerprints"),
    ).filter("outputs > 1"), "repeated-events")
    again = saved(out.join(ids.select("event_id"), "event_id", "left_semi").select("msg_id", "event_id"), "repeated-outputs")
    content = F.map_filter("fields", lambda k, v: ~k.isin(*rules.FINGERPRINT_EXCLUDED_KEYS))
    values = F.transform(F.map_entries(content), lambda e: F.struct(e["key"].alias("key"), F.unhex(F.sha2(e["value"], 256)).alias("value")))
    bodies = parse_rows(raw.join(again.select("msg_id"), "msg_id", "left_semi")).select("msg_id", values.alias("values"))
    keys = again.join(one_per_message(bodies), "msg_id").select("event_id", F.explode("values").alias("e")).groupBy("event_id", "e.key").agg(
        F.count(F.lit(1)).alias("n"), F.min("e.value").alias("_least"), F.max("e.value").alias("_most")
    )
    changed = keys.join(ids.select("event_id", "outputs"), "event_id").filter("_least != _most OR n < outputs")
    changed = changed.groupBy("event_id").agg(F.array_sort(F.collect_list("key")).alias("changed_keys"))
    return ids.join(changed, "event_id", "left").withColumn("changed_keys", F.coalesce("changed_keys", F.array().cast("array<string>")))
