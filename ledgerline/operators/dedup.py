"""Content fingerprints and the anchored-expiry duplicate rule.

Rule: per fingerprint, messages are visited in (arrival_ts, seq) order. A
message is kept when no claim is active and then claims the fingerprint for
``ttl`` seconds from its own arrival; messages arriving while a claim is
active are duplicates and do not extend it (copies at 0, 20, 30 and 50 h
keep 0 and 30).

How it scales, for every key alike:

* Most contents arrive a few times. Their messages are shuffled once, and each
  key's sorted list decides them all. Only keys with very many messages go
  through the next steps.
* Their messages are reduced to the earliest one of each key and minute, by a
  partial aggregation. What is gathered per key therefore grows with the
  minutes of the period and not with the key's messages, also for a content
  that makes up a third of the log.
* Claims are found by walking a key's minutes in order. Only where a claim
  runs out in the middle of a minute that holds later messages must the
  messages of that one minute be read; the walk then goes on from there.
* Operator releases end the active claim, after which nothing is claimed, so
  releases cut a key's timeline into independent segments; the same steps run
  with (fingerprint, segment) as the key.
* A carried claim is the first point of its key's walk, so a backfill by day
  and a stream use the same steps as the whole log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import jsontext, rules
from ..functions.timegrid import MICROS, add_seconds, slice_index
from ..session import checkpoint_root, saved

_ORDER = ("arrival_ts", "seq", "msg_id")

#: A claim's lifetime is walked in this many steps: minutes, for a lifetime of a day.
STEPS_PER_TTL = 1440

#: A key with a larger share of all messages in one slice is decided without a shuffle.
HEAVY_SHARE = 0.001

#: Messages of one key that are decided together in memory; keys with more are walked.
GATHERED = 5_000


def add_fingerprint(events: DataFrame, fields: str = "fields") -> DataFrame:
    return events.withColumn("fingerprint", jsontext.fingerprint(F.col(fields)))


def _point() -> Column:
    return F.struct(F.unix_micros("arrival_ts").alias("us"), F.col("seq").alias("seq"), F.col("msg_id").alias("msg_id"))


_STOP = "struct<us:bigint,seq:bigint,msg_id:string,last:bigint>"


def _stop(point: Column, last: Column) -> Column:
    """One step of a walk: its earliest message and the time of its latest one."""
    return F.struct(point["us"].alias("us"), point["seq"].alias("seq"), point["msg_id"].alias("msg_id"), last.alias("last"))


def _walk(path: Column, ttl_us: int) -> Column:
    """Claims along a key's stops; ``ask`` is set where one runs out between a stop's first and last message."""
    start = F.struct(
        F.lit(None).cast("bigint").alias("ends"), F.lit(None).cast("bigint").alias("ask"),
        F.array().cast(f"array<{_STOP}>").alias("claims"),
    )

    def step(state, stop):
        claimed = F.struct(
            (stop["us"] + F.lit(ttl_us)).alias("ends"), state["ask"].alias("ask"),
            F.concat(state["claims"], F.array(stop)).alias("claims"),
        )
        unclear = F.struct(state["ends"].alias("ends"), state["ends"].alias("ask"), state["claims"].alias("claims"))
        return (
            F.when(state["ask"].isNotNull(), state)
            .when(state["ends"].isNull() | (stop["us"] >= state["ends"]), claimed)
            .when(stop["last"] >= state["ends"], unclear)
            .otherwise(state)
        )

    return F.aggregate(path, start, step)


def find_claims(rows: DataFrame, keys: list[str], ttl: int, carried: DataFrame | None = None) -> DataFrame:
    """All claims of the given messages: keys, claim_ts, claim_seq, claim_id and the ``ttl``-wide ``_slice``.

    ``carried`` holds at most one earlier, perhaps still open claim per key, in
    the same columns; it is returned among the claims. A claim outlasts its
    slice, so a key has at most one per slice.
    """
    checkpoint_root(rows.sparkSession)
    points = rows.select(*keys, *_ORDER)
    if carried is not None:
        earlier = carried.select(
            *keys, F.col("claim_ts").alias("arrival_ts"), F.col("claim_seq").alias("seq"), F.col("claim_id").alias("msg_id")
        )
        points = points.unionByName(earlier)
    ttl_us = ttl * MICROS
    width = max(ttl_us // STEPS_PER_TTL, 1)
    points = points.withColumn("_step", F.floor(F.unix_micros("arrival_ts") / F.lit(width)).cast("long"))
    steps = points.groupBy(*keys, "_step").agg(F.min(_point()).alias("first"), F.max(F.unix_micros("arrival_ts")).alias("last"))
    walks = steps.groupBy(*keys).agg(F.array_sort(F.collect_list(_stop(F.col("first"), F.col("last")))).alias("path"))
    found = None
    while True:
        walked = walks.withColumn("walk", _walk(F.col("path"), ttl_us)).select(
            *keys, "walk.claims", "walk.ask",
            F.when(F.col("walk.ask").isNotNull(), F.filter("path", lambda p: p["us"] >= F.col("walk.ask"))).alias("path"),
        ).checkpoint()
        claims = walked.select(*keys, F.explode("claims").alias("c"))
        claimed = found is None
        found = claims if claimed else found.unionByName(claims)
        asking = walked.filter(F.col("ask").isNotNull()).drop("claims")
        if asking.isEmpty():
            break
        if claimed:
            # later rounds need the messages of these keys alone
            points = points.join(asking.select(*keys), keys, "left_semi").checkpoint()
        asked = asking.select(*keys, "ask", F.floor(F.col("ask") / F.lit(width)).cast("long").alias("_step"))
        answers = (
            points.join(asked, [*keys, "_step"]).filter(F.unix_micros("arrival_ts") >= F.col("ask"))
            .groupBy(*keys).agg(F.min(_point()).alias("next"))
        )
        walks = asking.join(answers, keys).select(
            *keys, F.concat(F.array(_stop(F.col("next"), F.col("next.us"))), F.col("path")).alias("path")
        )
    at = F.timestamp_micros("c.us")
    return found.select(
        *keys, at.alias("claim_ts"), F.col("c.seq").alias("claim_seq"), F.col("c.msg_id").alias("claim_id"),
        slice_index(at, ttl).alias("_slice"),
    )


def decide(rows: DataFrame, claims: DataFrame, keys: list[str], ttl: int, heavy_share: float = HEAVY_SHARE) -> DataFrame:
    """Decide every message from the claims (at most one per key and slice).

    A message at or after its own slice's claim is decided by that claim; an
    earlier one falls inside the claim of the slice before. Both claims of a key
    and slice are put into one row first, so messages are joined once. Keys that
    hold more than ``heavy_share`` of all messages in a slice number less than
    ``1 / heavy_share``: their claims are broadcast, and their messages stay where they are.
    """
    checkpoint_root(rows.sparkSession)
    at = [*keys, "_slice"]
    rows = rows.select(*keys, *_ORDER, slice_index(F.col("arrival_ts"), ttl).alias("_slice"))
    claim = F.struct("claim_ts", "claim_seq", "claim_id")
    nothing = F.lit(0).cast("long").alias("_n")
    own = claims.select(*at, claim.alias("_own"), nothing)
    prev = claims.select(*keys, (F.col("_slice") + 1).alias("_slice"), claim.alias("_prev"), nothing)
    counts = rows.groupBy(*at).agg(F.count(F.lit(1)).alias("_n"))
    known = own.unionByName(prev, allowMissingColumns=True).unionByName(counts, allowMissingColumns=True)
    known = known.groupBy(*at).agg(F.max("_own").alias("_own"), F.max("_prev").alias("_prev"), F.sum("_n").alias("_n")).filter("_n > 0").checkpoint()
    many = heavy_share * (known.agg(F.sum("_n")).first()[0] or 0)
    heavy = F.broadcast(known.filter(F.col("_n") > many))
    out = rows.join(heavy, at).unionByName(rows.join(heavy.select(*at), at, "left_anti").join(known, at))
    after_own = F.col("_own").isNotNull() & (
        F.struct("arrival_ts", "seq") >= F.struct(F.col("_own.claim_ts").alias("arrival_ts"), F.col("_own.claim_seq").alias("seq"))
    )
    deciding = F.when(after_own, F.col("_own")).otherwise(F.col("_prev"))
    out = out.withColumn("_claim", deciding)
    return out.select(
        *keys, *_ORDER, (F.col("msg_id") != F.col("_claim.claim_id")).alias("duplicate"), F.col("_claim.claim_ts").alias("claimed_at"),
        add_seconds(F.col("_claim.claim_ts"), ttl).alias("expires_at"), F.col("_claim.claim_id").alias("claim_id"),
    )


def dedup_ttl(
    msgs: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS, keys=("fingerprint",), carried: DataFrame | None = None
) -> DataFrame:
    """Duplicate decisions for messages (one row per msg_id).

    Input needs msg_id, arrival_ts, seq and the key columns. Output adds
    duplicate, claimed_at, expires_at and claim_id (msg_id of the deciding
    claim). The result does not depend on file order or partitioning.
    ``carried`` holds earlier claims that may still be open (see ``find_claims``).
    """
    keys = list(keys)
    # read for the claims and again for the decisions: written once, without bodies
    rows = msgs.select(*keys, *_ORDER).dropna(subset=[*keys, "arrival_ts"])
    return decide_by_span(saved(rows, "dedup-messages"), keys, ttl, carried)


def decide_by_span(rows: DataFrame, keys: list[str], ttl: int, carried: DataFrame | None = None, gathered: int = GATHERED) -> DataFrame:
    """Decide stored messages: those of one key together, after a single shuffle, or by ``find_claims`` if there are more than ``gathered``."""
    many = None
    if rows.count() > gathered:
        # counted by a short digest of the key; keys that share one are then walked as well
        counts = rows.groupBy(F.xxhash64(*keys).alias("_key")).agg(F.count(F.lit(1)).alias("_n"))
        many = F.broadcast(saved(counts.filter(F.col("_n") > gathered).select("_key"), "dedup-many"))
        many = None if many.isEmpty() else many
    if many is None:
        return decide_gathered(rows, keys, ttl, carried)

    def part(df, how):
        return df.withColumn("_key", F.xxhash64(*keys)).join(many, "_key", how).drop("_key")

    few, rest = part(rows, "left_anti"), saved(part(rows, "left_semi"), "dedup-lasting")
    few_carried, rest_carried = (None if carried is None else part(carried, how) for how in ("left_anti", "left_semi"))
    return decide_gathered(few, keys, ttl, few_carried).unionByName(decide(rest, find_claims(rest, keys, ttl, rest_carried), keys, ttl))


def decide_gathered(rows: DataFrame, keys: list[str], ttl: int, carried: DataFrame | None = None) -> DataFrame:
    """Decide the messages of each key from their sorted list; every list must fit into memory."""
    points = rows.select(*keys, _point().alias("_p"), F.lit(True).alias("_new"))
    if carried is not None:
        claim = F.struct(F.unix_micros("claim_ts").alias("us"), F.col("claim_seq").alias("seq"), F.col("claim_id").alias("msg_id"))
        points = points.unionByName(carried.select(*keys, claim.alias("_p"), F.lit(False).alias("_new")))
    lists = points.repartition(*keys).groupBy(*keys).agg(F.sort_array(F.collect_list(F.struct("_p", "_new"))).alias("_all"))
    ttl_us = F.lit(ttl * MICROS)

    def step(claims, m):
        expired = m["_p"]["us"] >= F.try_element_at(claims, F.lit(-1))["us"] + ttl_us
        return F.when(F.coalesce(expired, F.lit(True)), F.concat(claims, F.array(m["_p"]))).otherwise(claims)

    first = F.array(F.col("_all")[0]["_p"])
    claims = F.when(F.element_at("_all", -1)["_p"]["us"] < first[0]["us"] + ttl_us, first).otherwise(
        F.aggregate("_all", F.slice(first, 1, 0), step)
    )
    each = lists.withColumn("_claims", claims).select(*keys, "_claims", F.explode("_all").alias("_m")).filter("_m._new")
    claim = F.when(F.size("_claims") == 1, F.col("_claims")[0]).otherwise(
        F.element_at(F.filter("_claims", lambda c: c <= F.col("_m._p")), -1)
    )
    each = each.select(*keys, F.col("_m._p").alias("_p"), claim.alias("_claim"))
    at = F.timestamp_micros("_claim.us")
    return each.select(
        *keys, F.timestamp_micros("_p.us").alias("arrival_ts"), F.col("_p.seq").alias("seq"), F.col("_p.msg_id").alias("msg_id"),
        (F.col("_p.msg_id") != F.col("_claim.msg_id")).alias("duplicate"), at.alias("claimed_at"),
        add_seconds(at, ttl).alias("expires_at"), F.col("_claim.msg_id").alias("claim_id"),
    )


def release_segments(msgs: DataFrame, releases: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Number of releases of the message's fingerprint at or before its arrival.

    A release at the same instant as a message is applied first. Adds
    ``segment`` (0 when none) and ``next_release`` (the first later release).
    Releases are grouped into one sorted array per fingerprint; the table of
    arrays is broadcast only when it holds at most ``broadcast_limit`` releases.
    """
    per_fp = releases.groupBy(F.col("fingerprint").alias("_rfp")).agg(
        F.array_sort(F.collect_list("released_at")).alias("_rel")
    )
    n = releases.count()
    side = F.broadcast(per_fp) if n <= broadcast_limit else per_fp
    out = msgs.join(side, msgs["fingerprint"] == side["_rfp"], "left")
    rel = F.coalesce(F.col("_rel"), F.array().cast("array<timestamp>"))
    seg = F.size(F.filter(rel, lambda r: r <= F.col("arrival_ts")))
    out = out.withColumn("segment", seg.cast("int"))
    out = out.withColumn("next_release", F.try_element_at(rel, (F.col("segment") + 1)))
    return out.drop("_rfp", "_rel")


def dedup_ttl_released(msgs: DataFrame, releases: DataFrame, ttl: int = rules.DEDUP_TTL_SECONDS) -> DataFrame:
    """The duplicate rule with releases: a release ends the active claim at once.

    Adds ``released_at``: the release that ended the deciding claim, if any.
    """
    seg = release_segments(msgs, releases)
    decided = dedup_ttl(seg, ttl, keys=("fingerprint", "segment"))
    ends = seg.select("msg_id", "next_release")
    claims = ends.withColumnRenamed("msg_id", "claim_id").withColumnRenamed("next_release", "_claim_next")
    out = decided.join(claims, "claim_id", "left")
    ended = F.col("_claim_next").isNotNull() & (F.col("_claim_next") < F.col("expires_at"))
    return out.withColumn("released_at", F.when(ended, F.col("_claim_next"))).drop("_claim_next")


def clear_fingerprints(claims: DataFrame, releases: DataFrame, broadcast_limit: int = 1_000_000) -> DataFrame:
    """Claims with the earliest release that ended them (exact fingerprint text match).

    A release ends a claim when claimed_at <= released_at < expires_at;
    unknown fingerprints match nothing and several releases act as one.
    """
    rel = releases.select(F.col("fingerprint").alias("_rfp"), "released_at")
    n = rel.count()
    side = F.broadcast(rel) if n <= broadcast_limit else rel
    hit = (F.col("fingerprint") == F.col("_rfp")) & (F.col("released_at") >= F.col("claimed_at")) & (
        F.col("released_at") < F.col("expires_at")
    )
    j = claims.join(side, hit, "left")
    return j.groupBy("fingerprint", "msg_id", "claimed_at", "expires_at").agg(F.min("released_at").alias("released_at"))


def dedup_incremental(msgs: DataFrame, out_dir: str, ttl: int = rules.DEDUP_TTL_SECONDS, slice_seconds: int = 86_400) -> DataFrame:
    """Backfill slice by slice (UTC days by default), carrying open claims on disk.

    Each slice reads only its own messages and the claims table written by
    the previous slice, writes its decisions and its own claims table, and
    can be re-run alone with the same carried claims. Returns the union of
    the written slice outputs.
    """
    spark = msgs.sparkSession
    keys = ["fingerprint"]
    # the slices' input, written once and partitioned by slice, so each run reads only its own slice
    staged = msgs.select(*keys, *_ORDER).withColumn("_part", slice_index(F.col("arrival_ts"), slice_seconds))
    staged.write.mode("overwrite").option("compression", "zstd").partitionBy("_part").parquet(f"{out_dir}/input")
    base = spark.read.parquet(f"{out_dir}/input")
    carried = None
    for part in [r[0] for r in base.select("_part").distinct().orderBy("_part").collect()]:
        rows = base.filter(F.col("_part") == part).drop("_part")
        claims_path = f"{out_dir}/claims/slice={part}"
        decisions_path = f"{out_dir}/decisions/slice={part}"
        decide_by_span(rows, keys, ttl, carried).write.mode("overwrite").option("compression", "zstd").parquet(decisions_path)
        claims = spark.read.parquet(decisions_path).filter(~F.col("duplicate")).select(
            *keys, F.col("arrival_ts").alias("claim_ts"), F.col("seq").alias("claim_seq"), F.col("msg_id").alias("claim_id")
        )
        claims = claims if carried is None else claims.unionByName(carried)
        claims.write.mode("overwrite").option("compression", "zstd").parquet(claims_path)
        claims = spark.read.parquet(claims_path)
        end = F.timestamp_micros(F.lit((part + 1) * slice_seconds * MICROS))
        carried = newest_claims(claims.filter(add_seconds(F.col("claim_ts"), ttl) > end), keys)
    return spark.read.parquet(f"{out_dir}/decisions")


def newest_claims(claims: DataFrame, keys: list[str]) -> DataFrame:
    """The latest claim of each key."""
    latest = F.max(F.struct("claim_ts", "claim_seq", "claim_id")).alias("c")
    return claims.groupBy(*keys).agg(latest).select(*keys, "c.*")
