import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators import dedup as D
from ledgerline.operators import routing
from ledgerline.session import work_dir

from .helpers import T0, raw_frame

H = 3600.0
SCHEMA = "msg_id string, fingerprint string, arrival_ts timestamp, seq bigint"


def _msgs(spark, rows):
    return spark.createDataFrame(
        [(m, fp, T0 + dt.timedelta(seconds=s), seq) for m, fp, s, seq in rows], SCHEMA
    )


def _model(rows, ttl=86400.0, releases=()):
    """Sequential reference: visit messages and releases in time order."""
    events = [(s, 1, seq, m, fp) for m, fp, s, seq in rows] + [(r, 0, 0, None, fp) for fp, r in releases]
    claims, out = {}, {}
    for s, kind, seq, m, fp in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3] or "")):
        c = claims.get(fp)
        if kind == 0:
            if c is not None and c <= s < c + ttl:
                claims.pop(fp)
            continue
        if c is not None and c <= s < c + ttl:
            out[m] = True
        else:
            claims[fp] = s
            out[m] = False
    return out


def _decisions(df):
    return {r.msg_id: r.duplicate for r in df.select("msg_id", "duplicate").collect()}


def test_anchored_expiry_examples(spark):
    rows = [("a0", "f", 0, 0), ("a20", "f", 20 * H, 1), ("a30", "f", 30 * H, 2), ("a50", "f", 50 * H, 3),
            ("b0", "g", 0, 4), ("b24", "g", 24 * H, 5)]
    got = _decisions(D.dedup_ttl(_msgs(spark, rows)))
    assert got == {"a0": False, "a20": True, "a30": False, "a50": True, "b0": False, "b24": False}


def test_copies_within_one_lifetime_need_no_walk(spark, monkeypatch):
    monkeypatch.setattr(D, "find_claims", None)
    rows = [("a0", "f", 0, 0), ("a1", "f", H, 1), ("a23", "f", 23 * H, 2), ("b0", "g", 50 * H, 3)]
    assert _decisions(D.dedup_ttl(_msgs(spark, rows))) == {"a0": False, "a1": True, "a23": True, "b0": False}


def test_kept_messages_need_no_decision_to_hold_their_claim(spark):
    raw = raw_frame(spark, [{"event_type": "order_created", "data": "{}"}])
    described = routing.describe(routing.parse_rows(raw))
    decisions = D.dedup_ttl(routing.fingerprints(raw)).filter("duplicate")
    row = routing.with_outcomes(described, decisions).first()
    assert (row.outcome, row.duplicate, row.claimed_at, row.claim_id) == ("processed", False, row.arrival_ts, row.msg_id)
    assert row.expires_at - row.claimed_at == dt.timedelta(days=1)


def _random_rows(seed, n=400):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        fp = rnd.choice(["hot"] * 6 + ["k1", "k2", "k3", "k4"] + [f"u{i}"])
        rows.append((f"m{i}", fp, rnd.uniform(0, 10 * 86400), i))
    # equal instants, ordered by seq
    rows.append(("tie-a", "k1", rows[0][2], 10_000))
    rows.append(("tie-b", "k1", rows[0][2], 10_001))
    return rows


def test_decisions_match_sequential_model(spark):
    rows = _random_rows(7)
    assert _decisions(D.dedup_ttl(_msgs(spark, rows))) == _model(rows)


def test_claims_that_run_out_within_a_busy_minute(spark):
    """Several copies in each step of the walk, so that each claim ends between two messages of one step."""
    rows = [(f"m{i}", "busy", i * 0.7, i) for i in range(60_000)]
    got = _decisions(D.dedup_ttl(_msgs(spark, rows), ttl=3600))
    assert got == _model(rows, ttl=3600.0)


def test_a_hot_key_stays_spread(spark):
    """Half of the log is one content; no task gets much more than its share when it is decided."""
    hot = F.when(F.col("id") % 2 == 0, F.lit("hot")).otherwise(F.col("id").cast("string"))
    rows = spark.range(40_000).select(
        F.col("id").cast("string").alias("msg_id"), hot.alias("fingerprint"), F.timestamp_seconds(1_740_787_200 + F.col("id")).alias("arrival_ts"), F.col("id").alias("seq")
    ).repartition(8)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        out = D.dedup_ttl(rows)
        sizes = [r[1] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert sum(sizes) == 40_000 and max(sizes) < 8_000
    assert out.filter("not duplicate").count() == 20_001


def test_contents_with_many_messages_are_walked_to_the_same_decisions(spark):
    rows = _random_rows(13)
    few = D.decide_by_span(_msgs(spark, rows), ["fingerprint"], 86400, gathered=20)
    assert _decisions(few) == _model(rows)


def test_messages_are_shuffled_once(spark):
    plan = D.dedup_ttl(_msgs(spark, _random_rows(17)))._jdf.queryExecution().sparkPlan().toString()
    assert plan.count("Exchange") == 1 and "Join" not in plan


def test_partitioning_does_not_change_result(spark):
    rows = _random_rows(11)
    a = _decisions(D.dedup_ttl(_msgs(spark, rows).repartition(1)))
    b = _decisions(D.dedup_ttl(_msgs(spark, rows).repartition(7, "msg_id")))
    assert a == b


def test_incremental_equals_whole(spark):
    rows = _random_rows(3, 300)
    msgs = _msgs(spark, rows)
    inc = _decisions(D.dedup_incremental(msgs, work_dir(spark, "test-incremental")))
    assert inc == _model(rows)


def test_releases_restart_claims(spark):
    rows = _random_rows(5, 300)
    rel = [("hot", 2.5 * 86400), ("hot", 2.5 * 86400 + 10), ("k2", 4 * 86400), ("HOT", 1 * 86400), ("hot", rows[5][2])]
    releases = spark.createDataFrame(
        [(i, fp, T0 + dt.timedelta(seconds=s), "test") for i, (fp, s) in enumerate(rel)],
        "release_id bigint, fingerprint string, released_at timestamp, reason string",
    )
    got = D.dedup_ttl_released(_msgs(spark, rows), releases)
    assert _decisions(got) == _model(rows, releases=rel)
    no_rel = releases.filter(F.lit(False))
    assert _decisions(D.dedup_ttl_released(_msgs(spark, rows), no_rel)) == _model(rows)


def test_clear_fingerprints(spark):
    rows = [("a0", "f", 0, 0), ("a30", "f", 30 * H, 1), ("b0", "g", 0, 2)]
    claims = D.dedup_ttl(_msgs(spark, rows)).filter(~F.col("duplicate")).select("fingerprint", "msg_id", "claimed_at", "expires_at")
    rel = spark.createDataFrame(
        [(1, "f", T0 + dt.timedelta(hours=1), "r"), (2, "f", T0 + dt.timedelta(hours=2), "r"), (3, "F", T0, "r"),
         (4, "g", T0 + dt.timedelta(hours=24), "r")],
        "release_id bigint, fingerprint string, released_at timestamp, reason string",
    )
    got = {r.msg_id: r.released_at for r in D.clear_fingerprints(claims, rel).collect()}
    assert got["a0"].astimezone(dt.timezone.utc) == T0 + dt.timedelta(hours=1)
    assert got["a30"] is None and got["b0"] is None


def test_repeated_heartbeat_is_duplicate_not_filtered(spark):
    hb = {"type": "heartbeat", "source": "lb"}
    order = {"event_type": "order_created", "data": "{}"}
    led = {r.msg_id.split("-")[1]: r.outcome for r in routing.route_events(raw_frame(spark, [hb, hb, order, order])).collect()}
    assert led == {"0": "filtered", "1": "duplicate", "2": "processed", "3": "duplicate"}
