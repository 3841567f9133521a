"""Restart recovery, incidents and stream lateness against plain loops over all rows."""

import datetime as dt
import random
from collections import defaultdict

import pytest

from ledgerline.operators import alerts as AL
from ledgerline.operators import delivery as DV
from ledgerline.sources.tables import SCHEMAS, load

from .helpers import T0


def at(seconds):
    return T0.replace(tzinfo=None) + dt.timedelta(seconds=seconds)


def held_at_starts(events, deliveries):
    """Replays the deliveries before every start."""
    by_message = defaultdict(dict)
    for d in deliveries:
        by_message[d.msg_id][d.delivery_id] = d
    found = set()
    for worker, ts in {(e.worker, e.ts) for e in events if e.action == "start"}:
        for msg_id, rows in by_message.items():
            before = [d for d in rows.values() if d.delivered_at < ts]
            if before and not any(d.acked_at and d.acked_at <= ts for d in before):
                last = max(before, key=lambda d: (d.delivered_at, d.delivery_id))
                if last.consumer == worker:
                    found.add((worker, ts, msg_id, last.delivered_at))
    return found


def test_pending_messages_of_made_up_starts(spark):
    rng = random.Random(1)
    rows = [(i, f"m{rng.randrange(12)}", rng.choice("ab"), at(rng.randrange(20)), rng.choice([None, None, at(rng.randrange(25))])) for i in range(60)]
    starts = [(w, at(t), rng.choice(["start", "start", "stop"]), "h", 1) for t in range(22) for w in "ab"]
    deliveries = spark.createDataFrame(rows, SCHEMAS["deliveries"])
    events = spark.createDataFrame(starts + starts[:5], SCHEMAS["worker_events"])
    want = held_at_starts(events.collect(), deliveries.collect())
    assert len(want) > 50
    assert {tuple(r) for r in DV.pending_at_starts(events, deliveries).collect()} == want
    assert {tuple(r) for r in DV.pending_at_starts(events, deliveries, broadcast_limit=0).collect()} == want
    assert {tuple(r) for r in DV.pending_at_starts(events, deliveries, "a").collect()} == {r for r in want if r[0] == "a"}


def merged(alerts, messages, dead):
    """Alerts merged one by one, then every row compared with every incident."""
    spans = []
    for name, severity, start, end in sorted(alerts, key=lambda a: a[2]):
        if spans and start <= spans[-1][1]:
            spans[-1][1] = max(spans[-1][1], end)
            spans[-1][2].append((name, severity))
        else:
            spans.append([start, end, [(name, severity)]])
    return [
        (a, b, "critical" if any(s == "critical" for _, s in found) else "warning", sorted({n for n, _ in found}), len(found),
         sum(a <= m <= b for m in messages), sum(d is not None and a <= d <= b for d in dead))
        for a, b, found in spans
    ]


def test_incidents_of_made_up_alerts(spark):
    rng = random.Random(3)
    alerts = []
    for _ in range(40):
        start = rng.randrange(400)
        alerts.append((rng.choice("ABC"), rng.choice(["warning", "warning", "critical"]), at(15 * start), at(15 * (start + rng.choice([0, 1, 5, 12])))))
    times = [at(rng.choice([15 * rng.randrange(420), rng.random() * 6300])) for _ in range(800)]
    frame = spark.createDataFrame(alerts, "alert string, severity string, firing_since timestamp, last_true_tick timestamp")
    messages = spark.createDataFrame([(t,) for t in times], "arrival_ts timestamp")
    dead = spark.createDataFrame([(t,) for t in [*times[:100], None]], "dead_lettered_at timestamp")
    got = [tuple(r) for r in AL.incidents(frame, messages, dead).orderBy("started_at").collect()]
    assert got == merged(alerts, times, times[:100]) and 3 < len(got) < 40
    assert AL.incidents(frame.limit(0), messages, dead).count() == 0
