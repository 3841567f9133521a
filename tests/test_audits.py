"""Audits of failures and replays against sequential models over all rows."""

import datetime as dt
from collections import Counter, defaultdict

import pytest
from ledgerline.operators import audits, routing
from ledgerline.sources.tables import SCHEMAS, attempts, load

from .helpers import T0, raw_frame


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_next_event_of_a_key(spark):
    """Ties, other days, keys without events and events without a time."""
    t = lambda h: T0 + dt.timedelta(hours=h)
    asked = spark.createDataFrame([("a", t(1), 1), ("a", t(5), 2), ("a", t(80), 3), ("b", t(1), 4), (None, t(1), 5)], "k string, at timestamp, id int")
    events = spark.createDataFrame([("a", t(1), "y"), ("a", t(5), "z"), ("a", t(60), "q"), ("a", t(60), "p"), ("a", None, "n")], "k string, at timestamp, e string")
    got = {r.id: r.next and r.next.e for r in audits.next_after(asked, events, "k", "at", "e", "next").collect()}
    assert got == {1: "z", 2: "p", 3: None, 4: None}


def lost(ledger, failures):
    """Goes through each content's kept copies in order."""
    kept, skipped = defaultdict(list), defaultdict(list)
    for r in sorted((r for r in ledger if r.fingerprint), key=lambda r: (r.arrival_ts, r.seq)):
        if r.duplicate:
            skipped[r.claim_id].append(r.arrival_ts)
        else:
            kept[r.fingerprint].append((r, r.outcome == "processed" and failures[r.msg_id] >= 3))
    return {
        (r.msg_id, fp, r.claimed_at, len(skipped[r.msg_id]), max(skipped[r.msg_id]), next((k.msg_id for k, f in rows[i + 1 :] if not f), None))
        for fp, rows in kept.items() for i, (r, failed) in enumerate(rows) if failed and skipped[r.msg_id]
    }


def test_lost_content_of_made_up_messages(spark):
    order = {"type": "order_created", "data": "{}"}
    ledger = routing.full_ledger(raw_frame(spark, [(h * 3600, order) for h in (0, 1, 25, 26, 50, 75, 76)]))
    ids = {r.seq: r.msg_id for r in ledger.select("seq", "msg_id").collect()}
    tries = [(i, ids[m], "w", T0, T0, "processing_error", "x") for i, m in enumerate([0] * 3 + [2] * 4 + [4] * 2 + [5] * 3)]
    got = {r.msg_id: r for r in audits.lost_content_audit(ledger, spark.createDataFrame(tries, SCHEMAS["attempts"])).collect()}
    assert {(ids[0], ids[4]), (ids[2], ids[4]), (ids[5], None)} == {(m, r.recovered_by) for m, r in got.items()}
