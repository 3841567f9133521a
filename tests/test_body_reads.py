"""Jobs over the ledger decode each message body as seldom as they can."""

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import routing

from .helpers import raw_frame

ATTEMPTS = "attempt_id long, msg_id string, worker string, started_at timestamp, finished_at timestamp, error_type string, error_message string"


@pytest.fixture
def log(spark):
    """A log of made-up bodies, and the number of bodies read from it so far."""
    reads = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def read(body):
        reads.add(1)
        return body

    bodies = [{"type": "order", "data": str(i % 7)} for i in range(20)] + [{"data": "x"}, "no json"]
    raw = raw_frame(spark, bodies).localCheckpoint()
    return raw.withColumn("fields_json", read.asNondeterministic()("fields_json")), reads, len(bodies)


def test_ledger_without_bodies_reads_each_once(log):
    raw, reads, n = log
    assert routing.route_events(raw).count() == n
    assert reads.value == n


def test_selected_messages_share_stored_fingerprints(log):
    raw, reads, n = log
    ids = raw.select("msg_id").limit(3)
    known = routing.saved(routing.fingerprints(raw), "fingerprints")
    before = reads.value
    assert routing.route_selected(raw, ids, known=known).count() == 3
    assert reads.value - before <= 2 * n


def test_stored_ledger_holds_each_body_once(spark):
    # made-up bodies: processed, duplicate, failed and unreadable
    routed = routing.full_ledger(raw_frame(spark, [{"type": "order", "data": "1", "tenant": "a"}] * 2 + [{"data": "x"}, "no json"]))
    stored = routing.to_store(routed)
    forms = [F.col(c).isNotNull().cast("int") for c in ("fields_json", "fields", "data")]
    assert {r.outcome: r.n for r in stored.select("outcome", sum(forms).alias("n")).collect()} == {"processed": 1, "duplicate": 0, "failed": 1}
    for name, rows in routing.sink_tables(stored).items():
        assert sorted(map(str, rows.collect())) == sorted(map(str, routing.sink_tables(routed)[name].collect())), name
