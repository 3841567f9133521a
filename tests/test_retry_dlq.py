import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import dlq

from .helpers import T0

ATT = "attempt_id bigint, msg_id string, worker string, started_at timestamp, finished_at timestamp, error_type string, error_message string"


def _ts(s):
    return T0 + dt.timedelta(seconds=s)


DL = "dlq_id string, original_stream string, original_id string, event_data string, error_message string, retry_count string, dead_lettered_at string"
RP = "request_id bigint, dlq_id string, requested_at timestamp, target_stream string, requested_by string"


def test_replay_wraps_undecodable_text_and_ignores_unknown_ids(spark):
    dead = spark.createDataFrame(
        [
            ("10-0", "events", "1-1", "oops", "error1", "1", "2025-03-01T00:00:00+00:00"),
            ("10-1", "", "1-2", "[1]", "error2", "x", "2025-03-01T00:00:01Z"),
            ("9-5", "bulk", "1-3", '{"type": "a", "n": 1}', "error3", "3", "2025-03-01T00:00:02.5Z"),
        ],
        DL,
    )
    req = spark.createDataFrame(
        [
            (1, "10-0", _ts(10), None, "ops"), (2, "10-1", _ts(11), "other", "ops"), (3, "0-0", _ts(12), None, "ops"),
            (4, "10-0", _ts(13), None, "ops"), (5, "9-5", _ts(14), None, "ops"),
        ],
        RP,
    )
    rep = {r.dlq_id: r for r in dlq.replay_dead_letters(dead, req).collect()}
    assert set(rep) == {"10-0", "10-1", "9-5"}
    assert dict(rep["10-0"].fields) == {"raw": "oops"} and rep["10-0"].target_stream == "events"
    assert dict(rep["10-1"].fields) == {"raw": "[1]"} and rep["10-1"].target_stream == "other"
    assert dict(rep["9-5"].fields) == {"type": "a", "n": "1"} and rep["9-5"].target_stream == "bulk"
    audit = {r.request_id: r.status for r in dlq.replay_audit(dead, req).collect()}
    assert audit == {1: "replayed", 2: "replayed", 3: "not_found", 4: "already_replayed", 5: "replayed"}
    cur = dlq.current_dead_letters(dead, req.filter(F.col("request_id") == 3))
    listed = dlq.list_dead_letters(cur).collect()
    assert [r.dlq_id for r in listed] == ["9-5", "10-0", "10-1"]
    assert [r.retry_count for r in listed] == [3, 1, None]
    assert listed[0].event is not None and listed[1].event is None
    assert listed[0].dead_lettered_at is not None
