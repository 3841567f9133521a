"""Streamed jobs against the batch ones: late rows, restarts and a repeated micro-batch."""

import datetime as dt
import json
import shutil

import pytest

from ledgerline.operators import routing
from ledgerline.sources.tables import SCHEMAS
from ledgerline.streaming import jobs, sinks

from .helpers import T0

ORDER = {"event_type": "order_created", "data": "{}"}


def _write(spark, folder, number, rows):
    """One more file of the log; rows are (hours, body) made up for the test."""
    log = [
        (f"m{hours}", "events", T0 + dt.timedelta(hours=hours), int(hours * 10), body if isinstance(body, str) else json.dumps(body))
        for hours, body in rows
    ]
    spark.createDataFrame(log, SCHEMAS["raw_messages"]).coalesce(1).write.parquet(f"{folder}/raw_messages.parquet/part={number}")


def _rows(frame, *columns):
    return sorted(tuple(r) for r in frame.select(*columns).collect())


def test_late_rows_and_a_repeated_batch_leave_the_batch_result(spark, tmp_path):
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    files = [
        [(10, ORDER), (40, ORDER), (41, "no json")],
        [(70, ORDER), (71, {"data": "x"})],
        [(5, ORDER), (10, ORDER)],  # earlier than all others: the copy at 10 h becomes a duplicate
    ]

    def run(checkpoint):
        jobs.route_stream(sinks.table_stream(spark, source, "raw_messages", 1), out, checkpoint=checkpoint)

    for number, rows in enumerate(files):
        _write(spark, source, number, rows)
        run(str(tmp_path / "checkpoint"))

    def check():
        raw = spark.read.schema(SCHEMAS["raw_messages"]).parquet(f"{source}/raw_messages.parquet")
        want = routing.sink_tables(routing.full_ledger(raw))
        for name, key in (("ledger", "msg_id"), ("processed", "msg_id"), ("dead_letters", "dlq_id"), ("quarantine", "msg_id")):
            assert _rows(jobs.routed_table(spark, out, name), key) == _rows(want[name], key)
        outcomes = dict(_rows(jobs.routed_table(spark, out, "ledger"), "msg_id", "outcome"))
        assert outcomes == {
            "m5": "processed", "m10": "duplicate", "m40": "processed", "m41": "failed", "m70": "processed", "m71": "failed",
        }
        assert _rows(jobs.processed_counts(spark, out), "metric_type", "count") == [("order_created", 3)]

    check()
    # a stop after the last batch wrote its tables but before the stream noted it
    shutil.copytree(tmp_path / "checkpoint", tmp_path / "again", ignore=lambda d, names: [
        n for n in names if d.endswith("commits") and n.strip(".").split(".")[0] == "2"
    ])
    run(str(tmp_path / "again"))
    check()


def test_ledger_streamed_without_bodies_is_the_same_and_keeps_none(spark, tmp_path):
    source, outs = str(tmp_path / "in"), [str(tmp_path / n) for n in ("whole", "narrow")]
    for number, rows in enumerate([[(10, ORDER), (40, ORDER), (41, "no json")], [(5, ORDER), (71, {"data": "x"})]]):
        _write(spark, source, number, rows)
        for out, bodies in zip(outs, (True, False), strict=True):
            jobs.route_stream(sinks.table_stream(spark, source, "raw_messages", 1), out, bodies=bodies)
    for name in ("ledger", "decisions", "claims"):
        whole, narrow = (sorted(map(str, jobs.routed_table(spark, out, name).collect())) for out in outs)
        assert whole == narrow
    for table in ("log", "routed"):
        assert not {"fields_json", "fields", "data", "metadata"} & set(spark.read.parquet(f"{outs[1]}/{table}").columns)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"
