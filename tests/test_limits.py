"""Values at the edges of what a column can hold, and text after the end of a body."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerline import session
from ledgerline.functions.jsontext import parse_object
from ledgerline.functions.timegrid import parse_source_time
from ledgerline.operators.dlq import retry_count_value
from ledgerline.operators.series import backlog_series


def column(spark, function, texts):
    return [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(function(F.col("t"))).collect()]


def test_retry_counts_keep_every_integer(spark):
    assert column(spark, retry_count_value, ["2147483647", "0000000003", "2147483648", "", "x1", None]) == [2147483647, 3, None, None, None, None]


def test_numbers_beyond_the_calendar_are_no_instant(spark):
    found = column(spark, parse_source_time, ["1741000000000", "9999999999999999", "99999999999999999999999", "12a"])
    assert found[0] is not None and found[1:] == [None] * 3


def test_nothing_may_follow_the_object(spark):
    assert column(spark, parse_object, ['{"a":"b"}{"c":"d"}', '{"a":"b"} junk}', '{"a":"b"},{"c":"d"}', ' {"a":"b"}\n']) == [None, None, None, {"a": "b"}]


def test_grid_reaches_the_last_of_two_acknowledgements(spark):
    t = lambda s: dt.datetime(2025, 3, 1, 0, 0, s)
    messages = spark.createDataFrame([("m", t(0))], "msg_id string, arrival_ts timestamp")
    acks = spark.createDataFrame([("m", t(10)), ("m", t(55)), ("n", None)], "msg_id string, acked_at timestamp")
    assert [r.backlog for r in backlog_series(messages, acks).orderBy("tick").collect()] == [1, 0, 0, 0, 0]


def test_a_cluster_needs_a_shared_folder():
    class Context:
        master = "spark://host:7077"
        getCheckpointDir = staticmethod(lambda: None)

    class Session:
        sparkContext = Context
        conf = {}

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.checkpoint_root(Session)
