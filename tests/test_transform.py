from pyspark.sql import functions as F

from ledgerline.functions import text as T
from ledgerline.operators import routing
from ledgerline.operators import transform as TR
from ledgerline.sources import events as EV

from .helpers import raw_frame


SNAKE = {
    "DNSLookup": "dns_lookup", "readFTPFolder7AB": "read_ftp_folder7_ab", "Door Opened": "door_opened", "m.n": "m.n", "parcelSent": "parcel_sent",
    "bus-late": "bus_late", "Tea-Break": "tea_break", "KLmNOp": "k_lm_n_op", "y٤Z": "y٤_z", "  Wide ": "__wide_", "ÉtéFini": "étéfini", "ＢＣｄ": "ｂｃｄ", "q__R": "q__r",
}


def test_snake_case(spark):
    rows = spark.createDataFrame([(n,) for n in SNAKE], "n string").select("n", T.snake_case(F.col("n")).alias("s")).collect()
    assert {r.n: r.s for r in rows} == SNAKE


def _transform(spark, bodies):
    events = EV.readable_events(raw_frame(spark, bodies))
    return {r.msg_id.split("-")[1]: r for r in TR.transform_events(events).collect()}


def test_aliases_rules_and_filters(spark):
    # invented events
    bodies = [
        {"type": "userMoved", "payload": "[7]"}, {"eventType": "OrderPacked"}, {"type": "Test-Event"}, {"event_type": "ping"}, {"type": "pinged"},
        {"type": "errorDisk"}, {"type": "analytics"}, {"type": "user_left", "shoe": "42"}, {"type": "x", "event_type": "y", "eventType": "z"},
        {"type": "x", "data": "k", "body": ""}, {"origin": "pump"}, {"body": "{}"}, {"type": "", "payload": "k"}, {"type": "system_boot"}, {"type": "t", "data": "ñ\U0001F30D"},
    ]
    out = _transform(spark, bodies)
    assert not {"2", "3", "10"} & set(out)
    expected = {
        "0": ("user_moved", "[7]", "user_activity", "normal"), "1": ("order_packed", None, "commerce", "normal"), "4": ("pinged", None, "general", "normal"),
        "5": ("error_disk", None, "monitoring", "high"), "6": ("analytics", None, "general", "low"), "7": ("user_left", None, "user_activity", "normal"),
        "8": ("z", None, "general", "normal"), "9": ("x", "", "general", "normal"), "13": ("system_boot", None, "infrastructure", "normal"),
    }
    assert {k: (out[k].event_type, out[k].data, out[k].category, out[k].priority) for k in expected} == expected
    assert dict(out["7"].metadata) == {"shoe": "42"} and out["8"].metadata is None
    assert (out["11"].valid, out["11"].event_type, out["12"].valid) == (False, None, True)
    assert out["14"].data_size_bytes == 2
    arrived = {r.msg_id.split("-")[1]: r.arrival_ts for r in raw_frame(spark, bodies).collect()}
    assert all(out[k].processed_at == arrived[k] for k in out)


def test_metric_type_and_validation_message(spark):
    raw = raw_frame(spark, [{"type": "k", "event_type": "m", "eventType": "n"}, {"data": "x"}, "not json"])
    led = {r.msg_id.split("-")[1]: r for r in routing.route_events(raw).collect()}
    assert led["0"].metric_type == "m" and led["0"].outcome == "processed"
    assert led["1"].outcome == "failed" and led["1"].error_type == "transformation_error"
    assert led["1"].error_message == "Transformed event missing required fields: ['event_type']"
    assert led["1"].metric_type == "unknown"
    assert led["2"].outcome == "failed" and led["2"].error_type == "processing_error" and led["2"].fingerprint is None
