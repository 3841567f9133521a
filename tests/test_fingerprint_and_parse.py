import hashlib
import json

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.functions import jsontext

from .helpers import raw_frame


def _py_fingerprint(m: dict) -> str:
    kept = {k: v for k, v in m.items() if k not in ("retry_count", "timestamp")}
    return hashlib.sha256(json.dumps(kept, sort_keys=True).encode()).hexdigest()


def _fp(spark, maps):
    df = spark.createDataFrame([(m,) for m in maps], "m map<string,string>")
    return [r[0] for r in df.select(jsontext.fingerprint(F.col("m"))).collect()]


def test_known_digests(spark):
    got = _fp(spark, [{"type": "order", "id": "123"}, {}, {"retry_count": "1", "timestamp": "t"}])
    assert got[0] == "600d9099f39a831527a9686e518787414c345344e95bfb6f1d403733a67be9b7"
    assert got[1] == got[2] == "44136fa355b3678a1146ad16f7e8649e94fb4fc21fe77e8310c060f61caaff8a"


def test_ts_and_alias_keys_count(spark):
    a, b, c = _fp(spark, [{"type": "x", "ts": "1"}, {"type": "x", "ts": "2"}, {"event_type": "x", "ts": "1"}])
    assert len({a, b, c}) == 3


text = st.text(alphabet=st.characters(min_codepoint=0, max_codepoint=0x10FFFF, exclude_categories=("Cs",)), max_size=12)


@settings(max_examples=25, deadline=None)
@given(st.lists(st.dictionaries(text, text, max_size=5), min_size=1, max_size=8))
def test_matches_python_json_dumps(spark, maps):
    assert _fp(spark, maps) == [_py_fingerprint(m) for m in maps]


def test_parse_object_rules(spark):
    bodies = [
        '{"a": "x", "a": "y", "n": null, "o": {"k": [1, 2]}, "i": 12, "b": true}',
        "[1, 2]", '"text"', "null", "42", "", None, '{"a": "b"} trailing', '{"a": "b"', "{}", ' {"a": "b"} ',
    ]
    df = spark.createDataFrame([(b,) for b in bodies], "j string")
    out = df.select(jsontext.parse_object(F.col("j")).alias("m"), jsontext.unreadable_reason(F.col("j")).alias("r")).collect()
    assert dict(out[0].m) == {"a": "y", "o": '{"k":[1,2]}', "i": "12", "b": "true"}
    assert [r.m for r in out[1:7]] == [None] * 6
    assert [r.r for r in out[1:7]] == ["not_object", "not_object", "not_object", "not_object", "missing", "missing"]
    assert out[7].m is None and out[7].r == "invalid_json"
    assert out[8].m is None and out[8].r == "invalid_json"
    assert dict(out[9].m) == {} and out[9].r is None
    assert dict(out[10].m) == {"a": "b"}


def test_long_numbers_keep_their_digits(spark):
    bodies = {
        '{"a": 12345678901234567890123.5}': {"a": "12345678901234567890123.5"},
        '{"a": 12345678901234567890123.25, "s": "1.23456789012345678, \\" x", "i": 123456789012345678901}': {
            "a": "12345678901234567890123.25", "s": '1.23456789012345678, " x', "i": "123456789012345678901"
        },
        '{"a": [1.5, {"k": -0.12345678901234567890}, "é"], "b": 1e400, "c": null}': {"a": '[1.5,{"k":-0.12345678901234567890},"é"]', "b": "1e400"},
        '{"a": 1.2345678901234567, "a": 2.50}': {"a": "2.5"},
        '{1.2345678901234567: "a"}': None,
        '{"a": 01.2345678901234567}': None,
        '{"a": 1.2345678901234567.8}': None,
        '{"a": "' + '\\"1' * 50_000 + '", "b": 1.2345678901234567}': {"a": '"1' * 50_000, "b": "1.2345678901234567"},
    }
    rows = spark.createDataFrame([(b,) for b in bodies], "j string")
    assert [r.m for r in jsontext.with_parsed_object(rows, "j", "m").collect()] == list(bodies.values())
    assert [r.m for r in rows.select(jsontext.parse_object(F.col("j")).alias("m")).collect()] == list(bodies.values())
    prints = rows.limit(2).select(jsontext.fingerprint(F.map_filter(jsontext.parse_object(F.col("j")), lambda k, v: k == "a"))).distinct()
    assert prints.count() == 2


def test_wire_holds_metadata_in_fingerprint_form(spark):
    from ledgerline.operators import reports, routing

    body = {"type": "order_created", "data": "x", "tenant": 'é"', "a": "1"}
    row = reports.processed_to_wire(routing.processed_events(routing.full_ledger(raw_frame(spark, [body])))).first()
    assert row.wire["metadata"] == row.metadata_json == '{"a": "1", "tenant": "\\u00e9\\""}'
    assert "event_id" not in row.wire and row.wire["data"] == "x"
