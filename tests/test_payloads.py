"""Typed event tables against a plain Python reading of each payload."""

import json
import math

import pytest

from ledgerline.operators.payloads import EVENT_TYPES, MEMBERS, typed_events


def typed(text):
    """``valid`` and the columns of one payload."""
    nothing = dict.fromkeys(MEMBERS)
    try:
        found = json.loads(text or "", parse_constant=lambda c: 1 / 0)
    except (ValueError, ZeroDivisionError):
        return False, nothing
    if not isinstance(found, dict):
        return False, nothing
    out = {}
    for name, kind in MEMBERS.items():
        value = found.get(name)
        if value is not None:
            if kind == "string" and not isinstance(value, str) or kind != "string" and type(value) not in (int, float):
                return False, nothing
            if kind == "bigint" and (type(value) is float or not -(2**63) <= value < 2**63):
                return False, nothing
            if kind == "double":
                try:
                    value = float(value)
                except OverflowError:
                    return False, nothing
                if math.isinf(value):
                    return False, nothing
        out[name] = value
    return True, out


def test_payloads_of_every_kind(spark):
    payloads = [
        None, "", "{}", "[1]", '"text"', "null", "{", '{"amount": 1} x', '{"other": [1, {"amount": "x"}]}',
        '{"amount": 12.5, "items": 3, "user_id": "u\\"1\\\\", "status": ""}', '{"amount": "12.5"}', '{"amount": 1e400}', '{"amount": 1E2}',
        '{"amount": 12345678901234567890123.5}', '{"amount": ' + "9" * 400 + "}", '{"items": 1.0}', '{"items": 1e2}', '{"items": 9223372036854775808}',
        '{"items": -9223372036854775808}', '{"items": true}', '{"items": "3"}', '{"user_id": 7}', '{"user_id": null, "plan": " a\'b "}',
        '{"user_id": 7, "user_id": "u"}', '{"user_id": "u", "user_id": null}', '{"User_id": 7, "email": "é\\u00e9\\n$1"}', '{"page": {"a": "b"}}', '{"page": "{}"}',
        '{"amount": NaN}', '{"amount": -0.1}', '{"user\\u005fid": "escaped name"}',
    ]
    rows = [(str(i), EVENT_TYPES[i % 9], p) for i, p in enumerate(payloads)] + [("other", "order_deleted", "{}")]
    events = spark.createDataFrame(rows, "msg_id string, event_type string, data string").selectExpr("*", "timestamp_seconds(1) AS arrival_ts")
    got = {int(r.msg_id): (r.valid, {m: r[m] for m in MEMBERS}) for r in typed_events(events).collect()}
    assert got == {i: typed(p) for i, p in enumerate(payloads)}
