"""Test helpers: raw-log frames built in the test, and frame comparison."""

from __future__ import annotations

import datetime as dt
import json
import pandas as pd

UTC = dt.timezone.utc
T0 = dt.datetime(2025, 3, 1, tzinfo=UTC)

RAW_SCHEMA = "msg_id string, stream string, arrival_ts timestamp, seq bigint, fields_json string"


def raw_frame(spark, bodies, start=T0, step_s=1.0, stream="events"):
    """A raw log with one message per body; bodies are dicts (JSON-encoded) or raw text."""
    rows = []
    for i, b in enumerate(bodies):
        if isinstance(b, tuple):
            offset_s, b = b
        else:
            offset_s = i * step_s
        ts = start + dt.timedelta(seconds=offset_s)
        text = json.dumps(b) if isinstance(b, dict) else b
        rows.append((f"{int(ts.timestamp() * 1000)}-{i}", stream, ts, i, text))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def _is_missing(v) -> bool:
    try:
        return v is None or bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if _is_missing(v):
        return None
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=UTC)
        return v.astimezone(UTC).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return float(v)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(pdf: pd.DataFrame, cols) -> list[tuple]:
    out = [tuple(_norm(r[c]) for c in cols) for _, r in pdf.iterrows()]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def duck(sql: str, data_dir: str) -> pd.DataFrame:
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ["raw_messages", "deliveries", "attempts", "dead_letters", "dlq_replays", "fingerprint_releases", "worker_events"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _key(t):
    return tuple((x is None, "" if isinstance(x, float) else str(x)) for x in t)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, tol: float = 1e-6) -> None:
    """Same columns and the same multiset of rows; floats compared with a tolerance."""
    assert list(got.columns) == list(want.columns)
    g = sorted((tuple(_norm(r[c]) for c in got.columns) for _, r in got.iterrows()), key=_key)
    w = sorted((tuple(_norm(r[c]) for c in want.columns) for _, r in want.iterrows()), key=_key)
    assert len(g) == len(w)
    for a, b in zip(g, w):
        for x, y in zip(a, b):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None and abs(x - y) <= tol * max(1.0, abs(x), abs(y)), (a, b)
            else:
                assert x == y, (a, b)
