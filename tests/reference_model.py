"""A sequential pure-Python model of the routing rules, used to check the Spark jobs."""

from __future__ import annotations

import hashlib
import json
import re

ALIASES = {
    "event_type": ("eventType", "event_type", "type"),
    "data": ("body", "data", "payload"),
    "source_timestamp": ("created_at", "timestamp", "ts"),
    "source": ("origin", "source"),
    "event_id": ("eventId", "event_id", "id"),
}
NOISE = {"heartbeat", "ping", "health_check", "test_event"}
CATEGORIES = [("user", "user_activity"), ("order", "commerce"), ("payment", "commerce"), ("system", "infrastructure"),
              ("alert", "monitoring"), ("error", "monitoring"), ("log", "observability")]
# in order of precedence
PRIORITIES = [("error", "high"), ("alert", "high"), ("payment_failed", "high"), ("system_critical", "high"),
              ("log", "low"), ("analytics", "low"), ("user_pageview", "low")]


def parse(text):
    if text is None:
        return None
    try:
        obj = json.loads(text)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    return {k: v if isinstance(v, str) else json.dumps(v, separators=(",", ":"), ensure_ascii=False)
            for k, v in obj.items() if v is not None}


def fingerprint(fields):
    kept = {k: v for k, v in fields.items() if k not in ("retry_count", "timestamp")}
    return hashlib.sha256(json.dumps(kept, sort_keys=True).encode()).hexdigest()


def snake(name):
    """Walk the characters and open a new word where the case or a digit says so."""
    out = []
    for i, c in enumerate(name):
        if "A" <= c <= "Z" and i:
            before, after = name[i - 1], name[i + 1 : i + 2]
            if "a" <= before <= "z" or before.isdecimal() or ("A" <= before <= "Z" and "a" <= after <= "z"):
                out.append("_")
        out.append("_" if c in "- " else c.lower())
    return "".join(out)


def category(t):
    t = t if t is not None else "unknown"
    return next((c for p, c in CATEGORIES if t.startswith(p)), "general")


def priority(t):
    return next((level for start, level in PRIORITIES if (t or "").startswith(start)), "normal")


def ledger(rows, ttl_s=86400.0, releases=()):
    """rows: iterable of (msg_id, arrival_ts datetime, seq, fields_json). Returns msg_id -> dict.

    ``releases`` holds (fingerprint, datetime) pairs; a release ends the active claim and is applied
    before a message at the same instant.
    """
    uniq = {}
    for m, ts, seq, body in rows:
        uniq.setdefault(m, (ts, seq, body))
    out = {}
    claims = {}
    events = [(ts, 1, seq, m, body) for m, (ts, seq, body) in uniq.items()]
    events += [(ts, 0, 0, fp, None) for fp, ts in releases]
    for ts, kind, seq, m, body in sorted(events, key=lambda e: (e[0], e[1], e[2], e[3])):
        if kind == 0:
            c = claims.get(m)
            if c is not None and c <= ts.timestamp() < c + ttl_s:
                claims.pop(m)
            continue
        fields = parse(body)
        if fields is None:
            out[m] = {"outcome": "failed", "error_type": "processing_error", "metric_type": "unknown"}
            continue
        metric = fields.get("event_type", fields.get("type", "unknown"))
        fp = fingerprint(fields)
        c = claims.get(fp)
        if c is not None and ts.timestamp() < c + ttl_s:
            out[m] = {"outcome": "duplicate", "error_type": None, "metric_type": metric}
            continue
        claims[fp] = ts.timestamp()
        norm = {f: next((fields[k] for k in keys if k in fields), None) for f, keys in ALIASES.items()}
        et = snake(norm["event_type"]) if norm["event_type"] is not None else None
        if (et in NOISE) or (not et and not norm["data"]):
            out[m] = {"outcome": "filtered", "error_type": None, "metric_type": metric}
        elif et is None:
            out[m] = {"outcome": "failed", "error_type": "transformation_error", "metric_type": metric}
        else:
            out[m] = {"outcome": "processed", "error_type": None, "metric_type": metric,
                      "category": category(et), "priority": priority(et), "event_type": et}
    return out
