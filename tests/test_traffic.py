"""Traffic, failure and output reports and the trimmed log against plain Python over all rows."""

import datetime as dt
from collections import Counter
from statistics import median

import pytest
from pyspark.sql import functions as F

from ledgerline.operators import traffic
from ledgerline.operators.transform import first_present
from ledgerline.functions.rules import FIELD_ALIASES
from ledgerline.sources.events import readable_events
from ledgerline.sources.tables import  load

from .helpers import raw_frame

HOUR = dt.timedelta(hours=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def anomalies(raw):
    """Judges every source in every hour."""
    source = first_present(F.col("fields"), FIELD_ALIASES["source"])
    hour = lambda t: t.replace(minute=0, second=0, microsecond=0)
    counts = Counter((r.source, hour(r.arrival_ts)) for r in readable_events(raw).select(source.alias("source"), "arrival_ts").collect())
    times = [r.arrival_ts for r in raw.select("arrival_ts").collect()]
    at, last, found = hour(min(times)) + 168 * HOUR, hour(max(times)), set()
    while at < last:
        for s in {s for s, _ in counts}:
            n, usual = counts[s, at], int(median(counts[s, at - 24 * d * HOUR] for d in range(1, 8)))
            if (n - usual) ** 2 > 16 * max(usual, 1):
                found.add((s, at, n, usual, "surge" if n > usual else "drop"))
        at += HOUR
    return found


def test_silence_and_surges_of_made_up_sources(spark):
    steady = [(h * 3600 + i, {"type": "a", "source": "x"}) for h in range(24 * 9) for i in range(20) if h != 180]
    burst = [(190 * 3600 + i, {"type": "a"}) for i in range(9)]
    raw = raw_frame(spark, steady + burst)
    got = {tuple(r) for r in traffic.traffic_anomalies(raw).collect()}
    assert got == anomalies(raw) and {(s, n, d) for s, _, n, _, d in got} == {("x", 0, "drop"), (None, 9, "surge")}
    assert traffic.traffic_anomalies(raw.limit(0)).count() == 0
