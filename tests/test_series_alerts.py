import datetime as dt

from pyspark.sql import functions as F

from ledgerline.operators import alerts, metrics, series

from .helpers import T0


def test_bucket_quantile_interpolates(spark):
    bounds = (0.001, 0.005, 0.01, 0.05, 0.1, 0.5, 1.0, 5.0, 10.0)
    cum = [0, 0, 0, 0, 0, 0, 0, 90, 100]
    df = spark.createDataFrame([tuple(cum) + (100,)], ", ".join(f"c{i} long" for i in range(9)) + ", n long")
    q = metrics.bucket_quantile(0.95, [F.col(f"c{i}") for i in range(9)], F.col("n"), bounds)
    assert abs(df.select(q).first()[0] - 7.5) < 1e-9
    inf = spark.createDataFrame([tuple([0] * 9) + (4,)], ", ".join(f"c{i} long" for i in range(9)) + ", n long")
    assert inf.select(metrics.bucket_quantile(0.95, [F.col(f"c{i}") for i in range(9)], F.col("n"), bounds)).first()[0] == 10.0
    empty = spark.createDataFrame([tuple([0] * 9) + (0,)], ", ".join(f"c{i} long" for i in range(9)) + ", n long")
    assert empty.select(metrics.bucket_quantile(0.95, [F.col(f"c{i}") for i in range(9)], F.col("n"), bounds)).first()[0] is None


def test_histogram_bounds_are_inclusive(spark):
    lat = spark.createDataFrame([("a", 5.0), ("a", 5.000001), ("a", 0.001)], "metric_type string, latency double")
    h = {r.le: r.bucket_count for r in metrics.latency_histogram(lat).collect()}
    assert h["0.001"] == 1 and h["5"] == 2 and h["10"] == 3 and h["+Inf"] == 3


def test_runs_pending_then_firing(spark):
    ticks = [(T0 + dt.timedelta(seconds=15 * k), 2000) for k in range(6)] + [(T0 + dt.timedelta(seconds=15 * 9), 3000)]
    df = spark.createDataFrame(ticks, "tick timestamp, backlog long")
    rt = {r.tick: r.state for r in alerts.run_ticks(df, [], 60).collect()}
    states = [rt[t.replace(tzinfo=None)] if t.replace(tzinfo=None) in rt else rt[t] for t, _ in ticks]
    assert states == ["pending"] * 4 + ["firing", "firing", "pending"]
    runs = alerts.runs(df, [], 60, "backlog").orderBy("active_since").collect()
    assert len(runs) == 2 and runs[0].firing_since is not None and runs[1].firing_since is None
    zero = alerts.runs(df, [], 0, "backlog").orderBy("active_since").collect()
    assert zero[1].firing_since == zero[1].active_since


def test_trailing_ranges_are_shuffled_before_they_are_copied(spark):
    step, midnight = 15_000_000, series.DAY_US * 20_000
    ticks = spark.createDataFrame([("a", midnight - step, 2), ("a", midnight, 3), ("b", midnight, 1)], "kind string, t long, n long")
    summed = series.trailing_sum(ticks, ["kind"], "n", 60)
    got = {(r.kind, (r["T"] - midnight) // step): r.n for r in summed.collect()}
    assert got == {("a", -1): 2, ("a", 0): 5, ("a", 1): 5, ("a", 2): 5, ("a", 3): 3, **{("b", k): 1 for k in range(4)}}
    # one shuffle, by labels and day
    plan = summed._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[-1]
    assert plan.count("Exchange") == 1


def test_counter_rate_trailing_range(spark):
    at = [T0 + dt.timedelta(seconds=s) for s in (1, 14, 15, 300)]
    df = spark.createDataFrame([("t", "e", a) for a in at], "metric_type string, error_type string, at timestamp")
    out = {r.tick: r.increase for r in series.counter_rate(df, ["metric_type", "error_type"]).collect()}
    by_s = {int((k.replace(tzinfo=dt.timezone.utc) - T0).total_seconds()): v for k, v in out.items()}
    assert by_s[15] == 3 and by_s[300] == 4 and by_s[315] == 1 and 0 not in by_s
    assert min(by_s) == 15 and max(by_s) == 300 + 285


def test_backlog_is_worked_out_from_stored_counts(spark):
    at = lambda seconds: T0 + dt.timedelta(seconds=seconds)
    messages = spark.createDataFrame([("a", at(0)), ("b", at(15)), ("c", None)], "msg_id string, arrival_ts timestamp")
    rows = [("a", at(30)), ("a", at(60)), ("b", None)]
    found = series.backlog_series(messages, spark.createDataFrame(rows, "msg_id string, acked_at timestamp"))
    assert [(r.stream_length, r.backlog) for r in found.orderBy("tick").collect()] == [(1, 1), (2, 2), (2, 1), (2, 1), (2, 1)]
    assert found.inputFiles() and all("backlog-ticks" in name for name in found.inputFiles())
