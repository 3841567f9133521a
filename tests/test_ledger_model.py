import pandas as pd
import pytest

from ledgerline.operators import routing

from . import reference_model


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_ledger_matches_sequential_model(spark, data_root, folder):
    path = f"{data_root}/{folder}/raw_messages.parquet"
    raw = pd.read_parquet(path)
    want = reference_model.ledger(
        (r.msg_id, r.arrival_ts.to_pydatetime(), r.seq, r.fields_json) for r in raw.itertuples()
    )
    wide = routing.full_ledger(spark.read.parquet(path))
    got = wide.select("msg_id", "outcome", "error_type", "metric_type", "category", "priority", "event_type").toPandas()
    assert len(got) == len(want) and got.msg_id.is_unique
    mismatches = []
    for r in got.itertuples():
        w = want[r.msg_id]
        g = {"outcome": r.outcome, "error_type": r.error_type, "metric_type": r.metric_type}
        if r.outcome == "processed":
            g.update(category=r.category, priority=r.priority, event_type=r.event_type)
        if g != w:
            mismatches.append((r.msg_id, g, w))
    assert not mismatches, mismatches[:5]
