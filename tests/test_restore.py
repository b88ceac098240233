"""Resuming from an exported twin store, against the plain-Python model."""

import json
import os

import pyarrow.parquet as pq
import pytest

from tests import helpers, model
from twinstate.operators import routing, twins, validate
from twinstate.operators.scan import plan_chunking
from twinstate.plans import reports
from twinstate.plans.tables import Tables
from twinstate.sources.feeds import read_feeds


def _model_store(folder):
    rows = pq.read_table(os.path.join(folder, "twin_store_dump.parquet")).to_pylist()
    initial = {}
    for row in rows:
        try:
            doc = json.loads(row["twin_json"], parse_constant=model._no_constants)
        except ValueError:
            continue
        if not isinstance(doc, dict):
            continue
        slots, bad = [], False
        for name in ("desired", "reported"):
            value = doc.get(name)
            if value is None or value == "":
                slots.append(None)
                continue
            state, err = model.decode(json.dumps(value))
            if err:
                bad = True
            slots.append(state)
        if not bad:
            initial[row["device_key"]] = (slots[0], slots[1], row["dumped_at"])
    return initial


@pytest.mark.parametrize("rows_per_chunk", [None, 60])
def test_restore_matches_model(spark, data_dir, rows_per_chunk):
    folder = os.path.join(data_dir, "sf0.001")
    t = Tables(spark, folder)
    raw = read_feeds(spark, folder)
    inputs = routing.merge_inputs(validate.check_records(raw))
    chunking = (plan_chunking(raw.select("device_key", "seq"), "seq", rows_per_chunk)
                if rows_per_chunk else twins.SINGLE)
    df = twins.twin_updates_with_ttl(inputs, chunking=chunking, initial=reports.restored_twins(t))
    cols = ["seq"] + [f"{s}_{f}" for s in ("desired", "reported") for f in helpers.FIELDS]
    got = helpers.rows_as_tuples(df.collect(), cols)
    updates, _ = model.twin_run(helpers.twin_inputs(folder), ttl_days=7,
                                initial=_model_store(folder))
    want = sorted(((u[0]["seq"],) + helpers.state_tuple(u[1]) + helpers.state_tuple(u[2])
                   for u in updates), key=repr)
    assert got == want
