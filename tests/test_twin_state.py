"""The twin jobs against the plain-Python model on the test tables."""

import os

import pytest

from tests import helpers, model
from twinstate.operators import routing, twins, validate
from twinstate.operators.scan import plan_chunking
from twinstate.sources.feeds import read_feeds

SLOT_COLS = [f"{s}_{f}" for s in ("desired", "reported") for f in helpers.FIELDS]

FOLDERS = ["sf0.001", "odd"]


def _inputs(spark, folder):
    raw = read_feeds(spark, folder)
    valid = validate.valid_records(validate.check_records(raw), keep_flags=True)
    return raw, routing.merge_inputs(valid)


@pytest.mark.parametrize("name", FOLDERS)
def test_quarantine_matches_model(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    raw = read_feeds(spark, folder)
    got = {(r["seq"], r["reason"]) for r in
           validate.quarantined(validate.check_records(raw)).collect()}
    want = {(r["seq"], r["reason"]) for r in helpers.checked_records(folder) if r["reason"]}
    assert got == want


@pytest.mark.parametrize("name,rows_per_chunk,ttl_days", [
    ("odd", None, None), ("odd", 50, None), ("odd", None, 7), ("odd", 50, 1),
    ("sf0.001", 50, 7), ("sf0.001", None, 1)])
def test_twin_updates_match_model(spark, data_dir, name, rows_per_chunk, ttl_days):
    folder = os.path.join(data_dir, name)
    raw, inputs = _inputs(spark, folder)
    chunking = (plan_chunking(raw.select("device_key", "seq"), "seq", rows_per_chunk)
                if rows_per_chunk else twins.SINGLE)
    if rows_per_chunk:
        assert not chunking.single and chunking.count >= 3
    if ttl_days is None:
        df = twins.twin_updates(inputs, chunking=chunking)
    else:
        df = twins.twin_updates_with_ttl(inputs, ttl_days=ttl_days, chunking=chunking)
    got = helpers.rows_as_tuples(df.collect(), ["seq"] + SLOT_COLS)
    updates, _ = model.twin_run(helpers.twin_inputs(folder), ttl_days=ttl_days)
    want = sorted(((u[0]["seq"],) + helpers.state_tuple(u[1]) + helpers.state_tuple(u[2])
                   for u in updates), key=repr)
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_current_twins_match_model(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    _, inputs = _inputs(spark, folder)
    got = helpers.rows_as_tuples(twins.current_twins(inputs).collect(),
                                 ["device_key"] + SLOT_COLS)
    _, final = model.twin_run(helpers.twin_inputs(folder))
    want = sorted(((k,) + helpers.state_tuple(v[0]) + helpers.state_tuple(v[1])
                   for k, v in final.items()), key=repr)
    assert got == want


@pytest.mark.parametrize("rows_per_chunk", [None, 40])
def test_twin_table_matches_model(spark, data_dir, rows_per_chunk):
    folder = os.path.join(data_dir, "sf0.001")
    raw, inputs = _inputs(spark, folder)
    chunking = (plan_chunking(raw.select("device_key", "seq"), "seq", rows_per_chunk)
                if rows_per_chunk else twins.SINGLE)
    got = helpers.rows_as_tuples(twins.twin_table(inputs, chunking=chunking).collect(),
                                 ["device_key"] + SLOT_COLS + ["last_seq"])
    recs = helpers.twin_inputs(folder)
    _, final = model.twin_run(recs, ttl_days=7)
    t_end = max(model.ts_us(r["record_ts"]) for r in recs)
    s = t_end - t_end % (5 * model.MINUTE)
    want = []
    for k, (d, r, last, t_prev) in final.items():
        if r is not None:
            p = model.instant_us(r["timestamp"])
            if s > t_prev and p is not None and s - p >= 7 * model.DAY:
                continue
        want.append((k,) + helpers.state_tuple(d) + helpers.state_tuple(r) + (last["seq"],))
    assert got == sorted(want, key=repr)
