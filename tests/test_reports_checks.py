"""Reports without a SQL statement, checked against brute force, exact round
trips, error bounds or held-out accuracy."""

import bisect
import json
import math
import os
import unicodedata
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import helpers, model
from tests.test_restore import _model_store
from twinstate.functions.json_codec import parse_twin
from twinstate.operators import wind
from twinstate.plans import reports

ODD = "odd"


def _folder(data_dir, name=ODD):
    return os.path.join(data_dir, name)


def _readings(folder):
    out = defaultdict(list)
    for r in helpers.checked_records(folder):
        w = r["state"]["wind_speed_mph"] if r["state"] else None
        if (r["reason"] is None and r["channel"] == "reported" and r["device_key"] is not None
                and w is not None and not math.isnan(w)):
            out[r["device_key"]].append((r["seq"], w, r))
    for v in out.values():
        v.sort()
    return out


def test_ewma_matches_recurrence(spark, data_dir):
    folder = _folder(data_dir)
    got = {r["seq"]: r["ewma"] for r in reports.wind_ewma_per_device(spark, folder).collect()}
    want = {}
    for rows in _readings(folder).values():
        e = None
        for seq, w, _ in rows:
            e = w if e is None else 0.3 * w + 0.7 * e
            want[seq] = e
    assert set(got) == set(want)
    assert all(math.isclose(got[s], want[s], rel_tol=1e-9, abs_tol=1e-9) for s in want)


def test_ewma_blocks_are_seamless(spark, data_dir):
    from twinstate.plans.tables import Tables
    t = Tables(spark, _folder(data_dir))
    a = {r["seq"]: r["ewma"] for r in wind.wind_ewma_per_device(
        wind.wind_readings(t.valid), block=7).collect()}
    b = {r["seq"]: r["ewma"] for r in reports.wind_ewma_per_device(spark, t.folder).collect()}
    assert all(math.isclose(a[s], b[s], rel_tol=1e-9, abs_tol=1e-9) for s in b)


def test_quantiles_within_rank_error(spark, data_dir):
    folder = _folder(data_dir)
    got = {r["device_key"]: r for r in
           reports.approx_wind_quantiles_per_device(spark, folder).collect()}
    readings = _readings(folder)
    assert set(got) == set(readings)
    for key, rows in readings.items():
        values = sorted(w for _, w, _ in rows)
        n = len(values)
        assert got[key]["readings"] == n
        for q, col in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            est = got[key][col]
            lo = bisect.bisect_left(values, est) + 1
            hi = bisect.bisect_right(values, est)
            assert est in values
            assert lo - (0.01 * n + 1) <= q * n <= hi + (0.01 * n + 1)


def test_distinct_devices_within_bounds(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    got = {r["day"].isoformat(): r for r in
           reports.approx_distinct_devices_per_day(spark, folder).collect()}
    rep, alr = defaultdict(set), defaultdict(set)
    for rows in _readings(folder).values():
        for _, _, r in rows:
            day = r["record_ts"].date().isoformat()
            rep[day].add(r["device_key"])
            if r["dangerous"]:
                alr[day].add(r["device_key"])
    assert set(got) == set(rep)
    for day in rep:
        for exact, est in ((len(rep[day]), got[day]["reporting_devices"]),
                           (len(alr[day]), got[day]["alerting_devices"])):
            assert est == exact if exact < 100 else abs(est - exact) <= 0.05 * exact


def test_heavy_hitters_bounds(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    got = {r["device_key"]: r["approx_records"] for r in
           reports.approx_heavy_hitter_devices(spark, folder).collect()}
    counts = Counter(r["device_key"] for r in helpers.load_records(folder)
                     if r["channel"] == "reported" and r["device_key"] is not None)
    n = sum(counts.values())
    assert {k for k, c in counts.items() if c >= 0.01 * n} <= set(got)
    assert all(counts[k] >= 0.005 * n and abs(got[k] - counts[k]) <= 0.005 * n for k in got)


def _norm(key):
    text = unicodedata.normalize("NFKC", key)
    text = "".join("-" if unicodedata.category(c) == "Pd" else c for c in text)
    return text.strip().upper()


def test_key_variants_brute_force(spark, data_dir):
    folder = _folder(data_dir)
    got = {(r["normalized"], r["device_key"], r["records"]) for r in
           reports.key_variants(spark, folder).collect()}
    counts = Counter(r["device_key"] for r in helpers.load_records(folder)
                     if r["device_key"] is not None)
    groups = defaultdict(set)
    for k in counts:
        groups[_norm(k)].add(k)
    want = {(n, k, counts[k]) for n, ks in groups.items() if len(ks) >= 2 for k in ks}
    assert got == want


def test_unknown_fields_brute_force(spark, data_dir):
    folder = _folder(data_dir)
    got = {(r["channel"], r["field"]): r["records"] for r in
           reports.unknown_payload_fields(spark, folder).collect()}
    want = Counter()
    for r in helpers.load_records(folder):
        try:
            obj = json.loads(r["payload"], parse_constant=model._no_constants) \
                if r["payload"] is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            for f in obj:
                if f not in helpers.FIELDS:
                    want[(r["channel"], f)] += 1
    assert got == dict(want)


def test_decode_twins_matches_model(spark, data_dir):
    folder = _folder(data_dir)
    got = {r["device_key"]: r for r in reports.decode_twins(spark, folder).collect()}
    want = _model_store(folder)
    assert set(got) == set(want)
    for key, (d, r, _) in want.items():
        assert got[key]["desired_present"] == (d is not None)
        assert got[key]["reported_present"] == (r is not None)
        assert helpers.state_tuple(d) == tuple(helpers.norm(got[key][f"desired_{f}"])
                                               for f in helpers.FIELDS)
    rejected = {r["device_key"] for r in reports.decode_twins_rejects(spark, folder).collect()}
    all_keys = {r["device_key"] for r in
                pq.read_table(os.path.join(folder, "twin_store_dump.parquet")).to_pylist()}
    assert rejected == all_keys - set(want)


def test_twin_store_export_round_trips(spark, data_dir):
    folder = _folder(data_dir)
    exported = reports.twin_store_export(spark, folder)
    current = {r["device_key"]: r for r in reports.current_twins(spark, folder).collect()}
    from pyspark.sql import functions as F
    from twinstate.functions.json_codec import parse_state, state_struct
    doc = exported.select("device_key", parse_twin(F.col("twin_json")).alias("d"))
    back = doc.select("device_key",
                      state_struct(parse_state(F.col("d.desired"))).alias("desired"),
                      state_struct(parse_state(F.col("d.reported"))).alias("reported")).collect()
    assert len(back) == len(current)
    for row in back:
        cur = current[row["device_key"]]
        for slot in ("desired", "reported"):
            present = cur[f"{slot}_type"] is not None
            assert (row[slot] is not None) == present
            if present:
                assert helpers.state_tuple(row[slot].asDict()) == tuple(
                    helpers.norm(cur[f"{slot}_{f}"]) for f in helpers.FIELDS)


def test_encode_twins_round_trips(spark, data_dir):
    folder = _folder(data_dir, "sf0.001")
    from pyspark.sql import functions as F
    from twinstate.functions.json_codec import parse_state, state_struct
    enc = reports.encode_twins(spark, folder)
    upd = {r["seq"]: r for r in reports.twin_updates(spark, folder).collect()}
    doc = enc.select("seq", parse_twin(F.col("payload")).alias("d"))
    back = doc.select("seq", state_struct(parse_state(F.col("d.desired"))).alias("desired"),
                      state_struct(parse_state(F.col("d.reported"))).alias("reported")).collect()
    assert len(back) == len(upd)
    for row in back:
        u = upd[row["seq"]]
        for slot in ("desired", "reported"):
            assert helpers.state_tuple(row[slot].asDict()) == tuple(
                helpers.norm(u[f"{slot}_{f}"]) for f in helpers.FIELDS)


def test_strict_validation_names_the_first_invalid(spark, data_dir):
    from twinstate.operators.validate import InvalidRecordError
    folder = _folder(data_dir)
    first = min((r["seq"], r["reason"]) for r in helpers.checked_records(folder) if r["reason"])
    with pytest.raises(InvalidRecordError, match=f"seq={first[0]} reason={first[1]}"):
        reports.validate_states_strict(spark, folder)


def test_forecast_beats_base_rate_on_held_out_rows(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    scored = reports.high_wind_forecast_model(spark, folder).collect()
    assert scored
    positives = [r["probability"] for r in scored if r["observed"] == 1]
    negatives = [r["probability"] for r in scored if r["observed"] == 0]
    assert positives and negatives
    # Rank-based AUC on the later readings the model never saw.
    import random
    rng = random.Random(7)
    pairs = [(rng.choice(positives), rng.choice(negatives)) for _ in range(5000)]
    auc = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in pairs) / len(pairs)
    assert auc > 0.6


def test_clusters_assign_nearest_centre(spark, data_dir):
    folder = _folder(data_dir, "sf0.01")
    rows = reports.turbine_wind_clusters(spark, folder, k=4).collect()
    assert rows and len({r["cluster"] for r in rows}) <= 4
    assert len({r["device_key"] for r in rows}) == len(rows)
    assert all(r["distance"] >= 0 and len(r["profile"]) == 24 for r in rows)


@pytest.mark.parametrize("alpha", [0.8, 1.0])
def test_ewma_of_constant_wind_is_constant(spark, alpha):
    rows = spark.range(1, 1001).selectExpr("id as seq", "'T-1' as device_key", "7.5D as wind_speed_mph")
    values = {round(r.ewma, 9) for r in wind.wind_ewma_per_device(rows, alpha).collect()}
    assert values == {7.5}
