"""Hand-built rows for the rules: JSON edge cases, routing, state and expiry.

All device keys, payloads and times here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from twinstate.functions.json_codec import encode_state, parse_state, state_struct
from twinstate.operators import routing, twins, validate
from twinstate.schemas import FEED

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def _raw(spark, rows):
    """rows: (seq, key, channel, payload, record_ts)."""
    df = spark.createDataFrame([(s, k, p, ts) for s, k, c, p, ts in rows], FEED)
    chans = spark.createDataFrame([(s, c) for s, _, c, _, _ in rows], "seq long, channel string")
    return df.join(chans, "seq").select("channel", "seq", "device_key", "record_ts", "payload")


def _state(power, type_, wind, minute):
    ts = (T0 + dt.timedelta(minutes=minute)).strftime("%Y-%m-%dT%H:%M:%S.000Z")
    body = {"timestamp": ts, "power": power, "type": type_}
    text = ", ".join(f'"{k}": {("null" if v is None else chr(34) + v + chr(34))}'
                     for k, v in body.items())
    wind_text = "null" if wind is None else ("\"NaN\"" if wind == "NaN" else str(wind))
    return "{" + text + f', "wind_speed_mph": {wind_text}' + "}"


CASES = [
    ("reported", '{"wind_speed_mph":40,"extra":1}', None, 40.0),
    ("reported", '{"wind_speed_mph":"40"}', None, 40.0),
    ("reported", '{"wind_speed_mph":"NaN","power":"ON"}', None, "NaN"),
    ("desired", '{"timestamp":"","wind_speed_mph":"","power":""}', None, None),
    ("desired", "{}", None, None),
    ("reported", '{"power":"OFF"}', "missing_wind", None),
    ("reported", '{"wind_speed_mph":"fast"}', "bad_number", None),
    ("reported", '{"wind_speed_mph":1,"power":"on"}', "bad_enum", None),
    ("reported", '{"wind_speed_mph":40', "malformed_json", None),
    ("reported", "[]", "malformed_json", None),
    ("reported", "{'power':'ON'}", "malformed_json", None),
    ("desired", "null", "malformed_json", None),
    ("desired", "", "malformed_json", None),
    ("reported", '{"wind_speed_mph": NaN}', "malformed_json", None),
    ("reported", None, "null_payload", None),
    ("reported", '{"wind_speed_mph":true}', "bad_number", None),
    ("desired", '{"type":" DESIRED"}', "bad_enum", None),
]


@pytest.mark.parametrize("channel,payload,reason,wind", CASES)
def test_json_rules(spark, channel, payload, reason, wind):
    raw = _raw(spark, [(1, "k", channel, payload, T0)])
    row = validate.check_records(raw).first()
    assert row["reason"] == reason
    if reason is None:
        got = row["wind_speed_mph"]
        assert (got != got) if wind == "NaN" else got == wind


def test_empty_timestamp_stays_text(spark):
    raw = _raw(spark, [(1, "k", "desired", '{"timestamp":"","power":""}', T0)])
    row = validate.check_records(raw).first()
    assert row["timestamp"] == "" and row["power"] is None


def test_null_key_alerts_but_never_feeds_the_twin(spark):
    raw = _raw(spark, [(1, None, "reported", _state("ON", "REPORTED", 80, 0), T0),
                       (2, None, "reported", _state("ON", "REPORTED", 10, 0), T0),
                       (3, None, "desired", _state("ON", "DESIRED", None, 0), T0)])
    checked = validate.check_records(raw)
    reasons = {r["seq"]: r["reason"] for r in checked.collect()}
    assert reasons == {1: None, 2: "null_key", 3: "null_key"}
    assert [r["seq"] for r in routing.detect_high_wind(checked).collect()] == [1]


# seq, key, channel, type, power, wind, minute -> expected output
ROUTING = [
    (1, "a", "reported", "REPORTED", "ON", 30, 1, None),
    (2, "a", "desired", "DESIRED", "ON", None, 2, ("twin", 2, 1)),
    (3, "a", "reported", "REPORTED", "ON", 65, 3, ("twin", 2, 3)),
    (4, "a", "reported", "REPORTED", "ON", 65.01, 4, ("alert",)),
    (5, "a", "reported", "REPORTED", "ON", 65.01, 4, ("alert",)),
    (6, "a", "reported", None, "ON", 10, 6, ("twin", 2, 3)),
    (7, "a", "reported", "REPORTED", "OFF", 90, 7, ("twin", 2, 7)),
    (8, "a", "reported", "REPORTED", None, 90, 8, ("twin", 2, 8)),
    (9, "a", "reported", "REPORTED", "ON", 20, 0, ("twin", 2, 9)),
    (10, "a", "reported", "REPORTED", "ON", 20, 0, ("twin", 2, 10)),
    (11, "a", "desired", "REPORTED", "ON", 99, 11, ("twin", 2, 11)),
    (12, "a", "reported", "DESIRED", "OFF", 5, 12, ("twin", 12, 11)),
    (13, "a", "reported", "DESIRED", "ON", 70, 13, ("alert",)),
    (14, "a", "reported", "REPORTED", "ON", "NaN", 14, ("twin", 12, 14)),
    (15, "b", "desired", "DESIRED", "ON", None, 15, None),
    (16, "c", "reported", None, "ON", 1, 16, None),
    (17, "d", "reported", "REPORTED", "ON", 80, 17, ("alert",)),
]


def test_routing_and_twin_state(spark):
    raw = _raw(spark, [(s, k, c, _state(p, t, w, m), T0 + dt.timedelta(minutes=s))
                       for s, k, c, t, p, w, m, _ in ROUTING])
    checked = validate.check_records(raw)
    alerts = {r["seq"] for r in routing.detect_high_wind(checked).collect()}
    assert alerts == {r[0] for r in ROUTING if r[7] == ("alert",)}
    commands = routing.shutdown_commands(routing.detect_high_wind(checked)).collect()
    assert all(c["power"] == "OFF" and c["type"] == "DESIRED" for c in commands)
    inputs = routing.merge_inputs(checked)
    payloads = {r[0]: _state(r[4], r[3], r[5], r[6]) for r in ROUTING}
    got = {r["seq"]: r for r in twins.twin_updates(inputs).collect()}
    want = {r[0]: r[7] for r in ROUTING if r[7] and r[7][0] == "twin"}
    assert set(got) == set(want)
    for seq, (_, d, r) in want.items():
        assert got[seq]["desired_timestamp"] in payloads[d]
        assert got[seq]["reported_timestamp"] in payloads[r]
    current = {r["device_key"]: r for r in twins.current_twins(inputs).collect()}
    assert set(current) == {"a", "b", "c"}
    assert current["c"]["desired_type"] is None and current["c"]["reported_type"] is None
    assert current["b"]["reported_type"] is None


AS_OF = "2024-01-08T00:00:00Z"
EXPIRY = [
    ("2024-01-01T00:00:00.000Z", False, 7),
    ("2024-01-01T00:00:00.001Z", True, 6),
    ("2024-01-01T23:00:00.000Z", True, 6),
    ("2024-01-10T00:00:00.000Z", True, -2),
]


def test_expiry_sweep_ages(spark):
    rows = [(f"k{i}", "2024-01-01T00:00:00.000Z", None, "ON", "DESIRED", ts, 10.0, "ON", "REPORTED")
            for i, (ts, _, _) in enumerate(EXPIRY)]
    rows += [("none", "2024-01-01T00:00:00.000Z", None, "ON", "DESIRED", None, None, None, None),
             ("bad", None, None, None, None, "yesterday", 1.0, "ON", "REPORTED")]
    schema = ("device_key string, desired_timestamp string, desired_wind_speed_mph double, "
              "desired_power string, desired_type string, reported_timestamp string, "
              "reported_wind_speed_mph double, reported_power string, reported_type string")
    table = spark.createDataFrame(rows, schema)
    kept = {r["device_key"]: r for r in twins.expire_twins(table, AS_OF).collect()}
    for i, (_, keep, age) in enumerate(EXPIRY):
        assert (f"k{i}" in kept) == keep
        if keep:
            assert kept[f"k{i}"]["age_days"] == age
    assert kept["none"]["age_days"] is None and kept["none"]["bad_time"] is False
    assert kept["bad"]["bad_time"] is True
    with pytest.raises(Exception, match="unparseable reported timestamp"):
        twins.assert_times_parse(twins.expire_twins(table, AS_OF)).collect()


# seq, type, record time, payload time -> emits
REPLAY = [
    (1, "DESIRED", "2024-01-01 00:00", "2024-01-01T00:00:00.000Z", False),
    (2, "REPORTED", "2024-01-01 00:01", "2024-01-01T00:01:00.000Z", True),
    (3, "DESIRED", "2024-01-08 00:03", "2024-01-08T00:03:00.000Z", True),
    (4, "REPORTED", "2024-01-08 00:06", "2024-01-08T00:06:00.000Z", False),
    (5, "DESIRED", "2024-01-08 00:07", "2024-01-08T00:07:00.000Z", True),
    (6, "REPORTED", "2024-01-08 00:08", "2023-12-01T00:00:00.000Z", True),
    (7, "DESIRED", "2024-01-08 00:10", "2024-01-08T00:10:00.000Z", False),
]


@pytest.mark.parametrize("rows_per_chunk", [None, 2])
def test_expiry_replay_on_record_clock(spark, rows_per_chunk):
    from twinstate.operators.scan import Chunking
    rows = []
    for seq, type_, rts, pts, _ in REPLAY:
        channel = "desired" if type_ == "DESIRED" else "reported"
        wind = "null" if type_ == "DESIRED" else "10"
        payload = (f'{{"timestamp":"{pts}","wind_speed_mph":{wind},"power":"ON",'
                   f'"type":"{type_}"}}')
        rows.append((seq, "k", channel, payload,
                     dt.datetime.strptime(rts, "%Y-%m-%d %H:%M").replace(tzinfo=dt.timezone.utc)))
    inputs = routing.merge_inputs(validate.check_records(_raw(spark, rows)))
    chunking = (Chunking(keys=("device_key",), hot=(("k", 1, rows_per_chunk, 4),))
                if rows_per_chunk else twins.SINGLE)
    got = {r["seq"] for r in twins.twin_updates_with_ttl(inputs, chunking=chunking).collect()}
    assert got == {seq for seq, *_, emits in REPLAY if emits}


def test_encoded_state_round_trips(spark):
    raw = _raw(spark, [(1, "k", "reported", '{"timestamp":"t","wind_speed_mph":68,"power":"ON","type":"REPORTED"}', T0)])
    cmd = routing.shutdown_commands(routing.detect_high_wind(validate.check_records(raw)))
    text = cmd.select(encode_state(twins.state_of()).alias("p")).first()["p"]
    assert '"wind_speed_mph":68.0' in text and '"power":"OFF"' in text
    back = cmd.select(encode_state(twins.state_of()).alias("p")).select(
        state_struct(parse_state(F.col("p"))).alias("s")).first()["s"]
    assert back["power"] == "OFF" and back["type"] == "DESIRED" and back["wind_speed_mph"] == 68.0
    assert spark.range(1).select(encode_state(F.lit(None).cast(
        "struct<timestamp:string,wind_speed_mph:double,power:string,type:string>"))).first()[0] is None
