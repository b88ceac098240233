"""Strict decoding of payloads.  All payloads are made up, most of them broken on purpose."""

import pytest
from pyspark.sql import functions as F

from twinstate.functions.instants import is_instant
from twinstate.functions.json_codec import parse_state, parse_twin, state_error, state_struct, twin_is_object
from twinstate.operators import routing
from twinstate.plans.tables import Tables


@pytest.mark.parametrize("payload, reason", [
    ('{"wind_speed_mph":50}', None), (' {"wind_speed_mph":"40"} ', None), ('{"wind_speed_mph":"NaN"}', None), ("{}", None),
    ('{"wind_speed_mph":50} junk', "malformed_json"), ('{"wind_speed_mph":50}{"a":1}', "malformed_json"),
    ('{"a":1},{"b":2}', "malformed_json"), ("[]", "malformed_json"), ("null", "malformed_json"), ("", "malformed_json"),
    ("{'a':1}", "malformed_json"), ('{"a":1', "malformed_json"), ('{"wind_speed_mph":NaN}', "malformed_json"),
    ('{"wind_speed_mph":"40\\n"}', "bad_number"), ('{"wind_speed_mph":"Infinity"}', "bad_number"),
])
def test_only_one_object_decodes(spark, payload, reason):
    row = spark.createDataFrame([(payload,)], "p string").select(parse_state(F.col("p")).alias("s"), "p")
    assert row.select(state_error(F.col("p"), F.col("s"))).first()[0] == reason


def test_twin_with_text_behind_it_is_no_object(spark):
    rows = spark.createDataFrame([('{"desired":null}',), ('{"desired":null} x',)], "p string")
    assert [r[0] for r in rows.select(F.coalesce(twin_is_object(parse_twin(F.col("p"))), F.lit(False))).collect()] == [True, False]


def test_instant_ends_with_its_zone(spark):
    rows = spark.createDataFrame([("2025-03-01T00:00:00Z",), ("2025-03-01T00:00:00Z\n",)], "t string")
    assert [r[0] for r in rows.select(is_instant(F.col("t"))).collect()] == [True, False]


def test_payload_text_is_not_shuffled_for_alerts(spark, data_dir):
    plan = routing.shutdown_commands(Tables(spark, f"{data_dir}/sf0.001").alerts)._jdf.queryExecution().executedPlan().toString()
    above_exchange = plan[:plan.index("Exchange")]
    assert "payload" not in above_exchange


@pytest.mark.parametrize("payload", [
    '{"power":"ON","_end":"x"}', '{"power":"O}', '{"power":"ON",}', '{"power":["ON"]}', '{"wind_speed_mph":007}', '[{"power":"ON"}]'])
def test_flat_and_padded_payloads_decode_alike(spark, payload):
    rows = spark.createDataFrame([(payload,), (payload + " ",)], "p string").withColumn("s", parse_state(F.col("p")))
    plain, padded = rows.select(state_error(F.col("p"), F.col("s")), state_struct(F.col("s"))).collect()
    assert plain == padded


def test_flat_payload_is_parsed_as_it_is(spark):
    rows = spark.createDataFrame([('{"power":"ON"}',)], "p string").select(parse_state(F.col("p")))
    plan = rows._jdf.queryExecution().analyzed().toString()
    assert "from_json(StructField(timestamp" in plan
