"""The dataflow on broker topics against the plain-Python model."""

import os

from tests import helpers, model
from twinstate.plans import reports


def test_messages_match_model(spark, data_dir):
    folder = os.path.join(data_dir, "odd")
    records = [{**r.asDict(), "seq": r.arrival, "source": (r.topic, r.partition, r.offset)}
               for r in reports.topic_log_ingest(spark, folder).collect()]
    want, inputs = [], []
    for record in records:
        state, reason, dangerous = model.check(record)
        if reason is None and record["channel"] == "reported" and dangerous:
            want.append(("alert", *record["source"], *helpers.state_tuple({**state, "power": "OFF", "type": "DESIRED"}), *[None] * 4))
        elif reason is None:
            inputs.append({**record, "state": state, "record_ts": record["arrival_ts"]})
    for record, desired, reported in model.twin_run(inputs, ttl_days=7)[0]:
        want.append(("twin", *record["source"], *helpers.state_tuple(desired), *helpers.state_tuple(reported)))
    columns = ["output", "topic", "partition", "offset"] + [f"{s}_{f}" for s in ("desired", "reported") for f in helpers.FIELDS]
    got = reports.topic_log_twin_job(spark, folder).collect()
    assert helpers.rows_as_tuples(got, columns) == sorted(want, key=repr)
    times = {record["source"]: (record["device_key"], record["record_ts"]) for record in records}
    assert all(times[r.topic, r.partition, r.offset] == (r.device_key, r.record_ts) for r in got)
