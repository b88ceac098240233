"""Streaming jobs equal the batch jobs for any split of the input into
micro-batches, including a stop and restart midway."""

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from twinstate.operators import validate
from twinstate.plans import dataflow
from twinstate.schemas import OUTPUT_COLUMNS
from twinstate.sources.feeds import read_feeds
from twinstate.streaming import jobs


def _land(folder, target, parts, first=0, upto=None):
    """Cut both feeds of ``folder`` into ``parts`` seq ranges, one parquet
    file per range and feed, with file times rising with the range."""
    tables = {c: pq.read_table(os.path.join(folder, f"{c}_events.parquet"))
              for c in ("reported", "desired")}
    seqs = sorted(set(tables["reported"]["seq"].to_pylist()) | set(tables["desired"]["seq"].to_pylist()))
    cuts = [seqs[len(seqs) * i // parts] for i in range(parts)] + [seqs[-1] + 1]
    upto = parts if upto is None else upto
    for channel, table in tables.items():
        os.makedirs(os.path.join(target, channel), exist_ok=True)
        for i in range(first, upto):
            mask = [cuts[i] <= s < cuts[i + 1] for s in table["seq"].to_pylist()]
            path = os.path.join(target, channel, f"part-{i:05d}.parquet")
            pq.write_table(table.filter(pa.array(mask)), path)
            os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))
    return jobs.StreamSources(reported=os.path.join(target, "reported"),
                              desired=os.path.join(target, "desired"), files_per_batch=1)


def _rows(df):
    return sorted(map(repr, df.select(*OUTPUT_COLUMNS).collect()))


@pytest.fixture(scope="module")
def batch_rows(spark, data_dir, tmp_path_factory):
    folder = os.path.join(data_dir, "odd")
    out = str(tmp_path_factory.mktemp("batch"))
    paths = dataflow.run_dataflow(read_feeds(spark, folder), out)
    return _rows(dataflow.read_outputs(spark, paths)), sorted(
        map(repr, spark.read.parquet(paths.quarantine).select("seq", "reason").collect()))


@pytest.mark.parametrize("parts", [1, 5])
def test_stream_equals_batch(spark, data_dir, tmp_path, batch_rows, parts):
    folder = os.path.join(data_dir, "odd")
    src = _land(folder, str(tmp_path / "landing"), parts)
    log = jobs.run_dataflow_stream(spark, src, str(tmp_path / "out"))
    assert _rows(log.outputs()) == batch_rows[0]
    quarantine = sorted(map(repr, log.quarantine().select("seq", "reason").collect()))
    assert quarantine == batch_rows[1]


def test_stream_restart_has_no_loss_or_duplicates(spark, data_dir, tmp_path, batch_rows):
    folder = os.path.join(data_dir, "odd")
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for first, upto in ((0, 2), (2, 3), (3, 6)):
        src = _land(folder, landing, 6, first, upto)
        log = jobs.run_dataflow_stream(spark, src, out)
    assert _rows(log.outputs()) == batch_rows[0]


def test_late_landing_records_are_applied(spark, tmp_path):
    """The desired feed lands ahead of the reported one; no report is lost.  With the
    feeds complete, its command waits for the reports before it; otherwise they come late."""
    def land(channel, number, seq, wind):
        payload = (f'{{"timestamp":"{["0001-01-01", "9999-12-31"][seq % 2]}T00:00:00Z","wind_speed_mph":{wind},'
                   f'"power":"ON","type":"{channel.upper()}"}}')
        row = {"seq": [seq], "device_key": ["T-1"], "payload": [payload],
               "record_ts": pa.array([1_740_787_200_000_000 + seq], pa.timestamp("us", tz="UTC"))}
        path = tmp_path / "landing" / channel / f"part-{number}.parquet"
        path.parent.mkdir(parents=True, exist_ok=True)
        pq.write_table(pa.table(row), path)
        os.utime(path, (1_700_000_000 + number, 1_700_000_000 + number))

    land("desired", 0, 10, "null")
    for number in range(4):
        land("reported", number, number + 1, 20 + number)
    src = jobs.StreamSources(reported=str(tmp_path / "landing" / "reported"),
                             desired=str(tmp_path / "landing" / "desired"), files_per_batch=1)
    log = jobs.run_dataflow_stream(spark, src, str(tmp_path / "out"))
    assert [r.seq for r in log.updates().collect()] == [10]
    land("reported", 4, 5, 30)
    log = jobs.run_dataflow_stream(spark, src, str(tmp_path / "out"))
    assert sorted((r.seq, r.reported_wind_speed_mph) for r in log.updates().collect()) == [(5, 30.0), (10, 23.0)]


def test_failing_run_names_the_lowest_invalid_record(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    bad = validate.first_invalid(validate.check_records(read_feeds(spark, folder)))
    with pytest.raises(Exception, match=f"invalid record: seq={bad[0]} reason={bad[1]}"):
        jobs.run_dataflow_stream(spark, jobs.table_sources(folder), str(tmp_path), on_error="fail")
    assert not (tmp_path / "alerts").exists() and not (tmp_path / "twins").exists()
