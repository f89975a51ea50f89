"""Streaming jobs: several micro-batches and a restart give the batch answers."""

import pyarrow.parquet as pq
import pytest

from plinth.plans import calls, reports
from plinth.sources import tables as T
from plinth.streaming import jobs


@pytest.fixture(scope="module")
def split_dir(small, tmp_path_factory):
    """The sf0.001 tables with footprints and tool_calls split into three part files each."""
    root = tmp_path_factory.mktemp("split")
    for name in ("footprints", "tool_calls"):
        table = pq.read_table(f"{small}/{name}.parquet")
        d = root / f"{name}.parquet"
        d.mkdir()
        n = table.num_rows
        for i, (a, b) in enumerate([(0, n // 3), (n // 3, 2 * n // 3), (2 * n // 3, n)]):
            pq.write_table(table.slice(a, b - a), d / f"part-{i}.parquet")
    return str(root)


def rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_stream_enrich_matches_batch(spark, split_dir, small, scratch_dir):
    out, ck = f"{scratch_dir}/out", f"{scratch_dir}/ck"
    got = jobs.run_enrich_footprints(spark, split_dir, out, ck, max_files_per_trigger=1)
    cols = ["id", "version", "cell_r7", "cell_r8", "cell_r9"]
    from plinth.plans import layer

    assert rows(got, cols) == rows(layer.enrich_footprints(spark, small), cols)
    again = jobs.run_enrich_footprints(spark, split_dir, out, ck, max_files_per_trigger=1)
    assert again.count() == got.count()


def test_stream_cell_counts(spark, split_dir, small, scratch_dir):
    got = jobs.run_cell_counts(spark, split_dir, 8, f"{scratch_dir}/o", f"{scratch_dir}/c", max_files_per_trigger=1)
    assert rows(got, ["cell", "building_count"]) == rows(reports.cell_density(spark, small, 8), ["cell", "building_count"])


def test_stream_calls(spark, split_dir, small, scratch_dir):
    audit = jobs.run_tool_call_audit(spark, split_dir, f"{scratch_dir}/a", f"{scratch_dir}/ac", max_files_per_trigger=1)
    cols = ["call_id", "session_id", "first_word", "allowed"]
    assert rows(audit, cols) == rows(calls.readonly_check(spark, small), cols)
    hourly = jobs.run_tool_calls_per_hour(spark, split_dir, f"{scratch_dir}/h", f"{scratch_dir}/hc", max_files_per_trigger=1)
    cols = ["tool", "hour", "calls", "sessions"]
    assert rows(hourly, cols) == rows(calls.tool_calls_per_hour_batch(spark, small), cols)


def test_stream_reads_single_file_tables(spark, small):
    df = jobs.stream_table(spark, small, "zones")
    assert df.isStreaming and df.schema == T.ZONES_SCHEMA


def test_stream_latest_restart_repeats_nothing(spark, split_dir, small, scratch_dir):
    out, ck = f"{scratch_dir}/o", f"{scratch_dir}/c"
    first = rows(jobs.run_latest_footprints(spark, split_dir, out, ck, max_files_per_trigger=2), ["id", "version"])
    again = rows(jobs.run_latest_footprints(spark, split_dir, out, ck, max_files_per_trigger=2), ["id", "version"])
    assert first == again and len(first) == len({i for i, _ in first})
    # The published table holds the current rows for any reader.
    assert rows(spark.read.parquet(out), ["id", "version"]) == first


def test_merge_repeats_and_stops(spark, scratch_dir, monkeypatch):
    from plinth.sources import storage
    from plinth.streaming import keyed

    table, schema = f"{scratch_dir}/store/keyed", "k long, v int, text string"
    frame = lambda items: spark.createDataFrame([(k, v, f"{k}:{v}") for k, v in items], schema)
    assert keyed.read(spark, table, schema).collect() == []
    keyed.merge(frame([(k, 1) for k in range(40)] + [(3, 0), (3, 1)]), table, "k", "v")
    newer = frame([(5, 2), (6, 0), (40, 7)])
    rename = storage.rename

    def stopping(session, source, target):
        if target.startswith(f"{table}/bucket="):  # old contents are set aside, new ones not yet in place
            raise KeyboardInterrupt("stopped for the test")
        return rename(session, source, target)

    with monkeypatch.context() as patch:
        patch.setattr(storage, "rename", stopping)
        with pytest.raises(KeyboardInterrupt):
            keyed.merge(newer, table, "k", "v")
    assert keyed.read(spark, table, schema).count() in (40, 41)
    keyed.merge(newer, table, "k", "v")
    expected = {k: 1 for k in range(40)} | {5: 2, 40: 7}
    assert {r["k"]: r["v"] for r in keyed.read(spark, table, schema).collect()} == expected
    assert spark.read.parquet(table).count() == 41
