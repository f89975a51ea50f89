"""Replacing a GeoParquet table: a stop at any point leaves the old rows or the new ones."""

import os

import pytest
from pyspark.sql import functions as F

from plinth.sources import geoparquet as GP
from plinth.sources import storage


def _rows(spark, ids):
    return spark.range(*ids).select(F.col("id").cast("string").alias("id"), F.lit(None).cast("binary").alias("geometry"), F.lit("a").alias("city"))


def _ids(df):
    return sorted(int(r["id"]) for r in df.select("id").collect())


OLD, NEW = list(range(20)), list(range(100, 150))


@pytest.fixture()
def table(spark, scratch_dir):
    path = f"{scratch_dir}/store/town"
    GP.write_geoparquet(_rows(spark, (0, 20)), path)
    return path


def _stop(*args):
    raise KeyboardInterrupt("stopped for the test")


def test_stop_while_tasks_write(spark, table):
    failing = _rows(spark, (100, 150)).repartition(8).withColumn("id", F.expr("IF(id = '149', raise_error('stopped for the test'), id)"))
    with pytest.raises(Exception, match="stopped for the test"):
        GP.write_geoparquet(failing, table)
    assert any(name.startswith(GP.NEXT) for name in os.listdir(os.path.dirname(table)))
    assert _ids(spark.read.parquet(table)) == _ids(GP.read_geoparquet(spark, table)) == OLD
    assert GP.is_committed(spark, table)
    GP.write_geoparquet(_rows(spark, (100, 150)), table)
    assert _ids(GP.read_geoparquet(spark, table)) == NEW


@pytest.mark.parametrize("step", ["write_marker", "first rename", "second rename", "after the last rename"])
def test_stop_during_the_exchange(spark, table, monkeypatch, step):
    rename, done = storage.rename, []

    def stopping(session, source, target):
        if len(done) == ["first rename", "second rename"].index(step):
            _stop()
        done.append(source)
        return rename(session, source, target)

    with monkeypatch.context() as patch:
        if step == "write_marker":
            patch.setattr(storage, "write_marker", _stop)
        elif step == "after the last rename":
            patch.setattr(GP, "_exchange", lambda *args, exchange=GP._exchange: (exchange(*args), _stop()))
        else:
            patch.setattr(storage, "rename", stopping)
        with pytest.raises(KeyboardInterrupt):
            GP.write_geoparquet(_rows(spark, (100, 150)), table)
    # A reader that knows nothing of replacements finds one of the two, or no table; never a mixture.
    if os.path.exists(table):
        assert _ids(spark.read.parquet(table)) in (OLD, NEW)
    assert GP.is_committed(spark, table)
    assert _ids(GP.read_geoparquet(spark, table)) == (OLD if step == "write_marker" else NEW)
    GP.write_geoparquet(_rows(spark, (7, 9)), table)
    assert _ids(GP.read_geoparquet(spark, table)) == [7, 8]


def test_table_may_be_rewritten_from_itself(spark, table):
    GP.write_geoparquet(GP.read_geoparquet(spark, table).filter("id < 5"), table)
    assert _ids(GP.read_geoparquet(spark, table)) == [0, 1, 2, 3, 4]


def test_tables_with_similar_names_are_told_apart(spark, table, monkeypatch):
    other = os.path.dirname(table) + "/old-town"
    with monkeypatch.context() as patch:
        patch.setattr(GP, "_exchange", _stop)
        with pytest.raises(KeyboardInterrupt):
            GP.write_geoparquet(_rows(spark, (100, 150)), other)
    assert _ids(GP.read_geoparquet(spark, table)) == OLD
    assert _ids(GP.read_geoparquet(spark, other)) == NEW
