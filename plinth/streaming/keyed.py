"""Tables with one row per key that a stream keeps current.

A table is a directory of buckets, ``<table>/bucket=<n>``, which any Parquet
reader can open; a key's bucket follows from its hash.  A batch is merged
into the buckets it touches, and each of them is replaced whole, so a reader
never finds half a bucket.  Of the rows of a key the one with the highest
order value stays.  Merging a batch again therefore changes nothing, and a
stream that was stopped within a batch repeats it safely.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.plans.quality import latest_rows
from plinth.sources import geoparquet as GP
from plinth.sources import storage

# Buckets of a new table.  Each is rewritten by one task; the number mustn't change during a table's life.
BUCKETS = 16


def merge(batch: DataFrame, table: str, key: str, order: str, buckets: int = BUCKETS) -> None:
    """Merge a batch into a keyed table, creating it if need be."""
    spark, columns = batch.sparkSession, batch.columns
    bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("string")
    batch = storage.durable(latest_rows(batch, key, order=order))
    touched = [r[0] for r in batch.select(bucket).distinct().collect()]
    targets = {b: f"{table}/bucket={b}" for b in touched}
    for path in targets.values():
        if GP.is_committed(spark, path):
            batch = batch.unionByName(GP.read_geoparquet(spark, path).select(columns))
    if targets:
        merged = latest_rows(batch, key, order=order).withColumn("_bucket", bucket).repartition("_bucket")
        GP.write_geoparquet_tables(merged, targets, key_col="_bucket", geometry_col="geometry" if "geometry" in columns else None)


def read(spark: SparkSession, table: str, schema) -> DataFrame:
    """The rows of a keyed table; none if nothing has been merged yet."""
    for name in storage.list_names(spark, table):
        if "bucket=" in name:  # also buckets whose replacement was stopped
            GP.settle(spark, f"{table}/bucket={name.rsplit('=', 1)[1]}")
    empty = spark.createDataFrame([], schema)
    if not storage.exists(spark, table):
        return empty
    return spark.read.schema(empty.schema).parquet(table).select(empty.columns)
