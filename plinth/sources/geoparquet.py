"""GeoParquet tables: WKB geometry plus the 'geo' metadata in every file footer.

Spark's Parquet writer cannot put custom key-value metadata into the
footer, so each task writes its own files with PyArrow (``mapInArrow``),
under names that no other run or attempt uses, and returns the names.

A table is an ordinary directory of Parquet files with a ``_SUCCESS`` marker.
Replacing one never touches its files.  The new contents are finished first,
in a directory beside the table that readers skip, and change places with
it by renaming::

    <store>/<table>/                      the current rows
    <store>/.next-<run>-<table>/          new contents; complete once they hold _SUCCESS
    <store>/.superseded-<run>-<table>/    earlier contents

A run that stops before the new contents are complete leaves the old table.
One that stops later leaves the old table or, between two renames, none;
whoever reads or writes the table next puts the new contents in place
(``settle``).  No reader ever finds a mixture.  This takes a store that
renames directories in one step, such as HDFS or a local disk, and one
writer of a table at a time.

Earlier contents are deleted only if the same process wrote them.  Whoever
owns the store may clear ``.superseded-*`` at any time, and ``.next-*`` while
nobody writes.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.sources import storage

# A leading dot hides a folder from every reader, even if the table's name has the form of a partition.
NEXT = ".next-"
SUPERSEDED = ".superseded-"
# Runs of this process, which may delete what they wrote themselves.
_RUNS: set[str] = set()
# Bytes a task collects before it writes a row group; several tasks share an executor's memory.
ROW_GROUP_BYTES = 32 << 20


def geo_metadata(geometry_col: str = "geometry", bbox_col: str | None = None) -> dict:
    """GeoParquet 1.1 file metadata for one WKB column in longitude/latitude (OGC:CRS84).

    ``bbox_col`` names a column that holds the true box of every geometry;
    readers skip rows by it, so a column with missing or wrong boxes must not
    be named.
    """
    col = {"encoding": "WKB", "geometry_types": ["Polygon", "MultiPolygon"]}
    if bbox_col:
        col["covering"] = {
            "bbox": {
                "xmin": [bbox_col, "xmin"],
                "ymin": [bbox_col, "ymin"],
                "xmax": [bbox_col, "xmax"],
                "ymax": [bbox_col, "ymax"],
            }
        }
    return {"version": "1.1.0", "primary_column": geometry_col, "columns": {geometry_col: col}}


def _filesystem(uri: str):
    import pyarrow.fs as pafs

    if uri.startswith("s3a://"):
        uri = "s3://" + uri[len("s3a://"):]
    elif uri.startswith("file:"):
        uri = uri[len("file:"):]
        while uri.startswith("//"):
            uri = uri[1:]
    return pafs.FileSystem.from_uri(uri)


class _File:
    """One output file, written in large row groups."""

    def __init__(self, directory: str, name: str, schema: pa.Schema, block_rows: int | None):
        fs, root = _filesystem(directory)
        fs.create_dir(root, recursive=True)
        self.name, self.rows, self._waiting, self._bytes, self._block_rows = name, 0, [], 0, block_rows
        self._writer = pq.ParquetWriter(f"{root}/{name}", schema, filesystem=fs, compression="zstd")

    def add(self, part: pa.Table) -> None:
        self._waiting.append(part.replace_schema_metadata(self._writer.schema.metadata))
        self.rows += part.num_rows
        self._bytes += part.nbytes
        if self._bytes >= ROW_GROUP_BYTES:
            self.flush()

    def flush(self) -> None:
        if self._waiting:
            group = pa.concat_tables(self._waiting)
            self._writer.write_table(group, row_group_size=self._block_rows or group.num_rows or None)
            self._waiting, self._bytes = [], 0
            del group
            # Workers live on after their task; what they don't use goes back to the system.
            pa.default_memory_pool().release_unused()

    def close(self) -> None:
        self.flush()
        self._writer.close()


def _task_writer(targets: dict[str | None, str], key_col: str | None, meta: dict, run: str, block_rows: int | None):
    """mapInArrow function: write this task's rows, one file per key value, and yield the file names."""

    def write(batches):
        from pyspark import TaskContext

        ctx = TaskContext.get()
        name = f"part-{run}-{ctx.partitionId():05d}-{ctx.attemptNumber()}.parquet" if ctx else f"part-{run}.parquet"
        files: dict[str | None, _File] = {}
        for batch in batches:
            table = pa.Table.from_batches([batch])
            if key_col is None:
                groups = [(None, table)]
            else:
                keys = table.column(key_col).unique().to_pylist()
                groups = [(k, table.filter(pa.compute.equal(table.column(key_col), k)).drop_columns([key_col])) for k in keys]
            for key, part in groups:
                if key not in files:
                    for other in files.values():  # rows come sorted by key: earlier ones are complete
                        other.flush()
                    files[key] = _File(targets[key], name, part.schema.with_metadata(meta), block_rows)
                files[key].add(part)
        for f in files.values():
            f.close()
        if files:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(files), pa.string()), pa.array([f.name for f in files.values()]), pa.array([f.rows for f in files.values()], pa.int64())],
                names=["key", "file", "rows"],
            )

    return write


def _beside(table: str, kind: str, run: str) -> str:
    store, name = table.rsplit("/", 1)
    return f"{store}/{kind}{run}-{name}"


def _exchange(spark: SparkSession, table: str, run: str) -> None:
    """Put the complete new contents of ``run`` in the table's place; may be repeated after a stop at any point."""
    new, old = _beside(table, NEXT, run), _beside(table, SUPERSEDED, run)
    for source, target in ((table, old), (new, table)):
        if storage.exists(spark, source) and not storage.exists(spark, target):
            if not storage.rename(spark, source, target) and storage.exists(spark, source):
                raise OSError(f"could not rename {source} to {target}")
    spark.catalog.refreshByPath(table)  # cached tables must not go on serving the old rows


def _drop_own(spark: SparkSession, folder: str) -> None:
    """Delete superseded contents if all of them come from this process."""
    files = [n for n in storage.list_names(spark, folder) if n != storage.SUCCESS]
    if files and all(re.match(r"part-([0-9a-f]+)-", n) and n.split("-")[1] in _RUNS for n in files):
        storage.delete(spark, folder)


def settle(spark: SparkSession, table: str) -> str:
    """Finish a replacement that was stopped after its new contents were complete; returns the table's path."""
    table = table.rstrip("/")
    store, name = table.rsplit("/", 1)
    for entry in storage.list_names(spark, store):
        found = re.fullmatch(f"{re.escape(NEXT)}([0-9a-f]+)-{re.escape(name)}", entry)
        if found and storage.is_committed(spark, f"{store}/{entry}"):
            _exchange(spark, table, found[1])
    return table


def is_committed(spark: SparkSession, table: str) -> bool:
    """Whether a finished table stands at this path."""
    return storage.is_committed(spark, settle(spark, table))


def write_geoparquet_tables(
    df: DataFrame,
    targets: dict,
    key_col: str | None = None,
    geometry_col: str | None = "geometry",
    bbox_col: str | None = None,
    block_rows: int | None = None,
) -> dict:
    """Write ``df`` as GeoParquet: one table, or one table per value of ``key_col``.

    ``targets`` maps each key value (``None`` for a single table) to its
    table directory, whose contents are replaced; a table without rows gets
    one empty file.  ``df`` may read the tables that it replaces.
    ``block_rows`` limits the rows of a row group.  Without ``geometry_col``
    the files are plain Parquet.  Returns
    {key: rows written}.
    """
    spark = df.sparkSession
    run = storage.new_name()
    _RUNS.add(run)
    targets = {k: settle(spark, t) for k, t in targets.items()}
    new = {k: _beside(t, NEXT, run) for k, t in targets.items()}
    meta = {b"geo": json.dumps(geo_metadata(geometry_col, bbox_col)).encode()} if geometry_col else {}
    out_cols = [c for c in df.columns if c != key_col]
    if key_col is not None:
        df = df.withColumn(key_col, F.col(key_col).cast("string"))
    written = df.mapInArrow(_task_writer(new, key_col, meta, run, block_rows), "key string, file string, rows long")
    # One row per task and key: bounded by the number of partitions, not by the data.
    produced = written.collect()
    result = {}
    for key, folder in new.items():
        mine = {r["file"]: r["rows"] for r in produced if r["key"] == key}
        if not mine:
            storage.mkdirs(spark, folder)
            mine = {_write_empty(df.select(*out_cols), folder, meta, run): 0}
        for name in storage.list_names(spark, folder):
            if name not in mine:  # left by an attempt that failed in this run
                storage.delete(spark, f"{folder}/{name}")
        storage.write_marker(spark, folder)
        result[key] = sum(mine.values())
    for table in targets.values():
        _exchange(spark, table, run)
        _drop_own(spark, _beside(table, SUPERSEDED, run))
    return result


def _write_empty(df: DataFrame, table: str, meta: dict, run: str) -> str:
    """An empty table still gets one valid file carrying the schema and the geo metadata."""
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(df.schema).with_metadata(meta)
    fs, root = _filesystem(table)
    name = f"part-{run}-empty.parquet"
    pq.write_table(schema.empty_table(), f"{root}/{name}", filesystem=fs)
    return name


def write_geoparquet(df: DataFrame, table: str, geometry_col: str = "geometry") -> int:
    """Write one GeoParquet table in place of its old contents; returns the rows written."""
    return write_geoparquet_tables(df, {None: table}, None, geometry_col)[None]


def read_geoparquet(spark: SparkSession, table: str, schema=None, bbox: tuple | None = None) -> DataFrame:
    """Read a table written here or by any other Parquet writer.

    With ``bbox`` = (min_lon, min_lat, max_lon, max_lat), keep rows whose
    ``bbox`` covering column overlaps it (closed); the test is pushed into
    the Parquet scan, so row groups outside the box are skipped.
    """
    reader = spark.read.schema(schema) if schema is not None else spark.read
    df = reader.parquet(settle(spark, table))
    if bbox is not None:
        from plinth.sources.tables import box_filter

        df = df.filter(box_filter(*bbox))
    return df


BLOCK_BOUNDS = "file string, rows long, xmin double, xmax double, ymin double, ymax double"


def block_bounds(spark: SparkSession, table: str, bbox_col: str) -> DataFrame:
    """One row per row group: its number of rows and the recorded bounds of ``bbox_col``, null if it holds no box.

    Only file footers are read, spread over the executors.
    """
    table = settle(spark, table)
    sides = {"xmin": "min", "xmax": "max", "ymin": "min", "ymax": "max"}

    def footers(batches):
        for batch in batches:
            found = []
            for name in batch["file"].to_pylist():
                fs, root = _filesystem(table)
                meta = pq.read_metadata(f"{root}/{name}", filesystem=fs)
                for i in range(meta.num_row_groups):
                    group = meta.row_group(i)
                    stats = {group.column(c).path_in_schema: group.column(c).statistics for c in range(group.num_columns)}
                    bounds = {side: stats[f"{bbox_col}.{side}"] for side in sides}
                    values = {side: getattr(s, sides[side]) if s is not None and s.has_min_max else None for side, s in bounds.items()}
                    found.append({"file": name, "rows": group.num_rows, **values})
            yield pa.RecordBatch.from_pylist(found, schema=_BOUNDS_ARROW)

    # One name per file, as many as the tasks that wrote the table.
    names = [(n,) for n in storage.list_names(spark, table) if n.endswith(".parquet") and not n.startswith((".", "_"))]
    return spark.createDataFrame(names, "file string").mapInArrow(footers, BLOCK_BOUNDS)


_BOUNDS_ARROW = pa.schema([("file", pa.string()), ("rows", pa.int64())] + [(side, pa.float64()) for side in ("xmin", "xmax", "ymin", "ymax")])
