"""Structured Streaming jobs over the raw layer and the tool-call log.

Each job reads its input table as a file stream with the declared schema,
keeps its progress and state in a checkpoint folder on shared storage,
and writes to an output table; a restart with the same folders resumes
where the last committed micro-batch ended, without losing or repeating
rows.  ``run_*`` functions process what is available and stop
(``availableNow``), then return the output table; the same plans run
continuously with another trigger.

Late rows are never dropped: footprints are grouped by cell or id, not by
time, and tool calls are de-duplicated by call id over the whole stream.
De-duplication over a whole stream keeps one state entry per id; on a
cluster use the RocksDB state store provider for such state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import shapes as S
from plinth.plans import calls as C
from plinth.sources import storage
from plinth.sources import tables as T
from plinth.streaming import keyed


def stream_table(spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """An input table as a file stream with its declared schema.

    A table stored as a directory of part files streams from that
    directory; a table stored as one file streams from its folder, with a
    file-name filter.
    """
    path = T.table_path(data_dir, name)
    reader = spark.readStream.schema(T.SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if storage.is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", path.rsplit("/", 1)[-1]).parquet(data_dir.rstrip("/"))


def _dirs(spark: SparkSession, name: str, out_dir: str | None, checkpoint: str | None) -> tuple[str, str]:
    base = None if out_dir and checkpoint else storage.work_dir(spark, name)
    return out_dir or f"{base}/out", checkpoint or f"{base}/checkpoint"


def _run(writer, checkpoint: str, available_now: bool):
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def run_enrich_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Append every arriving footprint, enriched with centroid and cells, to a Parquet table."""
    out_dir, checkpoint = _dirs(spark, "stream-enrich", out_dir, checkpoint)
    enriched = S.enrich(stream_table(spark, data_dir, "footprints", max_files_per_trigger))
    _run(enriched.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, available_now)
    return spark.read.parquet(out_dir)


def stream_enrich_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    out = run_enrich_footprints(spark, data_dir)
    return out.select("id", "version", "centroid_lon", "centroid_lat", "cell_r7", "cell_r8", "cell_r9")


def _dedupe_calls(spark: SparkSession, data_dir: str, max_files_per_trigger: int | None) -> DataFrame:
    return stream_table(spark, data_dir, "tool_calls", max_files_per_trigger).dropDuplicates(["call_id"])


def run_tool_call_audit(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Classify each SQL request once, as it arrives, by the read-only first-word rule."""
    out_dir, checkpoint = _dirs(spark, "stream-audit", out_dir, checkpoint)
    calls = _dedupe_calls(spark, data_dir, max_files_per_trigger)
    audited = C.classify_sql_calls(calls)
    _run(audited.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, available_now)
    return spark.read.parquet(out_dir)


def stream_tool_call_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tool_call_audit(spark, data_dir).select("call_id", "session_id", "first_word", "allowed")


def run_tool_calls_per_hour(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Keep a de-duplicated call log from the stream; report calls and sessions per tool and hour.

    The stream keeps one state entry per call id, so a call delivered
    again days later is still dropped, and a late call lands in its own
    hour.  The hourly report aggregates the de-duplicated log.
    """
    out_dir, checkpoint = _dirs(spark, "stream-calls", out_dir, checkpoint)
    calls = _dedupe_calls(spark, data_dir, max_files_per_trigger)
    log = calls.select("call_id", "session_id", "tool", "called_at")
    _run(log.writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint, available_now)
    return C.calls_per_hour(spark.read.parquet(out_dir))


def tool_calls_per_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_tool_calls_per_hour(spark, data_dir)


CELL_COUNTS_SCHEMA = "cell bigint, building_count bigint"


def run_cell_counts(
    spark: SparkSession, data_dir: str, res: int = 8, out_dir: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Per-cell building counts kept in streaming state and published to a table with one row per cell.

    Every batch hands on the new totals of the cells it touched.  Totals only
    grow, so the highest one of a cell is the current one, also when a batch
    is repeated after a stop.
    """
    out_dir, checkpoint = _dirs(spark, "stream-cells", out_dir, checkpoint)
    fp = stream_table(spark, data_dir, "footprints", max_files_per_trigger)
    cells = S.with_centroid(S.keep_located(S.with_geom(fp))).select(S.cell_col("centroid_lon", "centroid_lat", res).alias("cell"))
    counts = cells.groupBy("cell").agg(F.count(F.lit(1)).alias("building_count"))
    publish = lambda batch, _: keyed.merge(batch, out_dir, "cell", "building_count")
    _run(counts.writeStream.outputMode("update").foreachBatch(publish), checkpoint, available_now)
    return keyed.read(spark, out_dir, CELL_COUNTS_SCHEMA)


def stream_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_cell_counts(spark, data_dir)


def run_latest_footprints(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, checkpoint: str | None = None,
    max_files_per_trigger: int | None = None, available_now: bool = True,
) -> DataFrame:
    """Keep the highest version of every feature id in a table as raw rows stream in (an upsert).

    A lower version never replaces a higher one and repeats change nothing,
    so the result doesn't depend on how the stream is cut into batches, and
    the stream needs no state besides the table.
    """
    out_dir, checkpoint = _dirs(spark, "stream-latest", out_dir, checkpoint)
    fp = stream_table(spark, data_dir, "footprints", max_files_per_trigger)
    _run(fp.writeStream.foreachBatch(lambda batch, _: keyed.merge(batch, out_dir, "id", "version")), checkpoint, available_now)
    return keyed.read(spark, out_dir, T.FOOTPRINTS_SCHEMA)


def stream_latest_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_latest_footprints(spark, data_dir).select("id", "version", "update_time", "class", "height")
