"""The layer stored in spatial order, so that cuts read only the blocks they need."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions.curve import hilbert_position
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans.cities import default_store_root
from plinth.sources import geoparquet as GP
from plinth.sources import tables as T


# A table has at least so many blocks, of at least and at most so many rows.
LEAST_BLOCKS = 64
BLOCK_ROWS = (500, 200_000)


def write_clustered(footprints: DataFrame, table: str) -> int:
    """Write footprints in the order of a Hilbert curve, with ``box``, the extremes of their own vertices.

    Every task writes one stretch of the curve.  Rows on one spot are dealt
    out by id, so a crowded spot is no task of its own.  Rows without
    vertices have no box and come first.  ``box`` is the covering column of
    the files: other readers of GeoParquet skip blocks by it, too.
    """
    df = R.with_geom_box(S.with_geom(footprints), out="box").drop(S.GEOM)
    middle = lambda low, high: (F.col(f"box.{low}") + F.col(f"box.{high}")) / 2
    df = df.withColumn("_position", hilbert_position(middle("xmin", "xmax"), middle("ymin", "ymax")))
    order = [F.col("_position"), F.xxhash64("id", "version")]
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order).drop("_position")
    least, most = BLOCK_ROWS
    block_rows = min(most, max(least, footprints.count() // LEAST_BLOCKS))
    return GP.write_geoparquet_tables(ordered, {None: table}, bbox_col="box", block_rows=block_rows)[None]


def cluster_layer(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rewrite the layer in spatial order and report per city its rows and the rows that a cut has to read."""
    table = out_dir or f"{default_store_root(spark, data_dir)}/footprints-by-place"
    write_clustered(T.spread(T.footprints(spark, data_dir)), table)
    registry = T.cities(spark, data_dir)
    stored = R.all_city_cuts(GP.read_geoparquet(spark, table).select("box"), registry, "box")
    rows = stored.groupBy("city").agg(F.count(F.lit(1)).alias("rows"))
    blocks = GP.block_bounds(spark, table, "box")
    near = (
        (F.col("xmin") <= F.col("max_lon")) & (F.col("xmax") >= F.col("min_lon"))
        & (F.col("ymin") <= F.col("max_lat")) & (F.col("ymax") >= F.col("min_lat"))
    )
    boxes = R.broadcast_checked(registry.select("city", "min_lon", "max_lon", "min_lat", "max_lat"))
    read = blocks.join(boxes, near).groupBy("city").agg(F.sum("rows").alias("rows_read"))
    counts = registry.select("city").join(rows, "city", "left").join(read, "city", "left")
    return counts.select("city", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rows", "rows_read")])
