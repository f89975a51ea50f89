"""Declared schemas and readers for the input tables.

Every table lives as ``<data_dir>/<name>.parquet`` (a file or a directory
of part files).  Readers pass a declared schema, so a file with a drifted
schema fails loudly instead of being silently re-typed, and Spark can
prune columns and push filters into the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BBOX_TYPE = StructType(
    [
        StructField("xmin", DoubleType()),
        StructField("xmax", DoubleType()),
        StructField("ymin", DoubleType()),
        StructField("ymax", DoubleType()),
    ]
)

FOOTPRINTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("geometry", BinaryType()),
        StructField("bbox", BBOX_TYPE),
        StructField("version", IntegerType()),
        StructField("update_time", TimestampType()),
        StructField(
            "sources",
            ArrayType(
                StructType(
                    [
                        StructField("dataset", StringType()),
                        StructField("record_id", StringType()),
                        StructField("confidence", DoubleType()),
                    ]
                )
            ),
        ),
        StructField("names", StructType([StructField("primary", StringType())])),
        StructField("class", StringType()),
        StructField("subtype", StringType()),
        StructField("height", DoubleType()),
        StructField("num_floors", IntegerType()),
        StructField("level", IntegerType()),
        StructField("roof_material", StringType()),
        StructField("roof_shape", StringType()),
        StructField("facade_color", StringType()),
    ]
)

# A city's own raw download: an earlier release of the layer, without provenance.
CITY_DOWNLOADS_SCHEMA = StructType(
    [StructField("id", StringType()), StructField("raw_file", StringType())]
    + [f for f in FOOTPRINTS_SCHEMA if f.name not in ("id", "sources")]
)

CITIES_SCHEMA = StructType(
    [
        StructField("city", StringType()),
        StructField("bbox", StringType()),
        StructField("raw_file", StringType()),
        StructField("enriched_file", StringType()),
    ]
)

ZONES_SCHEMA = StructType(
    [
        StructField("zone_id", LongType()),
        StructField("zone", StringType()),
        StructField("city", StringType()),
        StructField("kind", StringType()),
        StructField("min_lon", DoubleType()),
        StructField("min_lat", DoubleType()),
        StructField("max_lon", DoubleType()),
        StructField("max_lat", DoubleType()),
        StructField("geometry", BinaryType()),
    ]
)

FILE_LISTING_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("bytes", LongType()),
        StructField("modified", TimestampType()),
    ]
)

TOOL_CALLS_SCHEMA = StructType(
    [
        StructField("call_id", LongType()),
        StructField("session_id", StringType()),
        StructField("called_at", TimestampType()),
        StructField("tool", StringType()),
        StructField("argument", StringType()),
    ]
)

SCHEMAS = {
    "footprints": FOOTPRINTS_SCHEMA,
    "city_downloads": CITY_DOWNLOADS_SCHEMA,
    "cities": CITIES_SCHEMA,
    "zones": ZONES_SCHEMA,
    "file_listing": FILE_LISTING_SCHEMA,
    "tool_calls": TOOL_CALLS_SCHEMA,
}


def leading(df: DataFrame, first: list[str]) -> DataFrame:
    """The same rows and columns, with ``first`` moved to the front in that order."""
    return df.select(*first, *[c for c in df.columns if c not in first])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


SCAN_PARTITIONS = "plinth.scan.partitions"


def local_rows(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """A table of a few rows at hand.

    They are passed on as an Arrow table, which Spark reads by itself; for
    plain tuples every executor would start more Python workers.
    """
    columns = StructType.fromDDL(schema)
    table = pa.Table.from_pylist([dict(zip(columns.names, r)) for r in rows], to_arrow_schema(columns))
    return spark.createDataFrame(table, columns)


def spread(df: DataFrame) -> DataFrame:
    """Deal a scan out to as many tasks as the session setting ``plinth.scan.partitions`` says.

    Off by default: a layer of many files or row groups already arrives in
    many splits.  Set it for a table kept in a single row group, which Spark
    reads in one task.
    """
    wanted = df.sparkSession.conf.get(SCAN_PARTITIONS, None)
    return df.repartition(int(wanted)) if wanted else df


def footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "footprints")


def city_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "city_downloads")


def box_filter(xmin: float, ymin: float, xmax: float, ymax: float, bbox: str = "bbox") -> Column:
    """Closed overlap of the published bbox with a query box.

    Written on the nested ``bbox`` fields with literal bounds, so Spark
    pushes it into the Parquet scan and skips row groups by statistics.
    """
    b = F.col(bbox)
    return (
        b.isNotNull()
        & (b["xmin"] <= F.lit(float(xmax)))
        & (b["xmax"] >= F.lit(float(xmin)))
        & (b["ymin"] <= F.lit(float(ymax)))
        & (b["ymax"] >= F.lit(float(ymin)))
    )


def near_boxes(boxes, bbox: str = "bbox") -> Column:
    """Rows whose published bbox is null or overlaps one of ``boxes`` (closed), for scan pushdown.

    For layers whose bbox column has been validated: rows with a null bbox
    are kept (they may still hold geometry) and tested exactly later; only
    rows with a wrong non-null bbox could be missed.
    """
    cond = F.col(bbox).isNull()
    for x0, y0, x1, y1 in boxes:
        cond = cond | box_filter(x0, y0, x1, y1, bbox)
    return cond


def cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """The city registry with its box text parsed into numbers."""
    return parse_registry(read_table(spark, data_dir, "cities"))


def parse_registry(df: DataFrame) -> DataFrame:
    """Add min_lon, min_lat, max_lon, max_lat parsed from 'min_lon,min_lat,max_lon,max_lat' text."""
    parts = F.split(F.col("bbox"), ",")
    return df.withColumns(
        {
            name: strip_col(parts.getItem(i)).cast("double")
            for i, name in enumerate(["min_lon", "min_lat", "max_lon", "max_lat"])
        }
    )


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "zones")


def file_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "file_listing")


def tool_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "tool_calls")


def normalise_city(name: str | None) -> str | None:
    """Registry key for a city name: lower case, outer white space removed."""
    return None if name is None else name.strip().lower()


# Unicode white space, plus the ASCII separator controls that Python's str.strip() also removes.
_OUTER_SPACE = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+$"


def strip_col(c: Column) -> Column:
    """Remove leading and trailing white space of any kind (F.trim only removes spaces)."""
    return F.regexp_replace(c, _OUTER_SPACE, "")


def normalise_city_col(c: Column) -> Column:
    return F.lower(strip_col(c))


def view_name(city: str) -> str:
    """Name of the temp view for a city: buildings_<city>, spaces as underscores."""
    return "buildings_" + normalise_city(city).replace(" ", "_")


def view_name_col(c: Column) -> Column:
    return F.concat(F.lit("buildings_"), F.replace(c, F.lit(" "), F.lit("_")))
