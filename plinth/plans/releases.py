"""New releases of the city tables: refresh, rebuild from downloads, compare, and see what stands ready.

All tables are written below a store root, a fresh one on the session's
shared storage unless the caller names one.  City tables are replaced whole
(see :mod:`plinth.sources.geoparquet`), so a stopped run leaves each city
with its old table or its new one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans.cities import ENRICHED_COLUMNS, build_cities, register_city, resolve
from plinth.plans.quality import latest_rows, with_reasons
from plinth.sources import geoparquet as GP
from plinth.sources import storage
from plinth.sources import tables as T


def _targets(spark: SparkSession, data_dir: str, root: str) -> dict[str, str]:
    """The directory of every registry city's table; the registry has one row per city."""
    rows = T.read_table(spark, data_dir, "cities").select("city", "enriched_file").collect()
    return {r["city"]: resolve(r["enriched_file"], root).rstrip("/") for r in rows}


def refresh_cities(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Publish the current, sound footprints of every registry city and account for every row of its cut.

    Of each feature only the highest version counts.  If that one fails a
    check it goes to ``<store_root>/quarantine`` with all its reasons, and no
    older version takes its place.  The rest is enriched and replaces the
    city's table, which is then registered as the city's view.
    """
    root = store_root or storage.work_dir(spark, "refreshed")
    targets = _targets(spark, data_dir, root)
    cuts = R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), T.cities(spark, data_dir))
    read = cuts.groupBy("city").agg(F.count(F.lit(1)).alias("rows_read"))
    current = storage.durable(with_reasons(S.enrich(latest_rows(cuts, "city", "id"), keep_geom=True)).drop(S.GEOM))
    sound = F.size("reasons") == 0
    GP.write_geoparquet(current.filter(~sound), f"{root}/quarantine")
    published = current.filter(sound).drop("reasons").sortWithinPartitions("city", "cell_r7")
    GP.write_geoparquet_tables(published, targets, key_col="city")
    for city, table in targets.items():
        register_city(GP.read_geoparquet(spark, table), city)
    kept = current.groupBy("city").agg(F.count_if(~sound).alias("quarantined"), F.count_if(sound).alias("published"))
    counts = T.read_table(spark, data_dir, "cities").select("city").join(read, "city", "left").join(kept, "city", "left")
    counts = counts.na.fill(0, ["rows_read", "quarantined", "published"])
    superseded = F.col("rows_read") - F.col("quarantined") - F.col("published")
    return counts.select("city", "rows_read", superseded.alias("superseded"), "quarantined", "published")


def _city_downloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of the cities' own downloads, with the city that names its file."""
    named = R.broadcast_checked(T.read_table(spark, data_dir, "cities").select("city", "raw_file"))
    return T.city_downloads(spark, data_dir).join(named, "raw_file")


def build_from_downloads(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Rebuild every registry city from its own download, or from the layer if it has none.

    A download is taken whole, whatever the boxes of its rows; the two
    sources are never mixed within a city.  Returns the rows of all the
    written tables with ``city`` and ``source`` (raw or layer).
    """
    root = store_root or storage.work_dir(spark, "from-downloads")
    registry, targets = T.cities(spark, data_dir), _targets(spark, data_dir, root)
    files = T.city_downloads(spark, data_dir).select("raw_file").distinct()
    without = registry.join(files, "raw_file", "left_anti")
    raw = _city_downloads(spark, data_dir).withColumn("source", F.lit("raw"))
    layer = R.all_city_cuts(T.footprints(spark, data_dir), without).withColumn("source", F.lit("layer"))
    rows = S.enrich(T.spread(layer.unionByName(raw, allowMissingColumns=True)))
    GP.write_geoparquet_tables(rows.sortWithinPartitions("city", "cell_r7"), targets, key_col="city")
    built = None
    for city, table in targets.items():
        view, _ = register_city(GP.read_geoparquet(spark, table), city)
        part = spark.table(view).withColumn("city", F.lit(city))
        built = part if built is None else built.unionByName(part)
    return built.select("city", "source", "id", "version", "class", "height", *ENRICHED_COLUMNS)


def store_listing(spark: SparkSession, root: str) -> DataFrame:
    """One row per object of a store: path, bytes and modified."""
    return T.local_rows(spark, storage.objects(spark, root), "path string, bytes bigint, modified timestamp")


def store_status(spark: SparkSession, data_dir: str, build: tuple[str, ...] = ("sydney",), store_root: str | None = None) -> DataFrame:
    """Which registry cities stand ready in the store, by what it holds.

    Builds the cities of ``build`` first.  A listing of the store is written
    to a new folder in ``<store_root>-listings``, in the form of the file listing table.
    Tables without their marker, such as those of a stopped write, are missing.
    """
    root = store_root or storage.work_dir(spark, "store")
    if build:
        build_cities(spark, data_dir, list(build), root)
    targets = _targets(spark, data_dir, root)
    ready = [city for city, table in targets.items() if GP.is_committed(spark, table)]
    store_listing(spark, root).write.parquet(f"{root.rstrip('/')}-listings/{storage.new_name()}")
    rows = []
    for city, table in targets.items():
        files = [size for name, size, _ in storage.state(spark, table) if name.endswith(".parquet") and name[0] not in "._"] if city in ready else []
        count = GP.read_geoparquet(spark, table).count() if city in ready else None
        rows.append((city, "enriched" if city in ready else "missing", count, len(files), sum(files)))
    return T.local_rows(spark, rows, "city string, stage string, row_count bigint, data_files bigint, bytes bigint")


# Columns that may differ between releases without a change of the feature.
UNCOMPARED = ("id", "version", "update_time", "bbox", "geometry")


def shape_fingerprint(geometry: str = "geometry", geom: str = S.GEOM):
    """Digest of a geometry's parts, rings and vertices in order, whatever its byte order; of its bytes if unreadable."""
    return F.when(F.col(geom).isNotNull(), F.sha2(F.col(f"{geom}.parts").cast("string"), 256)).otherwise(F.concat(F.lit("bytes "), F.sha2(F.col(geometry), 256)))


def compare_releases(old: DataFrame, new: DataFrame, keys: list[str]) -> DataFrame:
    """One row per feature of two snapshots: ``keys``, change (added, removed, changed, unchanged) and reshaped.

    In each snapshot only the highest version of a feature counts.  Features
    are compared in the columns that both have, null equal only to null;
    names by their primary name.  Both snapshots meet in one grouping of
    narrow rows, in which geometries are represented by fingerprints.
    """
    shared = [c for c in old.columns if c in new.columns and c not in UNCOMPARED and c not in keys]

    def narrow(df: DataFrame, is_new: bool) -> DataFrame:
        attributes = [F.col("names.primary").alias("names") if c == "names" else F.col(c) for c in shared]
        row = F.struct(shape_fingerprint().alias("shape"), F.struct(*attributes).alias("attributes"))
        return S.with_geom(df).select(*keys, "version", row.alias("row"), F.lit(is_new).alias("is_new"))

    latest = lambda side: F.max_by(F.when(side, F.col("row")), F.when(side, F.col("version")))
    both = narrow(old, False).unionByName(narrow(new, True)).groupBy(*keys)
    both = both.agg(latest(~F.col("is_new")).alias("old"), latest(F.col("is_new")).alias("new"))
    reshaped = ~F.col("old.shape").eqNullSafe(F.col("new.shape"))
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(reshaped | ~F.col("old.attributes").eqNullSafe(F.col("new.attributes")), "changed")
        .otherwise("unchanged")
    )
    return both.select(*keys, change.alias("change"), ((change == "changed") & reshaped).alias("reshaped"))


def release_diff(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Count per city the features that differ between its own download and the current layer.

    Every added, removed or changed feature is written to ``out_dir``, which must not exist yet.
    """
    registry = T.cities(spark, data_dir)
    new = R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), registry)
    features = storage.durable(compare_releases(T.spread(_city_downloads(spark, data_dir)), new, ["city", "id"]))
    features.filter(F.col("change") != "unchanged").write.parquet(out_dir or storage.work_dir(spark, "changes"))
    kinds = ("added", "removed", "changed", "unchanged")
    counts = features.groupBy("city").agg(*[F.count_if(F.col("change") == k).alias(k) for k in kinds], F.count_if("reshaped").alias("reshaped"))
    counts = registry.select("city").join(counts, "city", "left").na.fill(0)
    in_both = F.col("changed") + F.col("unchanged")
    return counts.select("city", (F.col("removed") + in_both).alias("old_features"), (F.col("added") + in_both).alias("new_features"), *kinds, "reshaped")
