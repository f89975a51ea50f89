"""City builds and the city views: cut, enrich, write GeoParquet, register, report status, run SQL.

Registry paths (``raw_file``, ``enriched_file``) are resolved against a
store root.  ``store_root=""`` uses them exactly as written (production
object store); ``store_root=None`` (the default) places every registry
path, URIs included, under ``<spark.checkpoint.dir>/store-<dataset>``, so a
session without access to the real store still builds, commits and rereads
cities on storage all executors share.  The folder's name follows from the
input files, so a later session finds what an earlier one has built from them.

``file_listing`` is the inventory of the real store: a city whose
``<enriched_file>_SUCCESS`` it lists is reported as committed
(``built`` false).  The store the job writes to is checked as well, and
cities already committed there are only read back, so a rerun after a
stop rebuilds just the cities that never committed.
"""

from __future__ import annotations

import hashlib
import re
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions.sql_functions import register_sql_functions
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans.calls import first_word, is_readonly
from plinth.plans.quality import latest_rows
from plinth.sources import geoparquet as GP
from plinth.sources import storage
from plinth.sources import tables as T

ENRICHED_COLUMNS = ("centroid_lon", "centroid_lat", "cell_r7", "cell_r8", "cell_r9")


def default_store_root(spark: SparkSession, data_dir: str) -> str:
    """Store on shared storage for what is built from one state of the input tables."""
    inputs = [storage.state(spark, T.table_path(data_dir, name)) for name in ("footprints", "cities")]
    return f"{storage.checkpoint_root(spark)}/store-{hashlib.sha1(repr(inputs).encode()).hexdigest()[:16]}"


def resolve(path: str, store_root: str) -> str:
    """A registry path under the store root ('' keeps the path as written)."""
    if not store_root:
        return path
    rel = re.sub(r"^([A-Za-z][A-Za-z0-9+.-]*)://", r"\1/", path).lstrip("/")
    return f"{store_root.rstrip('/')}/{rel}"


def _store(spark, data_dir, store_root):
    return default_store_root(spark, data_dir) if store_root is None else store_root


def listed_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Registry cities whose enriched_file + '_SUCCESS' appears in the storage listing."""
    reg = T.read_table(spark, data_dir, "cities").select("city", F.concat("enriched_file", F.lit(storage.SUCCESS)).alias("_marker"))
    listing = T.file_listing(spark, data_dir).select(F.col("path").alias("_marker"))
    return reg.join(listing, "_marker", "left_semi").select("city")


def _registry_rows(spark: SparkSession, data_dir: str) -> list:
    # The registry is a small dimension table: one row per city.
    return T.cities(spark, data_dir).select("city", "raw_file", "enriched_file", "min_lon", "min_lat", "max_lon", "max_lat").collect()


def _read_enriched(spark: SparkSession, path: str) -> DataFrame:
    return GP.read_geoparquet(spark, path)


def register_city(df: DataFrame, city: str) -> tuple[str, int]:
    """Cache a city's table, fill the cache by counting it, and expose it as ``buildings_<city>``."""
    view = T.view_name(city)
    df = df.cache()
    n = df.count()
    df.createOrReplaceTempView(view)
    return view, n


def build_cities(
    spark: SparkSession, data_dir: str, cities: list[str] | None = None, store_root: str | None = None
) -> list[dict]:
    """Build the given registry cities (default all) in one pass over the layer.

    Uncommitted cities are cut from one scan of the footprints (a tiled
    join against all their boxes), enriched once and written as one
    GeoParquet table per city, each committed with its own _SUCCESS.
    Every city is then read back, cached, counted and registered as
    ``buildings_<city>``.  Returns one dict per city.
    """
    root = _store(spark, data_dir, store_root)
    reg = {r["city"]: r for r in _registry_rows(spark, data_dir)}
    if cities is None:
        wanted = list(reg)
    else:
        wanted = []
        for c in cities:
            key = T.normalise_city(c)
            if key not in reg:
                raise ValueError(f"unknown city {c!r}; known cities: {', '.join(sorted(reg))}")
            wanted.append(key)
    listed = {r["city"] for r in listed_commits(spark, data_dir).collect()}
    targets = {c: resolve(reg[c]["enriched_file"], root) for c in wanted}
    in_store = {c for c in wanted if GP.is_committed(spark, targets[c])}
    to_build = [c for c in wanted if c not in in_store]
    if to_build:
        boxes = T.cities(spark, data_dir).filter(F.col("city").isin(to_build))
        cuts = R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), boxes)
        # Sorting by cell within each task (no shuffle) clusters nearby footprints in
        # the same row groups, so bbox statistics let later scans skip row groups.
        enriched = S.enrich(cuts).sortWithinPartitions("city", "cell_r7")
        GP.write_geoparquet_tables(enriched, {c: targets[c] for c in to_build}, key_col="city")
    # Cities are independent: read back, cache and count them as concurrent Spark jobs.
    with ThreadPoolExecutor(max_workers=max(1, min(8, len(wanted)))) as pool:
        registered = list(pool.map(lambda c: register_city(_read_enriched(spark, targets[c]), c), wanted))
    return [
        {"city": c, "view": view, "rows": n, "built": c not in listed, "skipped": c in in_store, "path": targets[c]}
        for c, (view, n) in zip(wanted, registered)
    ]


def build_city(spark: SparkSession, data_dir: str, city: str = "sydney", store_root: str | None = None) -> DataFrame:
    """Build one registry city and return its enriched table, registered as ``buildings_<city>``."""
    info = build_cities(spark, data_dir, [city], store_root)[0]
    df = spark.table(info["view"])
    return df.select(
        "id", "version", "update_time", "class", "height", "num_floors", *ENRICHED_COLUMNS
    )


def build_all_cities(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Build every registry city, skipping committed ones, and report one line per city."""
    rows = build_cities(spark, data_dir, None, store_root)
    return T.local_rows(
        spark,
        [(r["city"], r["view"], r["rows"], r["built"]) for r in rows],
        "city string, view string, rows bigint, built boolean",
    )


def register_city_views(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Load every registry city as a cached view and report its row count."""
    rows = build_cities(spark, data_dir, None, store_root)
    return T.local_rows(
        spark, [(r["city"], r["view"], r["rows"]) for r in rows], "city string, view string, row_count bigint"
    )


def write_enriched_city(spark: SparkSession, data_dir: str, city: str = "sydney", out_dir: str | None = None) -> DataFrame:
    """Write one city's enriched table as GeoParquet to ``out_dir`` and return the rows read back."""
    key, _ = R.city_box(spark, data_dir, city)
    out_dir = out_dir or storage.work_dir(spark, f"enriched-{key.replace(' ', '_')}")
    enriched = S.enrich(T.spread(R.city_cut(spark, data_dir, key)))
    enriched = enriched.sortWithinPartitions("cell_r7")
    GP.write_geoparquet(enriched, out_dir)
    back = GP.read_geoparquet(spark, out_dir)
    return back.select("id", "version", "geometry", *ENRICHED_COLUMNS)


def upsert_city_release(spark: SparkSession, data_dir: str, city: str = "sydney", store_root: str | None = None) -> DataFrame:
    """Merge a city's cut into its enriched table, keeping the highest version per id.

    The merge reads the committed table, whoever wrote it, and replaces it,
    so a rerun after a stop repeats the same merge and the result does not
    depend on how releases are split or ordered.  Without ``store_root``
    a new store is made, and the city built there before the release is merged.
    """
    root = storage.work_dir(spark, "release-store") if store_root is None else store_root
    key, _ = R.city_box(spark, data_dir, city)
    target = resolve(T.read_table(spark, data_dir, "cities").filter(F.col("city") == key).first()["enriched_file"], root)
    release = S.enrich(T.spread(R.city_cut(spark, data_dir, key)))
    if store_root is None:
        GP.write_geoparquet(release, target)
    merged = release
    if GP.is_committed(spark, target):
        merged = GP.read_geoparquet(spark, target).unionByName(release, allowMissingColumns=True)
    merged = latest_rows(merged)
    GP.write_geoparquet(merged, target)
    back = GP.read_geoparquet(spark, target)
    return back.select("id", "version", "update_time", "class", "height", *ENRICHED_COLUMNS)


def city_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry city: stage, where the enriched data is, its size, and whether a download is needed."""
    reg = T.read_table(spark, data_dir, "cities")
    listing = T.file_listing(spark, data_dir)
    files = listing.select(
        "path", "bytes",
        F.regexp_extract("path", r"^(.*/)[^/]*$", 1).alias("parent"),
        F.regexp_extract("path", r"[^/]*$", 0).alias("name"),
    )
    reg_b = R.broadcast_checked(reg)
    inside = files.join(reg_b.select("city", F.col("enriched_file").alias("parent")), "parent")
    is_data = F.col("name").endswith(".parquet") & ~F.col("name").startswith(".") & ~F.col("name").startswith("_")
    per_city = inside.groupBy("city").agg(
        F.max(F.col("name") == storage.SUCCESS).alias("_committed"),
        F.count_if(is_data).alias("data_files"),
        F.sum(F.when(is_data, F.col("bytes")).otherwise(0)).alias("bytes"),
    )
    raw = listing.select(F.col("path").alias("raw_file")).join(reg_b.select("city", "raw_file"), "raw_file").select(
        "city", F.lit(True).alias("_raw")
    ).distinct()
    out = reg.join(per_city, "city", "left").join(raw, "city", "left")
    committed = F.coalesce("_committed", F.lit(False))
    has_raw = F.coalesce("_raw", F.lit(False))
    location = F.when(
        committed,
        F.when(F.col("enriched_file").startswith("s3://") | F.col("enriched_file").startswith("s3a://"), "s3").otherwise("local"),
    )
    return out.select(
        "city",
        F.when(committed, "enriched").when(has_raw, "raw").otherwise("missing").alias("stage"),
        location.alias("enriched_location"),
        (~committed & ~has_raw).alias("needs_download"),
        F.coalesce("data_files", F.lit(0)).cast("long").alias("data_files"),
        F.coalesce("bytes", F.lit(0)).cast("long").alias("bytes"),
    )


CITY_STATUS_SQL = r"""
WITH f AS (
  SELECT path, bytes, regexp_extract(path, '^(.*/)[^/]*$', 1) AS parent, regexp_extract(path, '[^/]*$', 0) AS name
  FROM file_listing),
c AS (
  SELECT c.city, c.enriched_file,
         EXISTS (SELECT 1 FROM file_listing l WHERE l.path = c.enriched_file || '_SUCCESS') AS committed,
         EXISTS (SELECT 1 FROM file_listing l WHERE l.path = c.raw_file) AS has_raw
  FROM cities c),
d AS (
  SELECT c.city, count(f.path) AS data_files, coalesce(sum(f.bytes), 0) AS bytes
  FROM cities c LEFT JOIN f ON f.parent = c.enriched_file AND f.name LIKE '%.parquet'
       AND NOT starts_with(f.name, '.') AND NOT starts_with(f.name, '_')
  GROUP BY c.city)
SELECT c.city,
       CASE WHEN committed THEN 'enriched' WHEN has_raw THEN 'raw' ELSE 'missing' END AS stage,
       CASE WHEN committed THEN CASE WHEN starts_with(enriched_file, 's3://') OR starts_with(enriched_file, 's3a://')
                                     THEN 's3' ELSE 'local' END END AS enriched_location,
       NOT committed AND NOT has_raw AS needs_download,
       CAST(d.data_files AS BIGINT) AS data_files, CAST(d.bytes AS BIGINT) AS bytes
FROM c JOIN d USING (city)
"""


def describe_cities(spark: SparkSession, data_dir: str, store_root: str | None = None) -> DataFrame:
    """Each loaded city view's columns and types, with the view's row count."""
    rows = build_cities(spark, data_dir, None, store_root)
    out = []
    for r in rows:
        for i, col in enumerate(spark.table(r["view"]).schema.fields):
            out.append((r["city"], r["view"], i + 1, col.name, col.dataType.simpleString(), r["rows"]))
    return T.local_rows(
        spark, out, "city string, view string, position int, column string, type string, row_count bigint"
    )


DEFAULT_SQL = (
    "SELECT count(*) AS buildings FROM buildings_sydney "
    "WHERE ST_Intersects(geometry, ST_PolygonFromEnvelope(151.19, -33.88, 151.22, -33.86))"
)


def register_sql_views(
    spark: SparkSession, data_dir: str, store_root: str | None = None, cities: list[str] | None = None
) -> dict[str, DataFrame]:
    """Register city views with decoded geometry and a centroid point, plus the SQL functions.

    Loads ``cities`` (default all), each once.  Returns the tables as stored, by view name.
    """
    register_sql_functions(spark)
    stored = {r["view"]: spark.table(r["view"]) for r in build_cities(spark, data_dir, cities, store_root)}
    for view, table in stored.items():
        df = S.with_geom(table, "geometry", "_g").drop("geometry").withColumnRenamed("_g", "geometry")
        df.withColumn("centroid", F.expr(G.point_geom("centroid_lon", "centroid_lat"))).createOrReplaceTempView(view)
    return stored


_COMMENT = re.compile(r"""('(?:[^'\\]|\\.)*'|"(?:[^"\\]|\\.)*"|`[^`]*`)|--[^\n]*|\#[^\n]*|/\*.*?\*/""", re.S)


def without_comments(sql: str) -> str:
    """The text with comments replaced by a space; quoted text stays as it is."""
    return _COMMENT.sub(lambda m: m[1] or " ", sql)


def check_readonly(sql: str) -> None:
    """Refuse text whose first word is not SELECT, WITH, SHOW, DESCRIBE or DESC (comments and case ignored)."""
    spark = SparkSession.getActiveSession()
    w = first_word(F.lit(sql))
    row = spark.range(1).select(w.alias("w"), is_readonly(w).alias("ok")).first()
    word = row["w"]
    if not row["ok"]:
        raise PermissionError(f"only read-only queries (SELECT, WITH, SHOW, DESCRIBE) are allowed; got {word!r}")


def run_sql(spark: SparkSession, data_dir: str, sql: str = DEFAULT_SQL, max_rows: int = 1000, store_root: str | None = None) -> DataFrame:
    """Run read-only SQL over the city views with the spatial and grid functions; at most ``max_rows`` rows.

    The first-word rule refuses writes up front; queries are then submitted
    inside ``SELECT * FROM (...)``, so Spark's own grammar also refuses a
    write hidden behind WITH.  SHOW and DESCRIBE run as they are.  Only the
    cities whose views the text names are loaded; all of them for SHOW.
    """
    check_readonly(sql)
    text = without_comments(sql).strip().rstrip("; \t\r\n")
    word = text.split(None, 1)[0].upper()
    known = [r["city"] for r in _registry_rows(spark, data_dir)]
    named = known if word == "SHOW" else [c for c in known if re.search(rf"(?i)(?<!\w){re.escape(T.view_name(c))}(?!\w)", text)]
    stored = register_sql_views(spark, data_dir, store_root, named)
    try:
        return spark.sql(text if word in ("SHOW", "DESCRIBE", "DESC") else f"SELECT * FROM (\n{text}\n)").limit(max_rows)
    finally:
        # The query is bound to its views by now; everyone else finds the tables as stored.
        for view, table in stored.items():
            table.createOrReplaceTempView(view)


# DuckDB reference queries over the input tables (registered as views under their names).

_CUT_COUNTS_SQL = r"""
WITH c AS (
  SELECT city, enriched_file,
         CAST(trim(split_part(bbox, ',', 1)) AS DOUBLE) AS x0, CAST(trim(split_part(bbox, ',', 2)) AS DOUBLE) AS y0,
         CAST(trim(split_part(bbox, ',', 3)) AS DOUBLE) AS x1, CAST(trim(split_part(bbox, ',', 4)) AS DOUBLE) AS y1
  FROM cities),
n AS (
  SELECT c.city, c.enriched_file, CAST(count(f.id) AS BIGINT) AS rows
  FROM c LEFT JOIN footprints f
    ON f.bbox IS NOT NULL AND f.bbox.xmin <= c.x1 AND f.bbox.xmax >= c.x0 AND f.bbox.ymin <= c.y1 AND f.bbox.ymax >= c.y0
  GROUP BY c.city, c.enriched_file)
"""

BUILD_ALL_CITIES_SQL = _CUT_COUNTS_SQL + r"""
SELECT city, 'buildings_' || replace(city, ' ', '_') AS view, rows,
       NOT EXISTS (SELECT 1 FROM file_listing l WHERE l.path = n.enriched_file || '_SUCCESS') AS built
FROM n
"""

REGISTER_CITY_VIEWS_SQL = _CUT_COUNTS_SQL + r"""
SELECT city, 'buildings_' || replace(city, ' ', '_') AS view, rows AS row_count FROM n
"""
