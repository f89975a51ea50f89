"""Per-footprint jobs over the raw layer: scans, cuts, enrichment, filters and geometry columns.

These are narrow plans (scan, project, filter) with no shuffle, except
where a job joins against zones or cities, which goes through the tiled
region join of :mod:`plinth.operators.regions`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions import grid as H
from plinth.functions.wkb import rectangle_wkb
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.sources import tables as T


def _decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.with_geom(T.spread(T.footprints(spark, data_dir)))


def read_footprints(spark: SparkSession, data_dir: str, box: tuple | None = None) -> DataFrame:
    """Scan the layer with its declared schema and describe each decoded geometry.

    With ``box`` = (min_lon, min_lat, max_lon, max_lat), only rows whose
    published bbox overlaps it (closed) are read; the test is pushed into
    the Parquet scan.
    """
    fp = T.footprints(spark, data_dir)
    if box is not None:
        fp = fp.filter(T.box_filter(*box))
    df = S.with_decoded_stats(S.with_geom(T.spread(fp)))
    return df.select("id", "version", "kind", "parts", "rings", "vertices", "min_x", "min_y", "max_x", "max_y")


def extract_region(spark: SparkSession, data_dir: str, city: str = "sydney") -> DataFrame:
    """The city cut: every row whose published bbox overlaps the city box, unchanged and unclipped."""
    return T.leading(R.city_cut(spark, data_dir, city), ["id", "version", "update_time", "geometry", "class", "height"])


def enrich_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every footprint with centroid_lon, centroid_lat, cell_r7, cell_r8 and cell_r9 added."""
    out = S.enrich(T.spread(T.footprints(spark, data_dir)))
    return T.leading(out, ["id", "version", "centroid_lon", "centroid_lat", "cell_r7", "cell_r8", "cell_r9"])


def with_centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area-weighted planar centroid of every footprint, in degrees."""
    return S.with_location(T.spread(T.footprints(spark, data_dir))).select("id", "version", "centroid_lon", "centroid_lat")


def cell_at_resolution(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """The grid cell holding each footprint's centroid at one resolution."""
    H.check_res(res)
    df = S.with_centroid(_decoded(spark, data_dir))
    return df.select("id", "version", S.cell_col("centroid_lon", "centroid_lat", res).alias("cell"))


def footprint_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area in m2 in each footprint's own UTM zone and in zone 56 south."""
    df = S.with_areas(_decoded(spark, data_dir))
    return df.select("id", "version", "area_m2", "area_56s")


def reproject_utm(spark: SparkSession, data_dir: str, epsg: int | None = None) -> DataFrame:
    """Projected extremes of every footprint with at least one vertex, in its own zone or in ``epsg``."""
    if epsg is not None:
        S.check_epsg(epsg)
    df = _decoded(spark, data_dir).filter(F.expr(f"{G.first_vertex(S.GEOM)} IS NOT NULL"))
    df = S.with_projected_bounds(df, epsg)
    return df.select("id", "version", F.col("epsg").cast("int").alias("epsg"), "min_e", "min_n", "max_e", "max_n")


def filter_attributes(spark: SparkSession, data_dir: str, min_height: float = 20.0, classes: list[str] | None = None) -> DataFrame:
    """Footprints taller than ``min_height`` (strict) and, if given, of one of ``classes``."""
    fp = T.footprints(spark, data_dir)
    cond = F.col("height") > F.lit(float(min_height))
    if classes is not None:
        cond = cond & F.col("class").isin(list(classes))
    return fp.filter(cond).select("id", "version", "height", "class")


def _decoded_near(spark: SparkSession, data_dir: str, bounds, trust_bbox: bool) -> DataFrame:
    fp = T.footprints(spark, data_dir)
    if trust_bbox:
        fp = fp.filter(T.near_boxes([bounds]))
    return S.with_geom(T.spread(fp))


def filter_intersects(spark: SparkSession, data_dir: str, zone: str = "sydney cbd", trust_bbox: bool = False) -> DataFrame:
    """Footprints whose geometry shares at least one point with a zone polygon.

    The answer does not depend on the published bbox; with ``trust_bbox``
    (a validated layer) the zone's box is pushed into the scan instead of
    decoding every row.
    """
    z = R.zone_literal_info(spark, data_dir, zone)
    out = R.zone_filter(_decoded_near(spark, data_dir, z.bounds, trust_bbox), z.geom, z.bounds, "intersects", z.is_box)
    return out.select("id", "version", "class", "height")


def filter_contained(spark: SparkSession, data_dir: str, zone: str = "sydney cbd", trust_bbox: bool = False) -> DataFrame:
    """Footprints of positive area lying wholly inside a zone polygon (``trust_bbox`` as in filter_intersects)."""
    z = R.zone_literal_info(spark, data_dir, zone)
    out = R.zone_filter(_decoded_near(spark, data_dir, z.bounds, trust_bbox), z.geom, z.bounds, "contains", z.is_box)
    return out.select("id", "version", "class", "height")


def centroids_in_zone(spark: SparkSession, data_dir: str, zone: str = "sydney cbd") -> DataFrame:
    """Footprints whose centroid lies strictly inside a zone polygon (boundary and holes outside)."""
    _, zgeom, (x0, y0, x1, y1) = R.zone_literal(spark, data_dir, zone)
    df = S.with_location(T.spread(T.footprints(spark, data_dir)))
    lon, lat = F.col("centroid_lon"), F.col("centroid_lat")
    near = df.filter(lon.between(x0, x1) & lat.between(y0, y1))
    hit = near.filter(F.expr(G.point_in_geom("centroid_lon", "centroid_lat", zgeom, closed=False)))
    return hit.select("id", "version", "centroid_lon", "centroid_lat")


def zone_join(spark: SparkSession, data_dir: str, predicate: str = "intersects") -> DataFrame:
    """Every (zone, footprint) pair where they meet, or where the zone contains the footprint."""
    fp = _decoded(spark, data_dir).select("id", "version", S.GEOM)
    pairs = R.zone_pairs(fp, T.zones(spark, data_dir), predicate)
    return pairs.select("zone_id", "zone", "id", "version")


def zone_join_intersects(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_join(spark, data_dir, "intersects")


def zone_join_contains(spark: SparkSession, data_dir: str) -> DataFrame:
    return zone_join(spark, data_dir, "contains")


def zones_without_buildings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zones that no footprint geometry touches."""
    zones = T.zones(spark, data_dir)
    fp = _decoded(spark, data_dir).select("id", "version", S.GEOM)
    touched = R.zone_pairs(fp, zones.select("zone_id", "geometry")).select("zone_id").distinct()
    return zones.join(touched, "zone_id", "left_anti").select("zone_id", "zone", "city", "kind")


def buildings_outside_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Footprints with non-empty geometry that share no point with any registry city box.

    The registry has one row per city, so every footprint is tested against
    its boxes in place, without a join.
    """
    boxes = T.cities(spark, data_dir).select("min_lon", "max_lon", "min_lat", "max_lat").collect()
    literals = ", ".join(f"named_struct('xmin', {b[0]!r}D, 'xmax', {b[1]!r}D, 'ymin', {b[2]!r}D, 'ymax', {b[3]!r}D)" for b in boxes)
    near = "_gbox.xmin <= c.xmax AND _gbox.xmax >= c.xmin AND _gbox.ymin <= c.ymax AND _gbox.ymax >= c.ymin"
    city = G.envelope_geom("c.xmin", "c.ymin", "c.xmax", "c.ymax")
    meets = R.zone_predicate("intersects", S.GEOM, "_gbox", city, "c", "true")
    fp = R.with_geom_box(S.keep_located(_decoded(spark, data_dir)))
    if boxes:
        fp = fp.filter(F.expr(f"NOT exists(array({literals}), c -> CASE WHEN {near} THEN {meets} ELSE false END)"))
    return fp.select("id", "version", "class")


def zone_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unordered pairs of distinct zones that meet, and whether their interiors overlap.

    Interiors overlap when some edge of one properly crosses an edge of the
    other, or some vertex or edge midpoint of one lies strictly inside the
    other; otherwise the zones only touch.
    """
    z = R.prepared_zones(T.zones(spark, data_dir).select("zone_id", "geometry"))
    a = z.select(F.col("zone_id").alias("zone_a"), F.col("_zgeom").alias("_ga"), F.col("_zbox").alias("_ba"))
    b = z.select(F.col("zone_id").alias("zone_b"), F.col("_zgeom").alias("_gb"), F.col("_zbox").alias("_bb"))
    exact = f"zone_a < zone_b AND {G.intersects('_ga', '_gb')}"
    pairs = R.box_join(a, b, "_ba", "_bb", tile=R.DEFAULT_TILE_DEG, exact=exact)
    return pairs.select("zone_a", "zone_b", F.expr(G.interiors_overlap("_ga", "_gb")).alias("overlap"))


def union_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """All registry cities' cuts stacked with a city column (a footprint in two boxes appears twice)."""
    cuts = R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), T.cities(spark, data_dir))
    return cuts.select("city", "id", "version", "class", "height")


def city_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric bounds and a WKB rectangle for each registry city's box text."""
    reg = T.cities(spark, data_dir)
    return reg.select(
        "city", "min_lon", "min_lat", "max_lon", "max_lat",
        rectangle_wkb("min_lon", "min_lat", "max_lon", "max_lat").alias("geometry"),
    )


def distance_to_cbd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Metres from each building of a city with a CBD to its nearest CBD rectangle, in the building's UTM zone."""
    corners = F.struct(*[F.col(c) for c in ("min_lon", "min_lat", "max_lon", "max_lat")])
    cbds = T.zones(spark, data_dir).filter(F.col("kind") == "cbd").groupBy("city").agg(F.collect_set(corners).alias("_cbds"))
    registry = T.cities(spark, data_dir).join(cbds, "city")
    cuts = R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), registry)
    df = S.with_centroid(S.keep_located(S.with_geom(cuts)))
    df = df.join(R.broadcast_checked(registry.select("city", "_cbds")), "city")
    df = S.with_utm_epsg(df, out="_epsg")
    pr = G.utm_params("_epsg")
    project = lambda lon, lat: G.project_point(lon, lat, f"{pr}.lon0", f"{pr}.fn")
    around = [("min_lon", "min_lat"), ("max_lon", "min_lat"), ("max_lon", "max_lat"), ("min_lon", "max_lat"), ("min_lon", "min_lat")]
    rectangle = ", ".join(project(f"cbd.{lon}", f"cbd.{lat}") for lon, lat in around)
    df = df.withColumn("_pt", F.expr(project("centroid_lon", "centroid_lat")))
    df = df.withColumn("_rects", F.expr(f"transform(_cbds, cbd -> array(array({rectangle})))"))
    metres = f"array_min(transform(_rects, rect -> {G.point_polygon_distance('_pt.x', '_pt.y', 'rect')}))"
    return df.select("city", "id", "version", F.expr(metres).alias("metres"))


# DuckDB reference queries over the input tables (registered as views under their names).

_CITY_BOX_SQL = (
    "SELECT city, CAST(trim(split_part(bbox, ',', 1)) AS DOUBLE) AS x0, CAST(trim(split_part(bbox, ',', 2)) AS DOUBLE) AS y0, "
    "CAST(trim(split_part(bbox, ',', 3)) AS DOUBLE) AS x1, CAST(trim(split_part(bbox, ',', 4)) AS DOUBLE) AS y1 FROM cities"
)

EXTRACT_REGION_SQL = f"""
WITH c AS ({_CITY_BOX_SQL})
SELECT f.id, f.version, f.update_time, f.geometry, f.class, f.height
FROM footprints f JOIN c ON c.city = 'sydney'
WHERE f.bbox IS NOT NULL AND f.bbox.xmin <= c.x1 AND f.bbox.xmax >= c.x0
  AND f.bbox.ymin <= c.y1 AND f.bbox.ymax >= c.y0
"""

UNION_CITIES_SQL = f"""
WITH c AS ({_CITY_BOX_SQL})
SELECT c.city, f.id, f.version, f.class, f.height
FROM footprints f JOIN c
  ON f.bbox.xmin <= c.x1 AND f.bbox.xmax >= c.x0 AND f.bbox.ymin <= c.y1 AND f.bbox.ymax >= c.y0
WHERE f.bbox IS NOT NULL
"""

FILTER_ATTRIBUTES_SQL = """
SELECT id, version, height, class FROM footprints WHERE height > 20
"""

CITY_ENVELOPES_SQL = f"""
SELECT city, x0 AS min_lon, y0 AS min_lat, x1 AS max_lon, y1 AS max_lat FROM ({_CITY_BOX_SQL})
"""
