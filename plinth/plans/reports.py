"""Aggregate reports over the building layer: counts, rankings and per-cell measures.

Every report reads the input tables under ``data_dir`` and returns a lazy
DataFrame.  Geometry is decoded once per row; aggregations group on
small keys (cell, city, zone, class), so Spark's partial aggregation
collapses dense cells before the shuffle and a hot cell never lands
whole in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions import grid as H
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.sources import tables as T


def _round_half_away(c, digits: int):
    """Round half away from zero (Spark's ``round`` on doubles works in decimal, HALF_UP)."""
    return F.round(c, digits)


def decoded_footprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """All footprints rows with decoded geometry, spread over the cores when the input is small."""
    return S.with_geom(T.spread(T.footprints(spark, data_dir)))


def heat_table(df: DataFrame, area_col: str, cell_col: str = "cell", by: list[str] | None = None) -> DataFrame:
    """Heat-proxy measures per cell: count, rounded total and mean area, and the score.

    The score is count * sum(area) / 1e6 from the unrounded sum, rounded to
    two places; null areas are skipped, so a cell without any area has
    null measures.
    """
    keys = (by or []) + [cell_col]
    agg = df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("building_count"),
        F.sum(area_col).alias("_sum"),
        F.avg(area_col).alias("_avg"),
    )
    return agg.select(
        *[F.col(k) for k in keys[:-1]],
        F.col(cell_col).alias("cell"),
        "building_count",
        _round_half_away(F.col("_sum"), 0).alias("total_footprint_sqm"),
        _round_half_away(F.col("_avg"), 1).alias("avg_building_sqm"),
        _round_half_away(F.col("building_count") * F.col("_sum") / F.lit(1000000.0), 2).alias("heat_proxy_score"),
    )


def heat_proxy_of(df: DataFrame, res: int = 7, top: int = 15, epsg: int | None = 32756, cell_col: str | None = None) -> DataFrame:
    """The heat-proxy ranking of any footprint table (raw rows with WKB ``geometry``, or an enriched city).

    ``cell_col`` names a cell column the table already carries (such as
    ``cell_r7`` of an enriched city), so centroids and cells are not
    recomputed; otherwise cells are computed at ``res``.  Areas are
    projected to ``epsg`` (default zone 56 south), or to each footprint's
    own UTM zone when ``epsg`` is None.
    """
    H.check_res(res)
    g = S.with_geom(T.spread(df))
    if cell_col is None:
        g = S.with_centroid(g).withColumn("cell", S.cell_col("centroid_lon", "centroid_lat", res))
    else:
        g = g.withColumn("cell", F.col(cell_col))
    if epsg is None:
        g = S.with_areas(g, local="_a", zone56=None)
    else:
        g = g.withColumn("_a", F.expr(S.projected_area_expr(S.GEOM, str(S.check_epsg(epsg)))))
    return R.top_cells(heat_table(g.select("cell", "_a"), "_a"), "heat_proxy_score", top)


def heat_proxy(spark: SparkSession, data_dir: str, city: str = "sydney", res: int = 7, top: int = 15, epsg: int | None = 32756) -> DataFrame:
    """The urban heat proxy ranking of one city's grid cells.

    Cells hold each footprint's centroid (resolution ``res``).  Areas are
    projected to ``epsg`` (default EPSG:32756, UTM zone 56 south, for every city);
    ``epsg=None`` measures each footprint in its own UTM zone.  Returns the
    ``top`` cells by score, ties broken by cell id, null scores last.
    """
    return heat_proxy_of(R.city_cut(spark, data_dir, city), res, top, epsg)


def heat_proxy_local_zone(spark: SparkSession, data_dir: str, res: int = 7, top: int = 15) -> DataFrame:
    """The heat proxy ranking for every registry city, areas in each footprint's own UTM zone."""
    H.check_res(res)
    fp = T.spread(T.footprints(spark, data_dir))
    cuts = R.all_city_cuts(fp, T.cities(spark, data_dir))
    df = S.with_centroid(S.with_geom(cuts))
    df = df.withColumn("cell", S.cell_col("centroid_lon", "centroid_lat", res))
    df = S.with_areas(df, local="_a", zone56=None)
    table = heat_table(df.select("city", "cell", "_a"), "_a", by=["city"])
    w = Window.partitionBy("city").orderBy(F.desc_nulls_last("heat_proxy_score"), F.asc_nulls_last("cell"))
    return table.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") <= top).drop("_rn")


def _default_cbd(spark: SparkSession, data_dir: str, city: str) -> str | None:
    rows = (
        T.zones(spark, data_dir)
        .filter((F.col("kind") == "cbd") & (F.col("city") == F.lit(city)))
        .orderBy("zone_id")
        .select("zone")
        .take(1)
    )
    return rows[0]["zone"] if rows else None


def count_buildings(spark: SparkSession, data_dir: str, city: str = "sydney", zone: str | None = None) -> DataFrame:
    """Buildings in a city cut and, of those, the ones meeting a zone (default the city's CBD).

    One pass over the cut: a single aggregation counts all rows and the
    rows whose geometry meets the zone.  ``in_zone`` is null when the city
    has no such zone.
    """
    key, _ = R.city_box(spark, data_dir, city)
    if zone is None:
        zone = _default_cbd(spark, data_dir, key)
        known = zone is not None
    else:
        known = not T.zones(spark, data_dir).filter((F.col("zone") == zone) & (F.col("city") == key)).isEmpty()
    cut = R.city_cut(spark, data_dir, key)
    if not known:
        return cut.agg(F.count(F.lit(1)).alias("buildings")).select(
            F.lit(key).alias("city"), F.lit(zone).cast("string").alias("zone"), "buildings",
            F.lit(None).cast("long").alias("in_zone"),
        )
    z = R.zone_literal_info(spark, data_dir, zone)
    x0, y0, x1, y1 = z.bounds
    df = R.with_geom_box(S.with_geom(T.spread(cut)))
    near = (F.col("_gbox.xmin") <= x1) & (F.col("_gbox.xmax") >= x0) & (F.col("_gbox.ymin") <= y1) & (F.col("_gbox.ymax") >= y0)
    zbox = f"named_struct('xmin', {x0!r}D, 'xmax', {x1!r}D, 'ymin', {y0!r}D, 'ymax', {y1!r}D)"
    exact = R.zone_predicate("intersects", S.GEOM, "_gbox", z.geom, zbox, "true" if z.is_box else "false")
    hit = F.when(near, F.expr(exact)).otherwise(F.lit(False))
    return df.agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count_if(F.coalesce(hit, F.lit(False))).alias("in_zone"),
    ).select(F.lit(key).alias("city"), F.lit(zone).alias("zone"), "buildings", "in_zone")


def _cbd_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.zones(spark, data_dir).filter(F.col("kind") == "cbd")


def _cbd_footprints(spark: SparkSession, data_dir: str, zones: DataFrame, trust_bbox: bool) -> DataFrame:
    """Decoded footprints; with ``trust_bbox`` only those whose bbox is null or near a zone box are read."""
    fp = T.footprints(spark, data_dir)
    if trust_bbox:
        # One row per CBD zone: a handful of literal boxes for the scan.
        boxes = [tuple(r) for r in zones.select("min_lon", "min_lat", "max_lon", "max_lat").collect()]
        fp = fp.filter(T.near_boxes(boxes))
    return S.with_geom(T.spread(fp))


def compare_cbds(spark: SparkSession, data_dir: str, trust_bbox: bool = False) -> DataFrame:
    """Buildings meeting each CBD zone; a CBD nobody touches reports 0.

    With ``trust_bbox`` (a validated layer) the CBD boxes are pushed into
    the scan, so only row groups near a CBD are read and decoded.
    """
    zones = _cbd_zones(spark, data_dir)
    pairs = R.zone_pairs(_cbd_footprints(spark, data_dir, zones, trust_bbox).select("id", "version", S.GEOM), zones)
    counts = pairs.groupBy("zone_id").agg(F.count(F.lit(1)).alias("building_count"))
    return (
        zones.select("zone_id", "city", "zone")
        .join(counts, "zone_id", "left")
        .select("city", "zone", F.coalesce("building_count", F.lit(0)).cast("long").alias("building_count"))
    )


def cbd_tall_counts(spark: SparkSession, data_dir: str, min_height: float = 20.0, trust_bbox: bool = False) -> DataFrame:
    """Per CBD: footprints meeting it, lying wholly inside it, and meeting it while taller than ``min_height``."""
    zones = _cbd_zones(spark, data_dir)
    fp = _cbd_footprints(spark, data_dir, zones, trust_bbox).select("id", "version", "height", S.GEOM)
    pairs = R.zone_pairs(fp, zones, keep_boxes=True)
    inside = R.zone_predicate("contains", S.GEOM, "_gbox", "_zgeom", "_zbox", "_zrect")
    pairs = pairs.withColumn("_inside", F.expr(inside))
    counts = pairs.groupBy("zone_id").agg(
        F.count(F.lit(1)).alias("intersecting"),
        F.count_if(F.coalesce("_inside", F.lit(False))).alias("inside"),
        F.count_if(F.col("height") > F.lit(float(min_height))).alias("tall_intersecting"),
    )
    return zones.select("zone_id", "zone").join(counts, "zone_id", "left").select(
        "zone",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("intersecting", "inside", "tall_intersecting")],
    )


def footprints_with_cell(spark: SparkSession, data_dir: str, res: int, located_only: bool = False) -> DataFrame:
    """Footprints rows with the centroid cell at one resolution (null for null centroid).

    ``located_only`` keeps only rows that have a centroid, hence a cell.
    """
    H.check_res(res)
    df = decoded_footprints(spark, data_dir)
    if located_only:
        df = S.keep_located(df)
    df = S.with_centroid(df)
    df = df.withColumn("cell", S.cell_col("centroid_lon", "centroid_lat", res))
    return df


def cell_density_of(df: DataFrame, res: int = 8, cell_col: str | None = None) -> DataFrame:
    """Buildings per occupied cell of any footprint table; ``cell_col`` reuses a cell column it already has."""
    if cell_col is not None:
        return df.filter(F.col(cell_col).isNotNull()).groupBy(F.col(cell_col).alias("cell")).agg(
            F.count(F.lit(1)).alias("building_count")
        )
    H.check_res(res)
    g = S.with_location(T.spread(df), located_only=True)
    return g.select(S.cell_col("centroid_lon", "centroid_lat", res).alias("cell")).groupBy("cell").agg(
        F.count(F.lit(1)).alias("building_count")
    )


def cell_density(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """Buildings per occupied grid cell (centroid cell; repeats counted, null centroids skipped)."""
    return cell_density_of(T.footprints(spark, data_dir), res)


def densest_cells(spark: SparkSession, data_dir: str, res: int = 9, top: int = 15) -> DataFrame:
    """The ``top`` cells by building count, ties by cell id, with their rank."""
    top_rows = cell_density(spark, data_dir, res).orderBy(F.desc("building_count"), F.asc("cell")).limit(top)
    w = Window.orderBy(F.desc("building_count"), F.asc("cell"))
    return top_rows.select(F.row_number().over(w).cast("int").alias("rank"), "cell", "building_count")


def attribute_summary(spark: SparkSession, data_dir: str, by: list[str] | None = None) -> DataFrame:
    """Count, height statistics and total footprint area per value of ``by`` (default class)."""
    by = by or ["class"]
    df = decoded_footprints(spark, data_dir)
    df = S.with_areas(df, local="area_m2", zone56=None)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count("height").alias("with_height"),
        F.avg("height").alias("avg_height"),
        F.min("height").alias("min_height"),
        F.max("height").alias("max_height"),
        F.coalesce(F.sum(F.when(F.col("geometry").isNotNull(), F.col("area_m2"))), F.lit(0.0)).alias("total_area_m2"),
    )


def list_buildings(
    spark: SparkSession, data_dir: str, zone: str = "sydney cbd", min_height: float = 20.0, n: int = 20, trust_bbox: bool = False
) -> DataFrame:
    """The ``n`` tallest footprints above ``min_height`` that meet a zone (``trust_bbox``: push the zone box into the scan)."""
    z = R.zone_literal_info(spark, data_dir, zone)
    fp = T.footprints(spark, data_dir).filter(F.col("height") > F.lit(float(min_height)))
    if trust_bbox:
        fp = fp.filter(T.near_boxes([z.bounds]))
    hits = R.zone_filter(S.with_geom(T.spread(fp)), z.geom, z.bounds, "intersects", z.is_box)
    return (
        hits.select("id", "version", "height", "class", F.col("names.primary").alias("name"))
        .orderBy(F.desc("height"), F.asc("id"), F.desc("version"))
        .limit(n)
    )


def _registry_left(spark: SparkSession, data_dir: str, stats: DataFrame) -> DataFrame:
    return T.cities(spark, data_dir).select("city").join(stats, "city", "left")


def city_cuts_decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    fp = T.spread(T.footprints(spark, data_dir))
    return R.all_city_cuts(fp, T.cities(spark, data_dir))


def city_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per registry city: rows, distinct features, height coverage, total area and occupied cells."""
    df = S.with_centroid(S.with_geom(city_cuts_decoded(spark, data_dir)))
    df = S.with_areas(df, local="area_m2", zone56=None)
    df = df.withColumn("cell_r8", S.cell_col("centroid_lon", "centroid_lat", 8))
    # Cells are counted by way of one row per cell, and ids in a scan of their own that reads no geometry.
    cells = df.groupBy("city", "cell_r8").agg(
        F.count(F.lit(1)).alias("n"), F.count("height").alias("h"), F.sum("height").alias("sh"), F.sum("area_m2").alias("a")
    )
    stats = cells.groupBy("city").agg(
        F.sum("n").alias("buildings"),
        F.sum("h").alias("with_height"),
        F.try_divide(F.sum("sh"), F.sum("h")).alias("mean_height"),
        F.sum("a").alias("total_area_m2"),
        F.count("cell_r8").alias("cells_r8"),
    )
    ids = R.all_city_cuts(T.footprints(spark, data_dir), T.cities(spark, data_dir)).select("city", "id").distinct()
    stats = stats.join(ids.groupBy("city").agg(F.count(F.lit(1)).alias("features")), "city")
    out = _registry_left(spark, data_dir, stats)
    return out.select(
        "city",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("buildings", "features", "with_height")],
        "mean_height",
        F.coalesce("total_area_m2", F.lit(0.0)).alias("total_area_m2"),
        F.coalesce("cells_r8", F.lit(0)).cast("long").alias("cells_r8"),
    )


def height_quantiles_by_city(spark: SparkSession, data_dir: str, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile height per registry city (rank error at most n / accuracy)."""
    cuts = city_cuts_decoded(spark, data_dir).select("city", "height")
    stats = cuts.groupBy("city").agg(
        F.count("height").alias("n"),
        F.percentile_approx("height", [0.5, 0.9], accuracy).alias("_q"),
    )
    out = _registry_left(spark, data_dir, stats)
    return out.select(
        "city",
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        F.col("_q")[0].alias("p50"),
        F.col("_q")[1].alias("p90"),
    )


def approx_distinct_cells(spark: SparkSession, data_dir: str, res: int = 9, rsd: float = 0.01) -> DataFrame:
    """Per registry city: exact rows and a HyperLogLog++ estimate of distinct centroid cells."""
    df = S.with_centroid(S.with_geom(city_cuts_decoded(spark, data_dir)))
    df = df.withColumn("_cell", S.cell_col("centroid_lon", "centroid_lat", res))
    stats = df.groupBy("city").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.approx_count_distinct("_cell", rsd).alias("cells_r9"),
    )
    out = _registry_left(spark, data_dir, stats)
    return out.select(
        "city",
        F.coalesce("buildings", F.lit(0)).cast("long").alias("buildings"),
        F.coalesce("cells_r9", F.lit(0)).cast("long").alias("cells_r9"),
    )


def cell_coverage_ratio(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """Share of each occupied cell's nominal area covered by footprints whose centroid it holds."""
    df = footprints_with_cell(spark, data_dir, res, located_only=True)
    df = S.with_areas(df, local="area_m2", zone56=None)
    agg = df.groupBy("cell").agg(F.count(F.lit(1)).alias("buildings"), F.sum("area_m2").alias("built_m2"))
    return agg.withColumn("coverage", F.col("built_m2") / F.lit(H.cell_area(res)))


def class_mix_per_cell(spark: SparkSession, data_dir: str, res: int = 7) -> DataFrame:
    """Buildings per cell and class, with each class's share of its cell."""
    df = footprints_with_cell(spark, data_dir, res, located_only=True).select("cell", "class")
    counts = df.groupBy("cell", "class").agg(F.count(F.lit(1)).alias("buildings"))
    w = Window.partitionBy("cell")
    return counts.withColumn("share", F.col("buildings") / F.sum("buildings").over(w))


def tallest_per_cell(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """The tallest building of each cell; ties go to the smallest id, then the largest version."""
    df = footprints_with_cell(spark, data_dir, res, located_only=True)
    df = df.filter(F.col("height").isNotNull())
    best = df.groupBy("cell").agg(
        F.min(
            F.struct(
                (-F.col("height")).alias("nh"), F.col("id").alias("id"), (-F.col("version")).alias("nv"),
                F.col("height").alias("height"), F.col("version").alias("version"),
                F.col("names.primary").alias("name"),
            )
        ).alias("b")
    )
    return best.select("cell", "b.id", "b.version", "b.height", "b.name")


def source_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per provenance dataset: rows listing it, entries, confidence coverage and mean, primary rows."""
    fp = T.footprints(spark, data_dir).select("sources")
    fp = fp.withColumn("_ds", F.transform("sources", lambda s: s["dataset"]))
    e = fp.select("_ds", F.posexplode("sources").alias("pos", "src"))
    e = e.select(
        F.col("src.dataset").alias("dataset"),
        F.col("src.confidence").alias("confidence"),
        (F.col("pos") == 0).alias("_first"),
        # Null when another dataset before it is null: then it isn't listed before either.
        F.coalesce(~F.array_contains(F.slice("_ds", 1, F.col("pos")), F.col("src.dataset")), F.lit(True)).alias("_new"),
    ).filter(F.col("dataset").isNotNull())
    return e.groupBy("dataset").agg(
        F.count_if("_new").alias("rows"),
        F.count(F.lit(1)).alias("entries"),
        F.count("confidence").alias("with_confidence"),
        F.avg("confidence").alias("avg_confidence"),
        F.count_if("_first").alias("primary_rows"),
    )


def _centroids_in_zones(spark: SparkSession, data_dir: str, zones: DataFrame, *columns: str) -> DataFrame:
    """Pairs of prepared zones and the footprints whose centroid lies strictly inside, with ``columns`` of the latter."""
    fp = S.with_location(T.spread(T.footprints(spark, data_dir)), located_only=True).select("centroid_lon", "centroid_lat", *columns)
    fp = fp.withColumn(
        "_pbox",
        F.struct(
            F.col("centroid_lon").alias("xmin"), F.col("centroid_lon").alias("xmax"),
            F.col("centroid_lat").alias("ymin"), F.col("centroid_lat").alias("ymax"),
        ),
    )
    inside = G.point_in_geom("centroid_lon", "centroid_lat", "_zgeom", closed=False)
    return R.box_join(fp, zones, "_pbox", "_zbox", exact=inside)


def zone_class_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings of every zone by class, null included, with each class's share of the zone."""
    z = R.prepared_zones(T.zones(spark, data_dir).select("zone_id", "zone", "geometry"))
    counts = _centroids_in_zones(spark, data_dir, z, "class").groupBy("zone_id", "zone", "class").agg(F.count(F.lit(1)).alias("buildings"))
    share = F.col("buildings") / F.sum("buildings").over(Window.partitionBy("zone_id"))
    return counts.withColumn("share", share)


def zone_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buildings per km2 in every zone, each building counted in the zones strictly holding its centroid."""
    z = R.prepared_zones(T.zones(spark, data_dir).select("zone_id", "geometry"))
    counts = _centroids_in_zones(spark, data_dir, z).groupBy("zone_id").agg(F.count(F.lit(1)).alias("buildings"))
    zc = S.with_centroid(z, "_zgeom", "_zlon", "_zlat")
    zc = S.with_utm_epsg(zc, "_zlon", "_zlat", "_epsg")
    zc = zc.withColumn("area_km2", F.expr(S.projected_area_expr("_zgeom", "_epsg")) / F.lit(1e6))
    out = zc.select("zone_id", "area_km2").join(counts, "zone_id", "left")
    out = out.withColumn("buildings", F.coalesce("buildings", F.lit(0)).cast("long"))
    return out.select(
        "zone_id", "buildings", "area_km2",
        F.when(F.col("buildings") == 0, F.lit(0.0)).otherwise(F.col("buildings") / F.col("area_km2")).alias("per_km2"),
    )


def local_density_peaks(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """Occupied cells holding strictly more buildings than each of their six neighbours."""
    counts = cell_density(spark, data_dir, res)
    nb = counts.select("cell", "building_count", F.explode(F.expr(H.neighbours("cell"))).alias("nb"))
    other = counts.select(F.col("cell").alias("nb"), F.col("building_count").alias("nb_count"))
    joined = nb.join(other, "nb", "left")
    agg = joined.groupBy("cell", "building_count").agg(
        F.max(F.coalesce("nb_count", F.lit(0))).cast("long").alias("max_neighbour")
    )
    return agg.filter(F.col("building_count") > F.col("max_neighbour"))


# DuckDB reference query over the input tables (registered as views under their names).

SOURCE_SUMMARY_SQL = """
WITH n AS (SELECT row_number() OVER () AS r, sources FROM footprints),
e AS (
  SELECT n.r, u.i AS pos, n.sources[u.i].dataset AS dataset, n.sources[u.i].confidence AS confidence
  FROM n, unnest(range(1, len(n.sources) + 1)) AS u(i))
SELECT dataset, CAST(count(DISTINCT r) AS BIGINT) AS rows, CAST(count(*) AS BIGINT) AS entries,
       CAST(count(confidence) AS BIGINT) AS with_confidence, avg(confidence) AS avg_confidence,
       CAST(count(*) FILTER (WHERE pos = 1) AS BIGINT) AS primary_rows
FROM e WHERE dataset IS NOT NULL GROUP BY dataset
"""


def zone_heat_proxy(spark: SparkSession, data_dir: str, epsg: int | None = None) -> DataFrame:
    """The heat proxy per named zone: buildings whose centroid lies strictly inside each zone.

    Planners act on districts and precincts rather than grid cells; the
    measures are those of the cell report (count, rounded total and mean
    area, score from the unrounded sum), with areas in each footprint's
    own UTM zone unless ``epsg`` is given.  Zones without buildings report
    a count of 0 and null measures.
    """
    if epsg is not None:
        S.check_epsg(epsg)
    fp = S.with_location(T.spread(T.footprints(spark, data_dir)), located_only=True, area="_a", epsg=epsg)
    pts = fp.select("centroid_lon", "centroid_lat", "_a").withColumn(
        "_pbox",
        F.struct(
            F.col("centroid_lon").alias("xmin"), F.col("centroid_lon").alias("xmax"),
            F.col("centroid_lat").alias("ymin"), F.col("centroid_lat").alias("ymax"),
        ),
    )
    zones = T.zones(spark, data_dir)
    z = R.prepared_zones(zones.select("zone_id", "geometry"))
    inside = G.point_in_geom("centroid_lon", "centroid_lat", "_zgeom", closed=False)
    pairs = R.box_join(pts, z, "_pbox", "_zbox", exact=inside)
    table = heat_table(pairs.select("zone_id", "_a"), "_a", cell_col="zone_id").withColumnRenamed("cell", "zone_id")
    out = zones.select("zone_id", "zone", "kind").join(table, "zone_id", "left")
    return out.withColumn("building_count", F.coalesce("building_count", F.lit(0)).cast("long"))


def cell_height_profile(spark: SparkSession, data_dir: str, res: int = 8, accuracy: int = 10000) -> DataFrame:
    """Per occupied cell: buildings, heights known, approximate median and 90th percentile height, mean floors."""
    df = footprints_with_cell(spark, data_dir, res, located_only=True)
    return df.groupBy("cell").agg(
        F.count(F.lit(1)).alias("buildings"),
        F.count("height").alias("with_height"),
        F.percentile_approx("height", [0.5, 0.9], accuracy).alias("_q"),
        F.avg("num_floors").alias("mean_floors"),
    ).select("cell", "buildings", "with_height", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), "mean_floors")
