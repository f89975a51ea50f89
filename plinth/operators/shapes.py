"""Per-footprint geometry columns: decode, centroid, grid cells, areas, projection.

All of these are narrow transformations (no shuffle).  The decoded
geometry is a transient column (``_geom`` by default): it is computed
once, in its own projection, and dropped before anything is written,
so tables keep their WKB ``geometry`` unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from plinth.functions import geometry as G
from plinth.functions import grid as H
from plinth.functions import measures
from plinth.functions.wkb import decode_wkb

GEOM = "_geom"
CELL_RESOLUTIONS = (7, 8, 9)


def with_geom(df: DataFrame, wkb_col: str = "geometry", out: str = GEOM) -> DataFrame:
    """Decode WKB into the nested GEOM struct (null for null or malformed bytes); a decoded column is taken over."""
    if isinstance(df.schema[wkb_col].dataType, StructType):
        return df.withColumn(out, F.col(wkb_col))
    return df.withColumn(out, decode_wkb(F.col(wkb_col)))


def keep_located(df: DataFrame, geom: str = GEOM) -> DataFrame:
    """Rows whose decoded geometry has at least one vertex, i.e. exactly the rows with a centroid.

    Filter with this cheap test rather than on centroid or cell columns:
    Spark pushes filters below the projections that compute them, so a
    filter on a derived column would compute the geometry twice.
    """
    return df.filter(F.expr(f"{geom} IS NOT NULL AND {G.first_vertex(geom)} IS NOT NULL"))


def with_moments(df: DataFrame, geom: str = GEOM, out: str = "_mom") -> DataFrame:
    """Planar area and first moments of the decoded geometry, computed once per row."""
    return df.withColumn(out, F.expr(f"IF({geom} IS NULL, NULL, {G.area_moments(geom)})"))


def with_centroid(
    df: DataFrame,
    geom: str = GEOM,
    lon: str = "centroid_lon",
    lat: str = "centroid_lat",
) -> DataFrame:
    """Area-weighted planar centroid in the geometry's own coordinates (degrees for raw footprints).

    Holes subtract and parts add; winding does not matter.  Null for null
    or empty geometry, the first vertex when the area is zero.
    """
    df = with_moments(df, geom, "_mom")
    df = df.withColumn("_ctr", F.expr(G.centroid_from_moments(geom, "_mom")))
    return df.withColumns({lon: F.col("_ctr.x"), lat: F.col("_ctr.y")}).drop("_ctr", "_mom")


def with_location(df: DataFrame, wkb_col: str = "geometry", located_only: bool = False, area: str | None = None, epsg: int | None = None) -> DataFrame:
    """Add centroid_lon and centroid_lat, as :func:`with_centroid`, without decoding the vertices into a column.

    ``area`` names a column for the footprint's area in m2, in UTM zone
    ``epsg`` or else its own, as in :func:`with_areas`.  ``located_only``
    keeps only rows that have a centroid.
    """
    if isinstance(df.schema[wkb_col].dataType, StructType):
        df = with_centroid(df, wkb_col)
        if area:
            df = df.withColumn(area, F.expr(projected_area_expr(wkb_col, str(epsg)))) if epsg else with_areas(df, wkb_col, area, None)
        return df.filter("centroid_lon IS NOT NULL") if located_only else df
    found = measures.centroid_and_area_of(F.col(wkb_col), epsg) if area else measures.centroid_of(F.col(wkb_col))
    df = df.withColumn("_at", found)
    if located_only:
        df = df.filter("_at.x IS NOT NULL")
    columns = {"centroid_lon": F.col("_at.x"), "centroid_lat": F.col("_at.y")} | ({area: F.col("_at.area")} if area else {})
    return df.withColumns(columns).drop("_at")


def cell_col(lon: str, lat: str, res: int):
    """Cell id of the point in columns ``lon``/``lat`` (compiled arithmetic, no lambdas)."""
    return H.cell_column(F.col(lon), F.col(lat), res)


def with_cells(
    df: DataFrame,
    resolutions=CELL_RESOLUTIONS,
    lon: str = "centroid_lon",
    lat: str = "centroid_lat",
    prefix: str = "cell_r",
) -> DataFrame:
    """Cell of the centroid at each resolution, each computed from the centroid itself."""
    return df.withColumns({f"{prefix}{res}": cell_col(lon, lat, res) for res in resolutions})


def enrich(df: DataFrame, wkb_col: str = "geometry", keep_geom: bool = False) -> DataFrame:
    """Add centroid_lon, centroid_lat, cell_r7, cell_r8 and cell_r9; keep every row and column."""
    return with_cells(with_centroid(with_geom(df, wkb_col)) if keep_geom else with_location(df, wkb_col))


def check_epsg(epsg: int) -> int:
    if not isinstance(epsg, int) or not (32601 <= epsg <= 32660 or 32701 <= epsg <= 32760):
        raise ValueError(f"only UTM codes 326xx and 327xx (zones 1-60) are supported, got {epsg!r}")
    return epsg


def with_utm_epsg(df: DataFrame, lon: str = "centroid_lon", lat: str = "centroid_lat", out: str = "epsg") -> DataFrame:
    """The UTM zone code of each footprint, from its centroid (one zone for all its vertices)."""
    return df.withColumn(out, F.expr(G.utm_epsg_of(lon, lat)).cast("int"))


def projected_area_expr(geom: str, epsg_sql: str) -> str:
    """Planar area in square metres after projecting every vertex to the UTM zone ``epsg_sql``.

    A footprint with zero area in longitude and latitude (a degenerate ring,
    such as points along one parallel) has area 0: projection would bend its
    straight line slightly and invent a few square centimetres.
    """
    pr = G.utm_params(epsg_sql)
    return (
        f"CASE WHEN {geom} IS NULL THEN CAST(NULL AS DOUBLE) "
        f"WHEN {G.area_moments(geom)}.w = 0 THEN 0D "
        f"ELSE abs({G.area_moments(G.project_geom(geom, f'{pr}.lon0', f'{pr}.fn'))}.w) END"
    )


def with_areas(df: DataFrame, geom: str = GEOM, local: str | None = "area_m2", zone56: str | None = "area_56s") -> DataFrame:
    """Footprint area in m2 in each footprint's own UTM zone and/or in EPSG:32756.

    The local zone comes from the centroid (``centroid_lon``/``centroid_lat``
    are added if missing).  Areas are null for null geometry and 0 for an
    empty polygon or a zero-area ring.
    """
    cols = {}
    if local:
        if "centroid_lon" not in df.columns:
            df = with_centroid(df, geom)
        df = with_utm_epsg(df, out="_epsg")
        cols[local] = F.expr(projected_area_expr(geom, "_epsg"))
    if zone56:
        cols[zone56] = F.expr(projected_area_expr(geom, "32756"))
    df = df.withColumns(cols)
    return df.drop("_epsg") if local else df


def with_projected_bounds(df: DataFrame, epsg: int | None = None, geom: str = GEOM) -> DataFrame:
    """Project to a UTM zone (default each footprint's own) and add epsg, min_e, min_n, max_e, max_n."""
    if epsg is None:
        if "centroid_lon" not in df.columns:
            df = with_centroid(df, geom)
        df = with_utm_epsg(df)
    else:
        df = df.withColumn("epsg", F.lit(check_epsg(epsg)))
    pr = G.utm_params("epsg")
    df = df.withColumn("_proj", F.expr(G.project_geom(geom, f"{pr}.lon0", f"{pr}.fn")))
    df = df.withColumn("_pb", F.expr(G.vertex_bounds("_proj")))
    return df.withColumns(
        {"min_e": F.col("_pb.xmin"), "min_n": F.col("_pb.ymin"), "max_e": F.col("_pb.xmax"), "max_n": F.col("_pb.ymax")}
    ).drop("_proj", "_pb")


def with_decoded_stats(df: DataFrame, geom: str = GEOM) -> DataFrame:
    """kind, parts, rings, vertices and vertex extremes of the decoded geometry."""
    vb = G.vertex_bounds(geom)
    return df.withColumns(
        {
            "kind": F.expr(f"{geom}.kind"),
            "parts": F.expr(f"IF({geom} IS NULL, NULL, size({geom}.parts))"),
            "rings": F.expr(f"IF({geom} IS NULL, NULL, size({G.rings_of(geom)}))"),
            "vertices": F.expr(f"IF({geom} IS NULL, NULL, {G.num_vertices(geom)})"),
            "_vb": F.expr(f"IF({geom} IS NULL, NULL, {vb})"),
        }
    ).withColumns(
        {"min_x": F.col("_vb.xmin"), "min_y": F.col("_vb.ymin"), "max_x": F.col("_vb.xmax"), "max_y": F.col("_vb.ymax")}
    ).drop("_vb")


def reproject(df: DataFrame, epsg: int | None = None, geom: str = GEOM, out: str = "_utm") -> DataFrame:
    """Add ``out``: the geometry projected to UTM metres (``epsg``, or each footprint's own zone) and ``epsg``."""
    if epsg is None:
        if "centroid_lon" not in df.columns:
            df = with_centroid(df, geom)
        df = with_utm_epsg(df)
    else:
        df = df.withColumn("epsg", F.lit(check_epsg(epsg)))
    pr = G.utm_params("epsg")
    return df.withColumn(out, F.expr(G.project_geom(geom, f"{pr}.lon0", f"{pr}.fn")))


def with_envelope(df: DataFrame, xmin: str, ymin: str, xmax: str, ymax: str, out: str = "envelope") -> DataFrame:
    """Add a rectangle GEOM built from four bound columns (turns a table of boxes into zones)."""
    return df.withColumn(out, F.expr(G.envelope_geom(xmin, ymin, xmax, ymax)))
