"""Spatial and grid functions for Spark SQL, registered as temporary SQL functions.

The bodies are the same SQL text the DataFrame operators use, so a query
written in SQL and the equivalent DataFrame job compute identical
values.  Geometry arguments are GEOM structs (the city views hold their
geometry decoded).  The six geometry names follow the common ``ST_``
vocabulary; the grid functions are named ``ST_Hex*`` because the grid is
this package's equal-area hexagon grid, not H3.

SQL functions work in SELECT, WHERE, JOIN ... ON and aggregates, and as
arguments of one another; Spark does not allow them directly in ORDER BY
or inside lambda bodies, so select them under an alias first.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from plinth.functions import geometry as G
from plinth.functions import grid as H
from plinth.functions.wkb import GEOM_TYPE


def _transform_body() -> str:
    epsg = "CAST(element_at(split(to_crs, ':'), -1) AS INT)"
    ok = (
        f"upper(from_crs) IN ('EPSG:4326', 'OGC:CRS84') AND "
        f"({epsg} BETWEEN 32601 AND 32660 OR {epsg} BETWEEN 32701 AND 32760)"
    )
    pr = G.utm_params(epsg)
    return (
        f"IF({ok}, {G.project_geom('g', f'{pr}.lon0', f'{pr}.fn')}, "
        f"raise_error(concat('only EPSG:4326 to UTM 326xx/327xx is supported, got ', from_crs, ' -> ', to_crs)))"
    )


def _hex_cells_body() -> str:
    xy = H.project_rings(G.rings_of("g"))
    pt = G.first_vertex("g")
    c = G.fresh_name("c")
    return G.let(
        xy,
        lambda rings: (
            f"CASE WHEN g IS NULL THEN NULL "
            f"WHEN g.kind = 'point' THEN array({H.cell_of(f'{pt}.x', f'{pt}.y', 'res')}) "
            f"ELSE filter({H.cover_candidates(rings, 'res')}, {c} -> IF(full_cover, "
            f"{H.cell_meets_polygon(c, rings)}, {H.cell_centre_in_polygon(c, rings)})) END"
        ),
    )


def function_definitions() -> dict[str, tuple[str, str, str]]:
    """name -> (parameter list, return type, body)."""
    g = GEOM_TYPE
    return {
        "ST_Centroid": (f"g {g}", g, G.let(G.centroid("g"), lambda c: G.point_geom(f"{c}.x", f"{c}.y"))),
        "ST_Area": (f"g {g}", "DOUBLE", G.planar_area("g")),
        "ST_Transform": (f"g {g}, from_crs STRING, to_crs STRING", g, _transform_body()),
        "ST_PolygonFromEnvelope": (
            "min_x DOUBLE, min_y DOUBLE, max_x DOUBLE, max_y DOUBLE", g,
            G.envelope_geom("min_x", "min_y", "max_x", "max_y"),
        ),
        "ST_Intersects": (f"a {g}, b {g}", "BOOLEAN", G.intersects("a", "b")),
        "ST_Contains": (f"a {g}, b {g}", "BOOLEAN", G.contains("a", "b")),
        "ST_HexCellIDs": (f"g {g}, res INT, full_cover BOOLEAN", "ARRAY<BIGINT>", _hex_cells_body()),
        "ST_HexKRing": (
            "cell BIGINT, k INT, exact_ring BOOLEAN", "ARRAY<BIGINT>",
            f"transform(filter({H.cell_ring('cell', 'k')}, n -> NOT exact_ring OR n.steps = k), n -> n.cell)",
        ),
        "ST_HexCellDistance": ("a BIGINT, b BIGINT", "BIGINT", H.cell_distance("a", "b")),
        "ST_HexToGeom": ("cell BIGINT", g, H.cell_polygon("cell")),
    }


def register_sql_functions(spark: SparkSession, replace: bool = False) -> list[str]:
    """Create the temporary SQL functions in this session (once, unless ``replace``); returns their names."""
    names = []
    for name, (params, ret, body) in function_definitions().items():
        if replace or not spark.catalog.functionExists(name):
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {name}({params}) RETURNS {ret} RETURN {body}")
        names.append(name)
    return names
