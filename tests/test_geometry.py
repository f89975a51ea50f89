"""Geometry expressions: hand-made edge cases, projection values, WKB decoding, and JTS on real rows.

JTS ships inside Spark's JVM; it is used here only as an independent
reference for areas, centroids and predicates.
"""

import math
import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions.wkb import decode_wkb
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.sources import tables as T

HOLED = G.geom_literal("polygon", [[[(0, 0), (4, 0), (4, 4), (0, 4), (0, 0)], [(1, 1), (2, 1), (2, 2), (1, 2), (1, 1)]]])
ELL = G.geom_literal("polygon", [[[(0, 0), (4, 0), (4, 1), (1, 1), (1, 4), (0, 4), (0, 0)]]])
MULTI = G.geom_literal(
    "multipolygon", [[[(0, 0), (1, 0), (1, 1), (0, 1), (0, 0)]], [[(3, 0), (5, 0), (5, 2), (3, 2), (3, 0)]]]
)


def box(a, b, c, d):
    return G.envelope_geom(str(a), str(b), str(c), str(d))


def pt(x, y):
    return G.point_geom(str(x), str(y))


def one(spark, **exprs):
    return spark.range(1).select(*[F.expr(v).alias(k) for k, v in exprs.items()]).first()


def test_areas_and_centroids(spark):
    r = one(
        spark,
        a1=G.planar_area(HOLED), c1=G.centroid(HOLED), a2=G.planar_area(ELL), c2=G.centroid(ELL),
        a3=G.planar_area(MULTI), c3=G.centroid(MULTI),
    )
    assert r["a1"] == pytest.approx(15) and r["a2"] == pytest.approx(7) and r["a3"] == pytest.approx(5)
    assert (r["c1"]["x"], r["c1"]["y"]) == pytest.approx((61 / 30, 61 / 30))
    assert (r["c2"]["x"], r["c2"]["y"]) == pytest.approx((19 / 14, 19 / 14))
    assert (r["c3"]["x"], r["c3"]["y"]) == pytest.approx((3.3, 0.9))


PREDICATES = [
    ("notch", G.intersects(ELL, box(2, 2, 3, 3)), False),
    ("hole", G.intersects(HOLED, box(1.25, 1.25, 1.75, 1.75)), False),
    ("between_parts", G.intersects(MULTI, box(1.5, 0, 2.5, 1)), False),
    ("shared_edge", G.intersects(HOLED, box(4, 0, 5, 1)), True),
    ("shared_corner", G.intersects(HOLED, box(4, 4, 5, 5)), True),
    ("crossing", G.intersects(box(0, 2, 5, 3), box(2, 0, 3, 5)), True),
    ("boundary_point_meets", G.intersects(HOLED, pt(0, 2)), True),
    ("boundary_point_inside", G.contains(HOLED, pt(0, 2)), False),
    ("itself", G.contains(HOLED, HOLED), True),
    ("touching_inside", G.contains(box(0, 0, 4, 4), box(0, 0, 1, 1)), True),
    ("covers_hole", G.contains(HOLED, box(0.5, 0.5, 3, 3)), False),
    ("ell_own_centroid", G.let(G.centroid(ELL), lambda c: G.point_in_geom(f"{c}.x", f"{c}.y", ELL, closed=False)), False),
    ("null_in", G.intersects("CAST(NULL AS " + "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>)", HOLED), None),
]


@pytest.mark.parametrize("name,expr,expected", PREDICATES, ids=[p[0] for p in PREDICATES])
def test_predicates(spark, name, expr, expected):
    assert one(spark, v=expr)["v"] == expected


def test_interiors_overlap(spark):
    r = one(
        spark,
        touch=G.interiors_overlap(box(0, 0, 1, 1), box(1, 0, 2, 1)),
        corner=G.interiors_overlap(box(0, 0, 1, 1), box(1, 1, 2, 2)),
        inside=G.interiors_overlap(box(0, 0, 4, 4), box(1, 1, 2, 2)),
        same=G.interiors_overlap(box(0, 0, 1, 1), box(0, 0, 1, 1)),
        cross=G.interiors_overlap(box(0, 2, 5, 3), box(2, 0, 3, 5)),
    )
    assert (r["touch"], r["corner"], r["inside"], r["same"], r["cross"]) == (False, False, True, True, True)


# CBD centres and the values of a 0.0002-degree square there: easting and northing
# in EPSG:32756, and the square's area in the local zone and in EPSG:32756.
PROJECTION = [
    ("sydney", 151.205, -33.87, 333973.178, 6250808.331, 410.467, 410.467),
    ("melbourne", 144.965, -37.81, -207844.573, 5784724.731, 390.952, 395.486),
    ("brisbane", 153.035, -27.465, 503458.134, 6962059.536, 437.767, 437.767),
    ("perth", 115.855, -31.945, -3112393.650, 5786694.692, 419.154, 568.920),
]


@pytest.mark.parametrize("city,lon,lat,e,n,local,z56", PROJECTION, ids=[p[0] for p in PROJECTION])
def test_utm(spark, city, lon, lat, e, n, local, z56):
    p56 = G.utm_params("32756")
    pl = G.utm_params(G.utm_epsg_of(str(lon), str(lat)))
    sq = box(lon, lat, lon + 0.0002, lat + 0.0002)
    r = one(
        spark,
        p=G.project_point(f"{lon}D", f"{lat}D", f"{p56}.lon0", f"{p56}.fn"),
        a56=G.planar_area(G.project_geom(sq, f"{p56}.lon0", f"{p56}.fn")),
        al=G.planar_area(G.project_geom(sq, f"{pl}.lon0", f"{pl}.fn")),
    )
    assert r["p"]["x"] == pytest.approx(e, abs=1e-3) and r["p"]["y"] == pytest.approx(n, abs=1e-3)
    assert r["a56"] == pytest.approx(z56, abs=1e-3) and r["al"] == pytest.approx(local, abs=1e-3)


def _polygon_wkb(order: str, rings) -> bytes:
    bo = 1 if order == "<" else 0
    out = bytes([bo]) + struct.pack(order + "II", 3, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


def test_wkb_decoding(spark):
    # Made-up footprints for the test, including truncated and padded bytes.
    ring = [(151.2, -33.87), (151.21, -33.87), (151.21, -33.86), (151.2, -33.86), (151.2, -33.87)]
    little = _polygon_wkb("<", [ring])
    big = _polygon_wkb(">", [ring])
    multi = bytes([0]) + struct.pack(">II", 6, 2) + big + little
    rows = [(little,), (big,), (multi,), (little[:-3],), (little + b"\x00",), (None,), (bytes([1]) + struct.pack("<II", 3, 0),)]
    df = spark.createDataFrame(rows, "g binary").select(decode_wkb(F.col("g")).alias("d"))
    got = [r["d"] for r in df.collect()]
    pts = [(p["x"], p["y"]) for p in got[0]["parts"][0][0]]
    assert pts == ring and got[0]["kind"] == "polygon"
    assert [(p["x"], p["y"]) for p in got[1]["parts"][0][0]] == ring
    assert got[2]["kind"] == "multipolygon" and len(got[2]["parts"]) == 2
    assert got[3] is None and got[4] is None and got[5] is None
    assert got[6]["kind"] == "polygon" and got[6]["parts"] == []


def _jts(spark):
    jvm = spark._jvm
    return jvm.org.locationtech.jts.io.WKBReader(), jvm


def test_centroid_and_area_match_jts(spark, odd):
    df = S.with_centroid(S.with_geom(T.footprints(spark, odd))).withColumn("_a", F.expr(G.planar_area(S.GEOM)))
    rows = df.select("geometry", "centroid_lon", "centroid_lat", "_a").filter("geometry IS NOT NULL").collect()
    reader, _ = _jts(spark)
    checked = 0
    for r in rows:
        g = reader.read(bytearray(r["geometry"]))
        if g.isEmpty():
            assert r["centroid_lon"] is None
            continue
        area = g.getArea()
        assert r["_a"] == pytest.approx(area, rel=1e-9, abs=1e-15)
        if area > 0:
            c = g.getCentroid()
            assert r["centroid_lon"] == pytest.approx(c.getX(), abs=1e-9)
            assert r["centroid_lat"] == pytest.approx(c.getY(), abs=1e-9)
            checked += 1
    assert checked > 1000


@pytest.mark.parametrize("zone", ["sydney cbd", "melbourne cbd"])
def test_zone_predicates_match_jts(spark, odd, zone):
    row, zgeom, bounds = R.zone_literal(spark, odd, zone)
    fp = S.with_geom(T.footprints(spark, odd)).filter("geometry IS NOT NULL")
    df = fp.select(
        "geometry",
        F.expr(G.intersects(S.GEOM, zgeom)).alias("meets"),
        F.expr(G.contains(zgeom, S.GEOM)).alias("inside"),
    ).collect()
    reader, _ = _jts(spark)
    z = reader.read(bytearray(row["geometry"]))
    hits = 0
    for r in df:
        g = reader.read(bytearray(r["geometry"]))
        if g.isEmpty():
            assert not r["meets"]
            continue
        assert r["meets"] == z.intersects(g)
        if g.getArea() > 0:
            assert r["inside"] == z.contains(g)
        hits += r["meets"]
    assert hits > 0


def test_precinct_predicates_match_jts(spark, medium):
    zones = T.zones(spark, medium).filter("kind = 'precinct'").collect()
    reader, _ = _jts(spark)
    fp = S.with_geom(T.footprints(spark, medium)).filter("geometry IS NOT NULL")
    for zr in zones:
        z = reader.read(bytearray(zr["geometry"]))
        _, zgeom, (x0, y0, x1, y1) = R.zone_literal(spark, medium, zr["zone"])
        near = R.with_geom_box(fp).filter(
            (F.col("_gbox.xmin") <= x1 + 0.01) & (F.col("_gbox.xmax") >= x0 - 0.01)
            & (F.col("_gbox.ymin") <= y1 + 0.01) & (F.col("_gbox.ymax") >= y0 - 0.01)
        )
        rows = near.select(
            "geometry", F.expr(G.intersects(S.GEOM, zgeom)).alias("m"), F.expr(G.contains(zgeom, S.GEOM)).alias("c")
        ).collect()
        for r in rows:
            g = reader.read(bytearray(r["geometry"]))
            if g.isEmpty():
                continue
            assert r["m"] == z.intersects(g), zr["zone"]
            if g.getArea() > 0:
                assert r["c"] == z.contains(g), zr["zone"]


def test_point_polygon_distance(spark):
    rect = "array(array(named_struct('x', 0D, 'y', 0D), named_struct('x', 4D, 'y', 0D), named_struct('x', 4D, 'y', 3D), named_struct('x', 0D, 'y', 3D), named_struct('x', 0D, 'y', 0D)))"
    r = one(
        spark,
        inside=G.point_polygon_distance("1D", "1D", rect),
        edge=G.point_polygon_distance("4D", "1D", rect),
        out=G.point_polygon_distance("7D", "7D", rect),
    )
    assert r["inside"] == 0 and r["edge"] == 0 and r["out"] == pytest.approx(math.hypot(3, 4))


def test_zone_overlaps_match_jts(spark, small):
    from plinth.plans import layer

    got = {(r["zone_a"], r["zone_b"]): r["overlap"] for r in layer.zone_overlaps(spark, small).collect()}
    reader, _ = _jts(spark)
    zones = [(r["zone_id"], reader.read(bytearray(r["geometry"]))) for r in T.zones(spark, small).collect()]
    expected = {}
    for i, (za, ga) in enumerate(zones):
        for zb, gb in zones[i + 1:]:
            a, b = (za, ga), (zb, gb)
            if za > zb:
                a, b = b, a
            if ga.intersects(gb):
                expected[(a[0], b[0])] = ga.relate(gb, "T********")
    assert got == expected


def test_city_envelope_wkb(spark, small):
    from plinth.plans import layer

    for r in layer.city_envelopes(spark, small).collect():
        x0, y0, x1, y1 = r["min_lon"], r["min_lat"], r["max_lon"], r["max_lat"]
        ring = [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]
        assert bytes(r["geometry"]) == _polygon_wkb("<", [ring])


rects = st.tuples(
    st.floats(-10, 10, allow_nan=False), st.floats(-10, 10, allow_nan=False),
    st.floats(0.01, 5, allow_nan=False), st.floats(0.01, 5, allow_nan=False),
)


@settings(max_examples=3, deadline=None)
@given(st.lists(st.tuples(rects, rects), min_size=3, max_size=6))
def test_winding_and_containment_properties(spark, pairs):
    exprs = []
    for k, ((ax, ay, aw, ah), (bx, by, bw, bh)) in enumerate(pairs):
        ccw = [(ax, ay), (ax + aw, ay), (ax + aw, ay + ah), (ax, ay + ah), (ax, ay)]
        a = G.geom_literal("polygon", [[ccw]])
        a_cw = G.geom_literal("polygon", [[list(reversed(ccw))]])
        b = box(bx, by, bx + bw, by + bh)
        exprs += [
            F.expr(f"abs({G.planar_area(a)} - {G.planar_area(a_cw)}) < 1e-9").alias(f"w{k}"),
            F.expr(f"NOT {G.contains(b, a)} OR {G.intersects(a, b)}").alias(f"c{k}"),
            F.expr(f"{G.intersects(a, b)} = {G.intersects(b, a)}").alias(f"s{k}"),
        ]
    row = spark.range(1).select(*exprs).first()
    assert all(row)


def test_reproject_and_envelope_operators(spark):
    df = spark.createDataFrame([(151.205, -33.87, 151.2052, -33.8698)], "x0 double, y0 double, x1 double, y1 double")
    df = S.with_envelope(df, "x0", "y0", "x1", "y1", out=S.GEOM)
    local = S.reproject(df).select("epsg", F.expr(G.planar_area("_utm")).alias("a")).first()
    fixed = S.reproject(df, 32756).select(F.expr(G.planar_area("_utm")).alias("a")).first()
    assert local["epsg"] == 32756
    assert local["a"] == pytest.approx(410.467, abs=1e-2) and fixed["a"] == pytest.approx(410.467, abs=1e-2)
    with pytest.raises(ValueError):
        S.reproject(df, 4326)
