"""Centroids and areas taken straight from WKB, against the formulas on decoded vertices."""

import struct

from pyspark.sql import functions as F

from plinth.operators import shapes as S
from plinth.plans import layer, reports


def polygon(rings, order="<"):
    body = b"".join(struct.pack(f"{order}I{2 * len(r)}d", len(r), *[v for p in r for v in p]) for r in rings)
    return struct.pack(f"{order}BII", int(order == "<"), 3, len(rings)) + body


def multipolygon(parts):
    return struct.pack("<BII", 1, 6, len(parts)) + b"".join(parts)


def square(x, y, side, step=1):
    return [(x, y), (x + side, y), (x + side, y + side), (x, y + side), (x, y)][::step]


def test_measures_agree_with_decoded_vertices(spark):
    ell = [(151.2, -33.9), (151.2003, -33.9), (151.2003, -33.8999), (151.2001, -33.8999), (151.2001, -33.8996), (151.2, -33.8996), (151.2, -33.9)]
    with_hole = [square(144.9, -37.8, 0.001), square(144.9002, -37.7998, 0.0003, -1)]
    shapes = [
        polygon([ell]), polygon([ell[::-1]], ">"), polygon(with_hole), polygon([square(10.0, 50.0, 0.001)]),
        multipolygon([polygon(with_hole), polygon([square(144.91, -37.8, 0.002)], ">")]),
        polygon([[(151.0, -33.0), (151.1, -33.0), (151.0, -33.0)]]), polygon([[(151.0, -33.0)]]), polygon([[]]), polygon([]), multipolygon([]),
        polygon([ell])[:-1], polygon([ell]) + b"x", b"", b"\x01\x03", struct.pack("<BII", 1, 3, 1 << 31), None,
    ]
    df = spark.createDataFrame([(i, g) for i, g in enumerate(shapes)], "i int, geometry binary").coalesce(1)
    for epsg in (None, 32756):
        slow = S.with_centroid(S.with_geom(df))
        slow = S.with_areas(slow, local="a", zone56=None) if epsg is None else slow.withColumn("a", F.expr(S.projected_area_expr(S.GEOM, str(epsg))))
        expected = slow.select("i", "centroid_lon", "centroid_lat", "a").orderBy("i").collect()
        found = S.with_location(df, area="a", epsg=epsg).select("i", "centroid_lon", "centroid_lat", "a").orderBy("i").collect()
        assert [r[:3] for r in found] == [r[:3] for r in expected]
        for a, b in zip(found, expected):
            assert (a["a"] is None) == (b["a"] is None) and (a["a"] is None or abs(a["a"] - b["a"]) <= 1e-7 * b["a"])
    located = [r["i"] for r in expected if r["centroid_lon"] is not None]
    assert len(located) == 7
    assert [r["i"] for r in S.with_location(df, located_only=True).orderBy("i").collect()] == located


def test_jobs_that_need_only_a_place_leave_vertices_undecoded(spark, small):
    # What is still decoded are the zones.
    for job, decoded in ((layer.centroids_in_zone, 0), (reports.zone_heat_proxy, 1), (reports.zone_class_mix, 1)):
        plan = job(spark, small)._jdf.queryExecution().optimizedPlan().toString()
        assert sum("ArrowEvalPython [_decode_wkb(" in line for line in plan.splitlines()) == decoded
