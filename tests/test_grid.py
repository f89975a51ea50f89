"""Hexagonal grid properties: round trips, rings, distances, corners and covers."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions import grid as H


def test_nominal_sizes():
    assert H.cell_area(7) / 1e6 == pytest.approx(5.1613, abs=1e-4)
    assert H.cell_edge(8) == pytest.approx(532.73, abs=0.01)
    assert H.cell_edge(9) == pytest.approx(201.35, abs=0.01)
    with pytest.raises(ValueError):
        H.check_res(16)


@settings(max_examples=5, deadline=None)
@given(st.lists(st.tuples(st.floats(112, 154), st.floats(-44, -10)), min_size=20, max_size=60), st.integers(0, 15))
def test_points_fall_in_their_cells(spark, pts, res):
    df = spark.createDataFrame(pts, "lon double, lat double")
    cell = H.cell_of("lon", "lat", res)
    df = df.withColumn("c", F.expr(cell)).withColumn("xy", F.expr(H.laea_forward("lon", "lat")))
    df = df.withColumn("ctr", F.expr(H.cell_center_xy("c")))
    df = df.withColumn("back", F.expr(H.cell_of_xy("ctr.x", "ctr.y", res)))
    s = H.cell_edge(res)
    for r in df.collect():
        assert r["c"] >> 56 == res
        assert r["back"] == r["c"]
        d = math.hypot(r["xy"]["x"] - r["ctr"]["x"], r["xy"]["y"] - r["ctr"]["y"])
        assert d <= s * (1 + 1e-9)


def test_rings_and_distance(spark):
    df = spark.range(1).select(F.expr(H.cell_of("151.2", "-33.87", 8)).alias("c"))
    df = df.select("c", F.explode(F.expr(H.cell_ring("c", "2"))).alias("n"))
    df = df.select("c", "n.cell", "n.steps", F.expr(H.cell_distance("c", "n.cell")).alias("d"))
    rows = df.collect()
    assert len(rows) == 19 and len({r["cell"] for r in rows}) == 19
    assert sorted(r["steps"] for r in rows) == [0] + [1] * 6 + [2] * 12
    assert all(r["d"] == r["steps"] for r in rows)
    nb = spark.range(1).select(F.explode(F.expr(H.neighbours(H.cell_of("151.2", "-33.87", 8)))).alias("n"))
    assert {r["n"] for r in nb.collect()} == {r["cell"] for r in rows if r["steps"] == 1}
    other_res = spark.range(1).select(F.expr(H.cell_distance(H.cell_of("151.2", "-33.87", 8), H.cell_of("151.2", "-33.87", 7))).alias("d"))
    assert other_res.first()["d"] is None


def test_corners_counter_clockwise_and_centre_inside(spark):
    c = H.cell_of("115.86", "-31.95", 7)
    r = spark.range(1).select(
        F.expr(c).alias("c"), F.expr(H.cell_corners_lonlat(c)).alias("k"), F.expr(H.cell_polygon(c)).alias("poly")
    ).first()
    xs = [p["x"] for p in r["k"]]
    ys = [p["y"] for p in r["k"]]
    signed = sum(xs[i] * ys[(i + 1) % 6] - xs[(i + 1) % 6] * ys[i] for i in range(6))
    assert signed > 0
    back = spark.range(1).select(
        F.expr(H.cell_of(str(sum(xs) / 6), str(sum(ys) / 6), 7)).alias("b"),
        F.expr(G.planar_area(H.cell_polygon(c))).alias("a"),
    ).first()
    assert back["b"] == r["c"] and back["a"] > 0
