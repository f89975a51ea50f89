"""A tiny hand-made layer with odd rows, and the answers worked out by hand.

Every row here is made up for the test: repeats, a newer version, a holed
footprint, empty, null, big-endian, zero-area, unclosed and malformed
geometry, and a row whose published bbox is wrong.
"""

import datetime as dt
import struct

import pytest

from plinth.functions.wkb import rectangle_wkb_bytes
from plinth.plans import layer, reports
from plinth.sources import tables as T

CBD = (151.19, -33.88, 151.22, -33.86)


def poly(rings, order="<", typ=3):
    out = bytes([1 if order == "<" else 0]) + struct.pack(order + "II", typ, len(rings))
    for ring in rings:
        out += struct.pack(order + "I", len(ring))
        for x, y in ring:
            out += struct.pack(order + "dd", x, y)
    return out


def sq(x, y, d):
    return [(x, y), (x + d, y), (x + d, y + d), (x, y + d), (x, y)]


def bbox_of(rings):
    xs = [p[0] for r in rings for p in r]
    ys = [p[1] for r in rings for p in r]
    return {"xmin": min(xs), "xmax": max(xs), "ymin": min(ys), "ymax": max(ys)}


INSIDE = [sq(151.20, -33.87, 0.0002)]
HOLED = [sq(151.00, -33.70, 0.0004), sq(151.0001, -33.6999, 0.0001)]
STRADDLE = [sq(151.2199, -33.87, 0.0002)]
LINE = [[(151.205, -33.865), (151.2052, -33.865), (151.2054, -33.865), (151.205, -33.865)]]
UNCLOSED = [[(151.1, -33.8), (151.1002, -33.8), (151.1002, -33.7998), (151.1, -33.7998)]]
T0 = dt.datetime(2024, 1, 1)

ROWS = [
    # id, wkb, bbox, version, height, class
    ("a", poly(INSIDE), bbox_of(INSIDE), 1, 30.0, "commercial"),
    ("a", poly(INSIDE), bbox_of(INSIDE), 1, 30.0, "commercial"),
    ("a", poly(INSIDE), bbox_of(INSIDE), 2, 35.0, "commercial"),
    ("b", poly(HOLED), bbox_of(HOLED), 0, None, "house"),
    ("c", None, None, 0, 10.0, None),
    ("d", poly([]), None, 0, None, None),
    ("e", poly(STRADDLE, ">"), bbox_of(STRADDLE), 0, 25.0, "retail"),
    ("f", poly(LINE), bbox_of(LINE), 0, 12.0, None),
    ("g", poly(INSIDE)[:-5], bbox_of(INSIDE), 0, None, None),
    ("i", poly(INSIDE), {"xmin": 100.0, "xmax": 100.1, "ymin": -20.0, "ymax": -19.9}, 0, 50.0, "civic"),
    ("j", poly(UNCLOSED), bbox_of(UNCLOSED), 0, 8.0, "shed"),
]


@pytest.fixture(scope="module")
def handmade(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("handmade"))
    rows = [
        (i, g, b, v, T0 + dt.timedelta(days=v), None, None, c, None, h, None, None, None, None, None)
        for i, g, b, v, h, c in ROWS
    ]
    spark.createDataFrame(rows, T.FOOTPRINTS_SCHEMA).coalesce(1).write.parquet(f"{root}/footprints.parquet")
    spark.createDataFrame(
        [("sydney", " 150.5, -34.2,151.5 ,-33.5", "store/raw/sydney.parquet", "store/enriched/sydney/")], T.CITIES_SCHEMA
    ).write.parquet(f"{root}/cities.parquet")
    wkb = bytes(rectangle_wkb_bytes([CBD[0]], [CBD[1]], [CBD[2]], [CBD[3]])[0])
    spark.createDataFrame([(1, "sydney cbd", "sydney", "cbd", *CBD, wkb)], T.ZONES_SCHEMA).write.parquet(f"{root}/zones.parquet")
    return root


def ids(df):
    return sorted(r["id"] for r in df.select("id").collect())


def test_cbd_filters(spark, handmade):
    assert ids(layer.filter_intersects(spark, handmade)) == ["a", "a", "a", "e", "f", "i"]
    contained = ids(layer.filter_contained(spark, handmade))
    assert [i for i in contained if i != "f"] == ["a", "a", "a", "i"]
    cnt = reports.count_buildings(spark, handmade).first()
    # The city cut uses the published bbox: i's wrong bbox is outside, c and d
    # have none, and malformed g is in the cut but meets nothing.
    assert (cnt["buildings"], cnt["in_zone"]) == (8, 5)
    tall = reports.cbd_tall_counts(spark, handmade).first()
    assert (tall["intersecting"], tall["tall_intersecting"]) == (6, 5)
    assert 4 <= tall["inside"] <= 5


def test_centroids_areas_and_cells(spark, handmade):
    cen = {(r["id"], r["version"]): r for r in layer.with_centroid(spark, handmade).collect()}
    assert cen[("a", 2)]["centroid_lon"] == pytest.approx(151.2001) and cen[("a", 2)]["centroid_lat"] == pytest.approx(-33.8699)
    assert cen[("c", 0)]["centroid_lon"] is None and cen[("d", 0)]["centroid_lon"] is None
    assert cen[("f", 0)]["centroid_lon"] == pytest.approx(151.205)
    assert cen[("e", 0)]["centroid_lon"] == pytest.approx(151.22)
    areas = {r["id"]: r for r in layer.footprint_area(spark, handmade).collect()}
    assert areas["c"]["area_m2"] is None and areas["d"]["area_m2"] == 0 and areas["f"]["area_m2"] == 0
    # b is at another latitude, so its UTM scale differs from a's by a few tenths of a percent.
    assert areas["b"]["area_m2"] == pytest.approx(areas["a"]["area_m2"] * 4 * (1 - 1 / 16), rel=1e-2)
    dens = reports.cell_density(spark, handmade, 9).collect()
    assert sum(r["building_count"] for r in dens) == 8
    heat = reports.heat_proxy(spark, handmade).collect()
    assert sum(r["building_count"] for r in heat) == 8
    assert heat[-1]["cell"] is None and heat[-1]["heat_proxy_score"] is None
