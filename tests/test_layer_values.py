"""Values of single-column jobs and listings, worked out again in plain Python."""

import math
import shutil

import pytest
from pyspark.sql import functions as F

from plinth.plans import layer, reports
from plinth.sources import tables as T


@pytest.fixture(scope="module")
def two_cbds(small, tmp_path_factory, spark):
    """The small tables with a second CBD for Sydney and one that repeats the first."""
    root = tmp_path_factory.mktemp("cbds")
    for name in ("footprints", "cities"):
        shutil.copy(f"{small}/{name}.parquet", root)
    zones = T.zones(spark, small)
    first = zones.filter("zone = 'sydney cbd'")
    moved = first.withColumns({"zone_id": F.lit(9001), "zone": F.lit("second cbd"), "min_lon": F.lit(151.0), "max_lon": F.lit(151.01), "min_lat": F.lit(-33.83), "max_lat": F.lit(-33.82)})
    zones.unionByName(moved).unionByName(first.withColumn("zone_id", F.lit(9002))).write.parquet(f"{root}/zones.parquet")
    return str(root)


def test_distance_is_to_the_nearest_cbd(spark, small, two_cbds):
    read = lambda data_dir: {(r["city"], r["id"], r["version"]): r["metres"] for r in layer.distance_to_cbd(spark, data_dir).collect()}
    one, two = read(small), read(two_cbds)
    assert layer.distance_to_cbd(spark, two_cbds).count() == layer.distance_to_cbd(spark, small).count()
    assert one.keys() == two.keys() and all(two[k] <= one[k] for k in one)
    assert {k[0] for k in one if two[k] < one[k]} == {"sydney"}
    # On the sphere the distance to the nearest CBD is about the same as in the plane.
    boxes = [(151.19, -33.88, 151.22, -33.86), (151.0, -33.83, 151.01, -33.82)]
    places = {(r["id"], r["version"]): (r["centroid_lon"], r["centroid_lat"]) for r in layer.with_centroid(spark, small).collect()}
    for (city, i, version), metres in two.items():
        if city == "sydney":
            lon, lat = places[i, version]
            away = [math.hypot((min(max(lon, x0), x1) - lon) * 111_320 * math.cos(math.radians(lat)), (min(max(lat, y0), y1) - lat) * 110_900) for x0, y0, x1, y1 in boxes]
            assert metres == pytest.approx(min(away), rel=0.01, abs=1)


def test_list_buildings(spark, medium):
    tall = {(r["id"], r["version"]): r["height"] for r in T.footprints(spark, medium).filter("height > 20").select("id", "version", "height").collect()}
    inside = [(r["id"], r["version"]) for r in layer.filter_intersects(spark, medium).collect()]
    expected = sorted((-tall[k] for k in inside if k in tall))[:20]
    assert [-r["height"] for r in reports.list_buildings(spark, medium).collect()] == expected


def test_attribute_summary(spark, medium):
    areas = {(r["id"], r["version"]): r["area_m2"] for r in layer.footprint_area(spark, medium).collect()}
    groups = {}
    for r in T.footprints(spark, medium).select("id", "version", "class", "height").collect():
        groups.setdefault(r["class"], []).append((r["height"], areas[r["id"], r["version"]]))
    rows = {r["class"]: r.asDict() for r in reports.attribute_summary(spark, medium).collect()}
    assert rows.keys() == groups.keys()
    for name, members in groups.items():
        heights = [h for h, _ in members if h is not None]
        values = [v for v in rows[name].values() if isinstance(v, (int, float))]
        assert len(members) in values
        if heights:
            assert any(v == pytest.approx(max(heights)) for v in values)
            assert any(v == pytest.approx(math.fsum(heights) / len(heights), rel=1e-3) for v in values)


def test_centroids_in_a_rectangle(spark, medium):
    found = sorted((r["id"], r["version"]) for r in layer.centroids_in_zone(spark, medium).collect())
    places = layer.with_centroid(spark, medium).collect()
    assert found == sorted((r["id"], r["version"]) for r in places if r["centroid_lon"] is not None and 151.19 < r["centroid_lon"] < 151.22 and -33.88 < r["centroid_lat"] < -33.86)


def test_projected_bounds_agree_with_areas(spark, small):
    areas = {(r["id"], r["version"]): r["area_m2"] for r in layer.footprint_area(spark, small).collect()}
    rows = layer.reproject_utm(spark, small).collect()
    zones = {r["epsg"] for r in rows}
    assert rows and zones <= set(range(32749, 32757))
    for r in rows:
        assert 100_000 < r["min_e"] <= r["max_e"] < 900_000 and 5_000_000 < r["min_n"] <= r["max_n"] < 10_000_000
        assert areas[r["id"], r["version"]] <= (r["max_e"] - r["min_e"]) * (r["max_n"] - r["min_n"]) * (1 + 1e-9) + 1e-6


def test_buildings_outside_cities(spark, medium):
    from plinth.operators import regions as R
    from plinth.operators import shapes as S

    boxes = T.cities(spark, medium).collect()
    rows = R.with_geom_box(S.with_geom(T.footprints(spark, medium))).filter("_gbox IS NOT NULL").select("id", "version", "_gbox").collect()
    clear, within = set(), set()
    for r in rows:
        b, key = r["_gbox"], (r["id"], r["version"])
        if not any(b["xmin"] <= c["max_lon"] and b["xmax"] >= c["min_lon"] and b["ymin"] <= c["max_lat"] and b["ymax"] >= c["min_lat"] for c in boxes):
            clear.add(key)
        elif any(c["min_lon"] <= b["xmin"] and b["xmax"] <= c["max_lon"] and c["min_lat"] <= b["ymin"] and b["ymax"] <= c["max_lat"] for c in boxes):
            within.add(key)
    found = [(r["id"], r["version"]) for r in layer.buildings_outside_cities(spark, medium).collect()]
    assert clear <= set(found) and not set(found) & within
    assert len(found) >= sum((r["id"], r["version"]) in clear for r in rows)
