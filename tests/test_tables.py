"""Cuts, filters, de-duplication and provenance against DuckDB reference SQL."""

import pytest

from plinth.plans import cities, layer, reports


def test_filter_attributes_classes(spark, small):
    out = layer.filter_attributes(spark, small, min_height=10, classes=["house", "shed"]).collect()
    assert out and all(r["height"] > 10 and r["class"] in ("house", "shed") for r in out)


def test_read_footprints_box(spark, medium):
    from tests.helpers import duck

    box = (151.19, -33.88, 151.22, -33.86)
    got = layer.read_footprints(spark, medium, box=box)
    expected = duck(medium).execute(
        "SELECT count(*) FROM footprints WHERE bbox IS NOT NULL AND bbox.xmin <= 151.22 AND bbox.xmax >= 151.19 "
        "AND bbox.ymin <= -33.86 AND bbox.ymax >= -33.88"
    ).fetchone()[0]
    assert got.count() == expected
    full = layer.read_footprints(spark, medium)
    assert full.count() == spark.read.parquet(f"{medium}/footprints.parquet").count()
    assert full.filter("vertices > 0 AND (min_x > max_x OR min_y > max_y)").count() == 0
    assert full.filter("kind IS NULL AND parts IS NOT NULL").count() == 0
    assert full.filter("kind = 'polygon' AND parts > 1").count() == 0


def test_heat_proxy_local_zone_agrees_with_single_city(spark, small):
    single = sorted(tuple(r) for r in reports.heat_proxy(spark, small, epsg=None).collect())
    per_city = sorted(
        tuple(r)[1:] for r in reports.heat_proxy_local_zone(spark, small).filter("city = 'sydney'").collect()
    )
    assert single == per_city
