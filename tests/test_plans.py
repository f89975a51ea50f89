"""Physical plans: pushed-down box filters, pruned columns, no stray shuffles, top-k."""

from plinth.operators import regions as R
from plinth.plans import layer, reports


import pytest


@pytest.fixture(autouse=True)
def long_plan_strings(spark):
    old = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "2000")
    yield
    spark.conf.set("spark.sql.maxMetadataStringLength", old)


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_city_cut_pushes_box_filter(spark, small):
    p = plan(R.city_cut(spark, small, "sydney"))
    assert "PushedFilters: [IsNotNull(bbox" in p and "LessThanOrEqual(bbox.xmin,151.5)" in p


def test_projection_prunes_columns(spark, small):
    p = plan(layer.filter_attributes(spark, small))
    read = p[p.index("ReadSchema:"):]
    assert "geometry" not in read and "sources" not in read


def test_enrichment_has_no_shuffle_beyond_spreading(spark, small):
    p = plan(layer.enrich_footprints(spark, small))
    assert "hashpartitioning" not in p and "SortMergeJoin" not in p


def test_heat_proxy_is_top_k(spark, small):
    p = plan(reports.heat_proxy(spark, small))
    assert "TakeOrderedAndProject" in p
    assert "LessThanOrEqual(bbox.xmin,151.5)" in p


def test_zone_join_broadcasts_the_checked_tile_table(spark, small):
    p = plan(layer.zone_join_intersects(spark, small))
    assert "BroadcastHashJoin" in p and "SortMergeJoin" not in p


def test_decoding_runs_once(spark, small):
    p = plan(reports.cell_density(spark, small))
    assert p.count("ArrowEvalPython") == 1
