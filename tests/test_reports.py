"""Report invariants on the regular and odd tables, and brute-force checks of small reports."""

import pytest
from pyspark.sql import functions as F

from plinth.functions import grid as H
from plinth.plans import layer, reports
from plinth.sources import tables as T


@pytest.fixture(params=["small", "odd"])
def data(request):
    return request.getfixturevalue(request.param)


def test_heat_proxy_shape(spark, data):
    rows = reports.heat_proxy(spark, data).collect()
    assert 0 < len(rows) <= 15
    scores = [r["heat_proxy_score"] for r in rows if r["heat_proxy_score"] is not None]
    assert scores == sorted(scores, reverse=True)
    for r in rows:
        if r["total_footprint_sqm"] is not None:
            approx = r["building_count"] * r["total_footprint_sqm"] / 1e6
            assert r["heat_proxy_score"] == pytest.approx(approx, abs=0.01 + r["building_count"] / 1e6)


def test_heat_proxy_local_zone_per_city(spark, data):
    df = reports.heat_proxy_local_zone(spark, data)
    per = {r["city"]: r["count"] for r in df.groupBy("city").count().collect()}
    assert per and all(n <= 15 for n in per.values())


def test_cell_density_adds_up(spark, data):
    total = reports.cell_density(spark, data, 8).agg(F.sum("building_count")).first()[0]
    located = layer.with_centroid(spark, data).filter("centroid_lon IS NOT NULL").count()
    assert total == located
    top = reports.densest_cells(spark, data).collect()
    assert [r["rank"] for r in top] == list(range(1, len(top) + 1))
    keys = [(-r["building_count"], r["cell"]) for r in top]
    assert keys == sorted(keys)


def test_attribute_summary_adds_up(spark, data):
    df = reports.attribute_summary(spark, data)
    assert df.agg(F.sum("buildings")).first()[0] == T.footprints(spark, data).count()


def test_class_mix_shares(spark, data):
    sums = reports.class_mix_per_cell(spark, data).groupBy("cell").agg(F.sum("share").alias("s")).collect()
    assert sums and all(r["s"] == pytest.approx(1.0) for r in sums)


def test_tallest_per_cell(spark, small):
    got = {r["cell"]: (r["id"], r["height"]) for r in reports.tallest_per_cell(spark, small).collect()}
    df = reports.footprints_with_cell(spark, small, 8).filter("cell IS NOT NULL AND height IS NOT NULL")
    best = {}
    for r in df.select("cell", "id", "version", "height").collect():
        k = (-r["height"], r["id"], -r["version"])
        if r["cell"] not in best or k < best[r["cell"]][0]:
            best[r["cell"]] = (k, (r["id"], r["height"]))
    assert got == {c: v for c, (_, v) in best.items()}


def test_local_peaks_brute_force(spark, small):
    counts = {r["cell"]: r["building_count"] for r in reports.cell_density(spark, small, 8).collect()}
    nbs = spark.createDataFrame([(c,) for c in counts], "cell bigint").select("cell", F.expr(H.neighbours("cell")).alias("n"))
    expected = set()
    for r in nbs.collect():
        m = max(counts.get(n, 0) for n in r["n"])
        if counts[r["cell"]] > m:
            expected.add(r["cell"])
    assert {r["cell"] for r in reports.local_density_peaks(spark, small).collect()} == expected


def test_city_tables(spark, data):
    cs = {r["city"]: r for r in reports.city_summary(spark, data).collect()}
    hq = {r["city"]: r for r in reports.height_quantiles_by_city(spark, data).collect()}
    ad = {r["city"]: r for r in reports.approx_distinct_cells(spark, data).collect()}
    assert set(cs) == set(hq) == set(ad)
    for c in cs:
        assert cs[c]["buildings"] == ad[c]["buildings"]
        assert cs[c]["with_height"] == hq[c]["n"]
        if hq[c]["n"]:
            assert hq[c]["p50"] <= hq[c]["p90"]


def test_zone_heat_proxy_counts_match_zone_density(spark, small):
    heat = {r["zone_id"]: r for r in reports.zone_heat_proxy(spark, small).collect()}
    dens = {r["zone_id"]: r["buildings"] for r in reports.zone_density(spark, small).collect()}
    assert set(heat) == set(dens)
    for z, n in dens.items():
        assert heat[z]["building_count"] == n
        if n == 0:
            assert heat[z]["heat_proxy_score"] is None


def test_cell_height_profile(spark, data):
    prof = reports.cell_height_profile(spark, data)
    dens = reports.cell_density(spark, data)
    assert prof.agg(F.sum("buildings")).first()[0] == dens.agg(F.sum("building_count")).first()[0]
    bad = prof.filter("p50 > p90").count()
    assert bad == 0


def test_zone_class_mix_adds_up_to_zone_density(spark, small):
    mix = reports.zone_class_mix(spark, small).collect()
    density = {r["zone_id"]: r["buildings"] for r in reports.zone_density(spark, small).collect() if r["buildings"]}
    total, share = {}, {}
    for r in mix:
        total[r["zone_id"]] = total.get(r["zone_id"], 0) + r["buildings"]
        share[r["zone_id"]] = share.get(r["zone_id"], 0) + r["share"]
    assert total == density and all(abs(s - 1) < 1e-9 for s in share.values())
    assert any(r["class"] is None for r in mix) and len({(r["zone_id"], r["class"]) for r in mix}) == len(mix)
