"""Tiled region joins against a brute-force pairing, in both the broadcast and the shuffled plans."""

import random

from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions.wkb import GEOM_TYPE
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans import layer, reports
from plinth.sources import tables as T


def _brute_pairs(spark, data_dir):
    fp = R.with_geom_box(S.with_geom(T.footprints(spark, data_dir))).select("id", "version", S.GEOM, "_gbox")
    z = R.prepared_zones(T.zones(spark, data_dir)).select("zone_id", "_zgeom")
    pairs = fp.crossJoin(z).filter(F.col("_gbox").isNotNull()).filter(F.expr(G.intersects(S.GEOM, "_zgeom")))
    return sorted((r["zone_id"], r["id"], r["version"]) for r in pairs.select("zone_id", "id", "version").collect())


def test_zone_join_matches_brute_force(spark, small, monkeypatch):
    expected = _brute_pairs(spark, small)
    got = sorted(tuple(r) for r in layer.zone_join_intersects(spark, small).select("zone_id", "id", "version").collect())
    assert got == expected
    monkeypatch.setattr(R, "BROADCAST_TILE_ROWS", 0)
    old = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        shuffled = layer.zone_join_intersects(spark, small)
        assert "BroadcastHashJoin" not in shuffled._jdf.queryExecution().executedPlan().toString()
        assert sorted(tuple(r) for r in shuffled.select("zone_id", "id", "version").collect()) == expected
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", old)


def test_contains_pairs_are_intersect_pairs(spark, small):
    inter = {tuple(r) for r in layer.zone_join_intersects(spark, small).collect()}
    cont = [tuple(r) for r in layer.zone_join_contains(spark, small).collect()]
    assert cont and set(cont) <= inter


def test_cbd_counts_are_consistent(spark, odd):
    tall = {r["zone"]: r for r in reports.cbd_tall_counts(spark, odd).collect()}
    comp = {r["zone"]: r["building_count"] for r in reports.compare_cbds(spark, odd).collect()}
    assert set(tall) == set(comp)
    for z, r in tall.items():
        assert r["intersecting"] == comp[z]
        assert r["inside"] <= r["intersecting"] and r["tall_intersecting"] <= r["intersecting"]
    filt = layer.filter_intersects(spark, odd, "sydney cbd").count()
    assert filt == comp["sydney cbd"]
    cnt = reports.count_buildings(spark, odd).first()
    assert cnt["in_zone"] <= filt and cnt["buildings"] > 0


def test_outside_cities_and_empty_zones(spark, small):
    out = layer.buildings_outside_cities(spark, small).count()
    inside = layer.union_cities(spark, small).select("id", "version").distinct().count()
    assert out > 0 and inside > 0
    empty = {r["zone"] for r in layer.zones_without_buildings(spark, small).collect()}
    touched = {r["zone"] for r in layer.zone_join_intersects(spark, small).select("zone").distinct().collect()}
    assert not (empty & touched)
    assert len(empty) + len(touched) == T.zones(spark, small).count()


def test_zone_join_modes(spark, small):
    fp = S.with_geom(T.footprints(spark, small)).select("id", "version", S.GEOM)
    zones = T.zones(spark, small).filter("kind = 'cbd'")
    inner = R.zone_join(fp, zones, how="inner").count()
    semi = R.zone_join(fp, zones, how="semi").count()
    anti = R.zone_join(fp, zones, how="anti").count()
    left = R.zone_join(fp, zones, how="left")
    total = T.footprints(spark, small).count()
    assert semi + anti == total
    assert left.count() == inner + anti
    assert left.filter("zone_id IS NULL").count() == anti


def test_overlapping_pairs_split_dense_tiles(spark, small):
    fp = R.with_geom_box(S.with_geom(T.footprints(spark, small))).select("id", "version", "_gbox")
    fp = fp.dropDuplicates(["id"])
    coarse = {tuple(r) for r in R.overlapping_pairs(fp, "_gbox", "id", tile=0.05, cap=10**9).select("id_a", "id_b").collect()}
    split = R.overlapping_pairs(fp, "_gbox", "id", tile=0.05, cap=4).select("id_a", "id_b").collect()
    assert len(split) == len(set(map(tuple, split)))
    assert {tuple(r) for r in split} == coarse and coarse


def test_trusting_the_bbox_reads_less_and_agrees(spark, medium):
    from plinth.plans import layer, reports

    exact = sorted(tuple(r) for r in layer.filter_intersects(spark, medium).collect())
    fast = layer.filter_intersects(spark, medium, trust_bbox=True)
    plan = fast._jdf.queryExecution().executedPlan().toString()
    assert "Or(IsNull(bbox)" in plan
    assert sorted(tuple(r) for r in fast.collect()) == exact
    a = sorted(tuple(r) for r in reports.cbd_tall_counts(spark, medium).collect())
    b = sorted(tuple(r) for r in reports.cbd_tall_counts(spark, medium, trust_bbox=True).collect())
    assert a == b


def test_zone_contains_matches_brute_force(spark, small):
    fp = R.with_geom_box(S.with_geom(T.footprints(spark, small))).select("id", "version", S.GEOM, "_gbox")
    z = R.prepared_zones(T.zones(spark, small)).select("zone_id", "_zgeom", "_zrect")
    pairs = fp.crossJoin(z).filter(F.col("_gbox").isNotNull()).filter(F.expr(G.contains("_zgeom", S.GEOM)))
    expected = sorted((r["zone_id"], r["id"], r["version"]) for r in pairs.select("zone_id", "id", "version").collect())
    got = sorted(tuple(r) for r in layer.zone_join_contains(spark, small).select("zone_id", "id", "version").collect())
    assert got == expected
    rects = {r["zone_id"]: r["_zrect"] for r in z.select("zone_id", "_zrect").collect()}
    kinds = {r["zone_id"]: r["kind"] for r in T.zones(spark, small).collect()}
    assert all(rects[k] for k, kind in kinds.items() if kind in ("cbd", "district"))


def test_single_zone_filters_match_brute_force(spark, odd):
    z = R.zone_literal_info(spark, odd, "sydney cbd")
    assert z.is_box
    fp = S.with_geom(T.footprints(spark, odd)).filter("geometry IS NOT NULL")
    exact_i = fp.filter(F.expr(G.intersects(S.GEOM, z.geom))).select("id", "version").collect()
    exact_c = fp.filter(F.expr(G.contains(z.geom, S.GEOM))).select("id", "version").collect()
    assert sorted(map(tuple, layer.filter_intersects(spark, odd).select("id", "version").collect())) == sorted(map(tuple, exact_i))
    assert sorted(map(tuple, layer.filter_contained(spark, odd).select("id", "version").collect())) == sorted(map(tuple, exact_c))
    assert reports.count_buildings(spark, odd).first()["in_zone"] <= len(exact_i)
    precinct = [r["zone"] for r in T.zones(spark, odd).filter("kind = 'precinct'").collect()]
    assert not any(R.zone_literal_info(spark, odd, p).is_box for p in precinct[:3])


def test_boxes_of_all_sizes_meet_once(spark):
    rng = random.Random(11)

    def boxes(count, huge):
        rows = []
        for i in range(count):
            x, y, side = rng.uniform(-180, 180), rng.uniform(-90, 90), 10 ** rng.uniform(-4, 1.5)
            rows.append((i, x, x + side, y, y + side * rng.random()))
        return rows + [(count + i, *b) for i, b in enumerate(huge)]

    # Corrupt boxes: around the globe, far outside of it, and without an extent.
    left = boxes(400, [(-180.0, 180.0, -90.0, 90.0), (-1e300, 1e300, -1e9, 1e9), (5e5, 6e5, 0.0, 1.0), (10.0, 10.0, 10.0, 10.0)])
    right = boxes(150, [(-180.0, 180.0, -90.0, 90.0), (5.5e5, 7e5, -1.0, 2.0), (10.0, 11.0, 9.0, 10.0)])
    frame = lambda rows, name: spark.createDataFrame(rows, f"{name} int, x0 double, x1 double, y0 double, y1 double").selectExpr(
        name, f"named_struct('xmin', x0, 'xmax', x1, 'ymin', y0, 'ymax', y1) AS {name}_box"
    )
    expected = sorted((a[0], b[0]) for a in left for b in right if a[1] <= b[2] and a[2] >= b[1] and a[3] <= b[4] and a[4] >= b[3])
    a, b = frame(left, "a"), frame(right, "b")
    found = lambda: sorted((r["a"], r["b"]) for r in R.box_join(a, b, "a_box", "b_box").collect())
    assert found() == expected
    tiles = R._explode_tiles(a, "a_box", R.DEFAULT_TILE_DEG, R.FOOTPRINT_SPAN)
    assert tiles.groupBy("a", "_tile.level").count().agg(F.max("count")).first()[0] <= (R.FOOTPRINT_SPAN + 1) ** 2


def test_few_links_connect_stacked_footprints(spark):
    rng = random.Random(5)

    def footprint(i, x, y, r):
        corners = [(x - r, y), (x, y - r), (x + r, y), (x, y + r)] if i % 2 else [(x - r, y - r), (x + r, y - r), (x + r, y + r), (x - r, y + r)]
        return f"f{i:04}", ("polygon", [[[*corners, corners[0]]]])

    # Footprints many deep on one spot, small ones among them, and lone ones around.
    rows = [footprint(i, 151.2 + rng.random() * 0.002, -33.9 + rng.random() * 0.002, 0.0002) for i in range(500)]
    rows += [footprint(i, 151.19 + rng.random() * 0.02, -33.91 + rng.random() * 0.02, 10 ** rng.uniform(-5, -3.5)) for i in range(500, 800)]
    df = spark.createDataFrame(rows, f"id string, {S.GEOM} {GEOM_TYPE}")
    df = R.with_geom_box(df).localCheckpoint()
    links = [tuple(r) for r in R.touching_links(df, "id").collect()]
    every = R.overlapping_pairs(df, "_gbox", "id", exact=G.intersects(f"{S.GEOM}_a", f"{S.GEOM}_b"))
    every = {tuple(r) for r in every.select("id_a", "id_b").collect()}
    assert set(links) <= every
    assert len(links) < 10 * len(rows) < len(every)

    def clusters(pairs):
        label = {i: i for i, _ in rows}
        for a, b in pairs:
            old, new = label[a], label[b]
            label = {i: new if c == old else c for i, c in label.items()} if old != new else label
        return {frozenset(i for i in label if label[i] == c) for c in set(label.values())}

    found = clusters(links)
    assert found == clusters(every) and len(found) > 100
