"""City builds, GeoParquet round trips, views and the read-only SQL runner."""

import json
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from plinth.plans import cities, layer, reports
from plinth.sources import geoparquet as GP
from tests.helpers import duck


def _cut_counts(data_dir):
    sql = """
    WITH c AS (SELECT city, CAST(trim(split_part(bbox, ',', 1)) AS DOUBLE) x0, CAST(trim(split_part(bbox, ',', 2)) AS DOUBLE) y0,
                      CAST(trim(split_part(bbox, ',', 3)) AS DOUBLE) x1, CAST(trim(split_part(bbox, ',', 4)) AS DOUBLE) y1 FROM cities)
    SELECT c.city, count(f.id) FROM c LEFT JOIN footprints f ON f.bbox IS NOT NULL AND f.bbox.xmin <= c.x1
      AND f.bbox.xmax >= c.x0 AND f.bbox.ymin <= c.y1 AND f.bbox.ymax >= c.y0 GROUP BY c.city"""
    return dict(duck(data_dir).execute(sql).fetchall())


def test_build_all_cities_then_rerun(spark, small, scratch_dir):
    store = f"{scratch_dir}/store"
    first = {r["city"]: r for r in cities.build_all_cities(spark, small, store_root=store).collect()}
    counts = _cut_counts(small)
    listed = {r[0] for r in duck(small).execute(
        "SELECT city FROM cities WHERE enriched_file || '_SUCCESS' IN (SELECT path FROM file_listing)").fetchall()}
    for city, r in first.items():
        assert r["rows"] == counts[city]
        assert r["built"] == (city not in listed)
        assert r["view"] == "buildings_" + city.replace(" ", "_")
        assert spark.table(r["view"]).count() == counts[city]
    info = cities.build_cities(spark, small, None, store)
    assert all(i["skipped"] for i in info)
    assert {i["city"]: i["rows"] for i in info} == {c: r["rows"] for c, r in first.items()}


def test_build_city_normalises_and_rejects(spark, small, scratch_dir):
    df = cities.build_city(spark, small, "  SYDNEY ", store_root=f"{scratch_dir}/s")
    assert df.count() == _cut_counts(small)["sydney"]
    assert {"centroid_lon", "cell_r7", "cell_r8", "cell_r9"} <= set(df.columns)
    with pytest.raises(ValueError, match="known cities"):
        cities.build_city(spark, small, "atlantis", store_root=f"{scratch_dir}/s")


def test_geoparquet_round_trip(spark, small, scratch_dir):
    out = f"{scratch_dir}/sydney"
    back = cities.write_enriched_city(spark, small, "sydney", out_dir=out)
    enriched = layer.extract_region(spark, small, "sydney")
    assert back.count() == enriched.count()
    a = sorted((r["id"], r["version"], bytes(r["geometry"] or b"")) for r in back.collect())
    b = sorted((r["id"], r["version"], bytes(r["geometry"] or b"")) for r in enriched.collect())
    assert a == b
    files = [f for f in os.listdir(out) if f.startswith("part-")]
    assert files and os.path.exists(f"{out}/_SUCCESS")
    meta = pq.read_metadata(f"{out}/{files[0]}").metadata
    geo = json.loads(meta[b"geo"])
    assert geo["primary_column"] == "geometry" and geo["columns"]["geometry"]["encoding"] == "WKB"
    # A second write takes the place of the first, for any reader of Parquet directories.
    again = cities.write_enriched_city(spark, small, "sydney", out_dir=out)
    assert again.count() == spark.read.parquet(out).count() == len(a)
    assert not set(files) & set(os.listdir(out))


def test_tables_of_other_writers_are_kept_and_merged(spark, small, scratch_dir):
    root = f"{scratch_dir}/other"
    target = cities.resolve(spark.read.parquet(f"{small}/cities.parquet").filter("city = 'sydney'").first()["enriched_file"], root)
    cut = cities.S.enrich(layer.extract_region(spark, small, "sydney")).select(
        *spark.read.parquet(f"{small}/footprints.parquet").columns, *cities.ENRICHED_COLUMNS
    )
    own = cut.limit(3).withColumn("id", F.concat(F.lit("own-"), F.monotonically_increasing_id()))
    newer = cut.orderBy("id").limit(1).withColumn("version", F.lit(1000))
    own.unionByName(newer).write.parquet(target)
    assert cities.build_city(spark, small, "sydney", store_root=root).count() == 4
    merged = cities.upsert_city_release(spark, small, "sydney", store_root=root)
    assert merged.filter("id like 'own-%'").count() == 3
    assert merged.filter("version = 1000").count() == 1
    assert merged.count() == cut.select("id").distinct().count() + 3


def test_upsert_is_idempotent(spark, small, scratch_dir):
    store = f"{scratch_dir}/rel"
    a, b = (
        sorted(tuple(r) for r in cities.upsert_city_release(spark, small, store_root=store).select("id", "version").collect())
        for _ in range(2)
    )
    assert a == b and len(a) == len({k for k, _ in a})


def test_run_sql(spark, small, scratch_dir):
    store = f"{scratch_dir}/sql"
    got = cities.run_sql(spark, small, store_root=store).first()["buildings"]
    assert got == reports.count_buildings(spark, small).first()["in_zone"]
    # Made-up requests for the test: writes and hidden writes are refused.
    for bad in ["DROP TABLE buildings_sydney", "", "(SELECT 1)", "EXPLAIN SELECT 1"]:
        with pytest.raises(PermissionError):
            cities.run_sql(spark, small, bad, store_root=store)
    with pytest.raises(Exception):
        cities.run_sql(spark, small, "WITH x AS (SELECT 1 a) INSERT INTO t SELECT * FROM x", store_root=store).collect()
    assert cities.run_sql(spark, small, "SELECT 1 AS n", store_root=store).first()["n"] == 1
    cells = cities.run_sql(
        spark, small,
        "SELECT ST_HexCellDistance(cell_r8, cell_r8) d, size(ST_HexKRing(cell_r8, 1, false)) k, "
        "ST_Area(ST_Transform(geometry, 'EPSG:4326', 'EPSG:32756')) a FROM buildings_sydney WHERE geometry IS NOT NULL",
        store_root=store,
    ).collect()
    assert cells and all(r["d"] == 0 and r["k"] == 7 and r["a"] > 0 for r in cells)
    limited = cities.run_sql(spark, small, "SELECT id FROM buildings_sydney", max_rows=5, store_root=store)
    assert limited.count() == 5


def test_run_sql_reads_comments_and_leaves_views_alone(spark, small, scratch_dir):
    store = f"{scratch_dir}/views"
    cities.build_city(spark, small, "sydney", store_root=store)
    before = sorted(map(tuple, reports.heat_proxy_of(spark.table("buildings_sydney")).collect()))
    # Made-up query texts for the test.
    texts = ["SELECT 'a--b#c;' AS x; -- done", "# note\nSELECT 'a--b#c;' AS x", "/* ; */ SELECT 'a--b#c;' AS x ;"]
    assert [cities.run_sql(spark, small, t, store_root=store).first()["x"] for t in texts] == ["a--b#c;"] * 3
    assert sorted(map(tuple, reports.heat_proxy_of(spark.table("buildings_sydney")).collect())) == before
    assert all(r[2] is not None for r in before)


def test_describe_cities(spark, small, scratch_dir):
    df = cities.describe_cities(spark, small, store_root=f"{scratch_dir}/d")
    cols = {(r["city"], r["column"]) for r in df.collect()}
    assert ("sydney", "cell_r8") in cols and ("perth", "geometry") in cols
    assert df.select(F.countDistinct("city")).first()[0] == spark.read.parquet(f"{small}/cities.parquet").count()


def test_reports_reuse_city_view_cells(spark, small, scratch_dir):
    cities.build_city(spark, small, "sydney", store_root=f"{scratch_dir}/v")
    view = spark.table("buildings_sydney")
    reused = sorted(tuple(r) for r in reports.heat_proxy_of(view, cell_col="cell_r7").collect())
    assert reused == sorted(tuple(r) for r in reports.heat_proxy(spark, small).collect())
    dens = sorted(tuple(r) for r in reports.cell_density_of(view, cell_col="cell_r8").collect())
    assert dens == sorted(tuple(r) for r in reports.cell_density_of(layer.extract_region(spark, small), 8).collect())


def test_read_geoparquet_box(spark, small, scratch_dir):
    out = f"{scratch_dir}/t"
    cities.write_enriched_city(spark, small, "sydney", out_dir=out)
    box = (151.19, -33.88, 151.22, -33.86)
    got = GP.read_geoparquet(spark, out, bbox=box)
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(bbox" in plan
    everything = GP.read_geoparquet(spark, out).collect()
    inside = [r for r in everything if r["bbox"] is not None and r["bbox"]["xmin"] <= 151.22 and r["bbox"]["xmax"] >= 151.19
              and r["bbox"]["ymin"] <= -33.86 and r["bbox"]["ymax"] >= -33.88]
    assert got.count() == len(inside) > 0
