"""City releases against direct calculations over the same rows."""

import os
import pathlib
import time
from collections import Counter, defaultdict

import pytest

from plinth.functions.wkb import parse_wkb
from plinth.plans import layer, releases
from plinth.sources import tables as T


def _cuts(spark, data_dir):
    """{city: rows of its cut}, by the published boxes."""
    rows, found = T.footprints(spark, data_dir).collect(), {}
    for c in T.cities(spark, data_dir).collect():
        inside = lambda b: b is not None and b["xmin"] <= c["max_lon"] and b["xmax"] >= c["min_lon"] and b["ymin"] <= c["max_lat"] and b["ymax"] >= c["min_lat"]
        found[c["city"]] = [r for r in rows if inside(r["bbox"])]
    return found


def _latest(rows):
    best = {}
    for r in rows:
        if r["id"] not in best or r["version"] > best[r["id"]]["version"]:
            best[r["id"]] = r
    return best


def _table(store, city, spark, data_dir):
    return releases._targets(spark, data_dir, store)[city]


def test_build_from_downloads(spark, small, scratch_dir):
    store = f"{scratch_dir}/store"
    rows = releases.build_from_downloads(spark, small, store).collect()
    downloads, cuts = defaultdict(list), _cuts(spark, small)
    for r in T.city_downloads(spark, small).collect():
        downloads[r["raw_file"]].append((r["id"], r["version"]))
    found = defaultdict(list)
    for r in rows:
        found[r["city"], r["source"]].append((r["id"], r["version"]))
    for c in T.cities(spark, small).collect():
        source, expected = ("raw", downloads[c["raw_file"]]) if c["raw_file"] in downloads else ("layer", [(r["id"], r["version"]) for r in cuts[c["city"]]])
        assert sorted(found.pop((c["city"], source), [])) == sorted(expected)
        assert os.path.exists(f"{_table(store, c['city'], spark, small)}/_SUCCESS")
    assert not found
    cells = {(r["id"], r["version"]): r["cell_r8"] for r in layer.enrich_footprints(spark, small).collect()}
    assert all(cells[r["id"], r["version"]] == r["cell_r8"] for r in rows if r["source"] == "layer")


def test_listing_a_store_starts_no_python_workers(spark, scratch_dir):
    pathlib.Path(scratch_dir, "a.parquet").write_bytes(b"12345")
    listing = releases.store_listing(spark, scratch_dir)
    assert "PythonRDD" not in listing._jdf.queryExecution().toRdd().toDebugString()
    (row,) = listing.collect()
    age = time.time() - row["modified"].timestamp()
    assert row["path"].endswith("/a.parquet") and row["bytes"] == 5 and -5 < age < 600
    assert releases.store_listing(spark, f"{scratch_dir}/none").collect() == []


def test_store_status(spark, small, scratch_dir):
    store = f"{scratch_dir}/store"
    found = {r["city"]: r for r in releases.store_status(spark, small, ("sydney", "perth"), store).collect()}
    cuts = _cuts(spark, small)
    for city, r in found.items():
        table = _table(store, city, spark, small)
        if city in ("sydney", "perth"):
            files = [f for f in os.listdir(table) if f.startswith("part-")]
            assert tuple(r)[1:] == ("enriched", len(cuts[city]), len(files), sum(os.path.getsize(f"{table}/{f}") for f in files))
        else:
            assert tuple(r)[1:] == ("missing", None, 0, 0)
    listing = spark.read.parquet(f"{store}-listings/*")
    assert listing.columns == ["path", "bytes", "modified"] and listing.filter("path LIKE '%/_SUCCESS'").count() == 2
    # A table without its marker is that of a stopped write.
    os.makedirs(_table(store, "melbourne", spark, small))
    again = {r["city"]: r["stage"] for r in releases.store_status(spark, small, (), store).collect()}
    assert again["melbourne"] == "missing" and again["sydney"] == "enriched"


def _shape(geometry):
    if geometry is None:
        return None
    try:
        return repr([[list(map(float, ring)) for ring in part] for part in parse_wkb(bytes(geometry))[1]])
    except Exception:
        return bytes(geometry)


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_release_diff(spark, request, folder, scratch_dir):
    data_dir = request.getfixturevalue(folder)
    found = {r["city"]: r for r in releases.release_diff(spark, data_dir, f"{scratch_dir}/changes").collect()}
    downloads, written = T.city_downloads(spark, data_dir).collect(), 0
    compared = ("class", "subtype", "height", "num_floors", "level", "roof_material", "roof_shape", "facade_color")
    plain = lambda r: [r["names"] and r["names"]["primary"], *[r[c] for c in compared]]
    cuts = _cuts(spark, data_dir)
    for c in T.cities(spark, data_dir).collect():
        old, new = _latest(r for r in downloads if r["raw_file"] == c["raw_file"]), _latest(cuts[c["city"]])
        counts = Counter(added=len(new.keys() - old.keys()), removed=len(old.keys() - new.keys()))
        for i in old.keys() & new.keys():
            reshaped = _shape(old[i]["geometry"]) != _shape(new[i]["geometry"])
            changed = reshaped or plain(old[i]) != plain(new[i])
            counts.update({"changed" if changed else "unchanged": 1, "reshaped": reshaped})
        expected = (len(old), len(new), *[counts[k] for k in ("added", "removed", "changed", "unchanged", "reshaped")])
        assert tuple(found[c["city"]])[1:] == expected
        written += counts["added"] + counts["removed"] + counts["changed"]
    assert spark.read.parquet(f"{scratch_dir}/changes").count() == written > 0
