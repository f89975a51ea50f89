"""Reports recomputed by brute force in Python from per-row values, and the grid from its formulas."""

import math
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest

from plinth.functions import grid as H
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans import layer, reports
from plinth.sources import tables as T


def half_away(x, digits):
    if x is None:
        return None
    return float(Decimal(repr(x)).quantize(Decimal(1).scaleb(-digits), rounding=ROUND_HALF_UP))


def test_heat_proxy_brute_force(spark, small):
    cut = S.with_areas(S.with_centroid(S.with_geom(R.city_cut(spark, small, "sydney"))))
    cut = cut.withColumn("cell", S.cell_col("centroid_lon", "centroid_lat", 7))
    groups = {}
    for r in cut.select("cell", "area_56s").collect():
        groups.setdefault(r["cell"], []).append(r["area_56s"])
    rows = []
    for cell, areas in groups.items():
        vals = [a for a in areas if a is not None]
        total = sum(vals) if vals else None
        score = half_away(len(areas) * total / 1e6, 2) if total is not None else None
        rows.append((cell, len(areas), half_away(total, 0), half_away(total / len(vals), 1) if vals else None, score))
    rows.sort(key=lambda r: (r[4] is None, -(r[4] or 0), r[0] is None, r[0] or 0))
    got = [tuple(r) for r in reports.heat_proxy(spark, small).collect()]
    assert len(got) == min(15, len(rows))
    for g, e in zip(got, rows[:15]):
        assert g[0] == e[0] and g[1] == e[1]
        for u, v in zip(g[2:], e[2:]):
            assert (u is None and v is None) or u == pytest.approx(v, abs=1e-9)


def test_city_summary_brute_force(spark, small):
    reg = T.cities(spark, small).collect()
    fp = S.with_areas(S.with_centroid(S.with_geom(T.footprints(spark, small))))
    fp = fp.withColumn("c8", S.cell_col("centroid_lon", "centroid_lat", 8))
    rows = fp.select("id", "bbox", "height", "area_m2", "c8").collect()
    got = {r["city"]: r for r in reports.city_summary(spark, small).collect()}
    for c in reg:
        cut = [r for r in rows if r["bbox"] is not None and r["bbox"]["xmin"] <= c["max_lon"] and r["bbox"]["xmax"] >= c["min_lon"]
               and r["bbox"]["ymin"] <= c["max_lat"] and r["bbox"]["ymax"] >= c["min_lat"]]
        g = got[c["city"]]
        heights = [r["height"] for r in cut if r["height"] is not None]
        assert g["buildings"] == len(cut)
        assert g["features"] == len({r["id"] for r in cut})
        assert g["with_height"] == len(heights)
        assert (g["mean_height"] is None) == (not heights)
        if heights:
            assert g["mean_height"] == pytest.approx(sum(heights) / len(heights))
        assert g["total_area_m2"] == pytest.approx(sum(r["area_m2"] for r in cut if r["area_m2"] is not None))
        assert g["cells_r8"] == len({r["c8"] for r in cut if r["c8"] is not None})


def _grid_cells(lon, lat, res):
    """The hexagon grid's cell ids computed with NumPy from its published formulas."""
    r_earth = 6371007.181
    lon0, lat0 = math.radians(134.0), math.radians(-28.0)
    lam, phi = np.radians(lon), np.radians(lat)
    k = np.sqrt(2 / (1 + math.sin(lat0) * np.sin(phi) + math.cos(lat0) * np.cos(phi) * np.cos(lam - lon0)))
    x = r_earth * k * np.cos(phi) * np.sin(lam - lon0)
    y = r_earth * k * (math.cos(lat0) * np.sin(phi) - math.sin(lat0) * np.cos(phi) * np.cos(lam - lon0))
    area = 4 * math.pi * r_earth**2 / (2 + 120 * 7**res)
    s = math.sqrt(2 * area / (3 * math.sqrt(3)))
    q = (x * math.sqrt(3) / 3 - y / 3) / s
    r = (2 * y / 3) / s
    rq, rr, rs = np.floor(q + 0.5), np.floor(r + 0.5), np.floor(-q - r + 0.5)
    dq, dr, ds = np.abs(rq - q), np.abs(rr - r), np.abs(rs + q + r)
    qm = (dq > dr) & (dq > ds)
    rm = ~qm & (dr > ds)
    qi = np.where(qm, -rr - rs, rq).astype(np.int64)
    ri = np.where(rm, -rq - rs, rr).astype(np.int64)
    return res * 2**56 + (qi + 2**27) * 2**28 + (ri + 2**27)


def test_cells_match_formulas(spark, small):
    df = layer.enrich_footprints(spark, small).filter("centroid_lon IS NOT NULL")
    rows = df.select("centroid_lon", "centroid_lat", "cell_r7", "cell_r8", "cell_r9").collect()
    lon = np.array([r[0] for r in rows])
    lat = np.array([r[1] for r in rows])
    for i, res in enumerate((7, 8, 9)):
        expected = _grid_cells(lon, lat, res)
        got = np.array([r[2 + i] for r in rows], dtype=np.int64)
        assert (got == expected).mean() > 0.999
    assert H.cell_edge(7) == pytest.approx(1409.46, abs=0.01)
