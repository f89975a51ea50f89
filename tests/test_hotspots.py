"""Local clusters against the formula worked out cell by cell."""

import math
import random
import statistics

import pytest

from plinth.functions import grid as H
from plinth.plans import hotspots, layer


def _direct(cells, near):
    """(neighbours, z) of every cell of one group."""
    values, n, found = list(cells.values()), len(cells), {}
    mean, spread = statistics.fmean(values), statistics.pstdev(values)
    for cell in cells:
        around = [cells[c] for c in (cell, *near[cell]) if c in cells]
        k = len(around)
        defined = n > 1 and k < n and min(values) < max(values)
        found[cell] = (k, (math.fsum(around) - k * mean) / (spread * math.sqrt((n * k - k * k) / (n - 1))) if defined else None)
    return found


def _compare(spark, rows):
    near = {r["cell"]: r["near"] for r in spark.createDataFrame([(r["cell"],) for r in rows], "cell long").selectExpr("cell", f"{H.neighbours('cell')} AS near").collect()}
    for city in {r["city"] for r in rows}:
        own = {r["cell"]: r for r in rows if r["city"] == city}
        for cell, (k, z) in _direct({c: r["heat"] for c, r in own.items()}, near).items():
            assert own[cell]["neighbours"] == k
            assert own[cell]["z"] is None if z is None else own[cell]["z"] == pytest.approx(z, rel=1e-6, abs=1e-9)


def test_heat_hotspots(spark, medium):
    rows = hotspots.heat_hotspots(spark, medium).collect()
    assert len({(r["city"], r["cell"]) for r in rows}) == len(rows) and any(r["z"] and r["z"] > 2 for r in rows)
    _compare(spark, rows)
    areas = {(r["id"], r["version"]): r["area_m2"] for r in layer.footprint_area(spark, medium).collect()}
    cells = {(r["id"], r["version"]): r["cell"] for r in layer.cell_at_resolution(spark, medium).collect()}
    found = {}
    for r in layer.union_cities(spark, medium).collect():
        key = (r["id"], r["version"])
        if cells[key] is not None:
            found.setdefault((r["city"], cells[key]), []).append(areas[key])
    assert found.keys() == {(r["city"], r["cell"]) for r in rows}
    assert all(r["heat"] == pytest.approx(len(found[r["city"], r["cell"]]) * math.fsum(found[r["city"], r["cell"]]) / 1e6) for r in rows)


def test_scores_that_are_not_defined(spark):
    cell = spark.range(1).selectExpr(f"{H.cell_of('151.2D', '-33.9D', 8)} AS cell").first()["cell"]
    ring = spark.range(1).selectExpr(f"{H.neighbours(f'{cell}L')} AS ring").first()["ring"]
    rng = random.Random(2)
    rows = [("alone", cell, 5.0)] + [("equal", c, 3.0) for c in ring[:4]] + [("all near", c, rng.random()) for c in (cell, *ring)]
    found = hotspots.local_clusters(spark.createDataFrame(rows, "city string, cell long, heat double"), "heat", "city").collect()
    _compare(spark, found)
    assert {r["city"]: r["z"] for r in found if r["cell"] == cell} == {"alone": None, "all near": None}
    assert all(r["z"] is None for r in found if r["city"] == "equal")
    assert all(r["z"] is not None for r in found if r["city"] == "all near" and r["cell"] != cell)
