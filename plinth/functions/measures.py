"""Centroids and areas straight from WKB, a batch of footprints at a time.

These are the formulas of :mod:`plinth.functions.geometry`, for jobs that
need a footprint's place or size but not its vertices: two or three numbers
a row go back to Spark instead of nested arrays.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from plinth.functions import geometry as G
from plinth.functions.wkb import Vertices, read_wkb


def _moments(v: Vertices, xy: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signed area (shells minus holes) and first moments of every row, for vertices at ``xy``."""
    rings, rows = len(v.ring_points), len(v.row_parts)
    ends = np.cumsum(v.ring_points)
    starts = ends - v.ring_points
    first = np.zeros((rings, 2))
    first[v.ring_points > 0] = xy[starts[v.ring_points > 0]]
    ring = np.repeat(np.arange(rings), v.ring_points)
    # Edges lead from each vertex but a ring's last one to the next; coordinates count from the first vertex.
    edge = np.flatnonzero((np.arange(len(xy)) + 1 < ends[ring]) & (v.ring_points[ring] > 2))
    ring = ring[edge]
    (xi, yi), (xj, yj) = (xy[edge] - first[ring]).T, (xy[edge + 1] - first[ring]).T
    cross = xi * yj - xj * yi
    twice, *moments = (np.bincount(ring, w, rings) for w in (cross, (xi + xj) * cross, (yi + yj) * cross))
    shell = np.full(rings, -1.0)
    shell[(np.cumsum(v.part_rings) - v.part_rings)[v.part_rings > 0]] = 1.0
    row = np.repeat(np.repeat(np.arange(rows), v.row_parts), v.part_rings)
    weight = shell * np.abs(twice) / 2
    sums = [np.stack([shell * np.sign(twice) * m / 6, weight * at], 1).ravel() for m, at in zip(moments, first.T)]
    return np.bincount(row, weight, rows), np.stack([np.bincount(np.repeat(row, 2), s, rows) for s in sums], 1)


def _centroids(v: Vertices, area: np.ndarray, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Centroids, and which rows have one: those with a vertex.  Without an area it is the first vertex."""
    ring_row = np.repeat(np.repeat(np.arange(len(area)), v.row_parts), v.part_rings)
    points = np.bincount(ring_row, v.ring_points, len(area)).astype(np.int64)
    located = points > 0
    centre = np.zeros((len(area), 2))
    centre[located] = v.xy[(np.cumsum(points) - points)[located]]
    wide = area != 0
    centre[wide] = moments[wide] / area[wide, None]
    return centre, located


def _projected(lon: np.ndarray, lat: np.ndarray, lon0: np.ndarray, north: np.ndarray) -> np.ndarray:
    """Easting and northing in metres, as :func:`plinth.functions.geometry.project_points`."""
    sine, away = np.sin(np.radians(lat)), np.radians(lon - lon0)
    t = np.sinh(np.arctanh(sine) - G._ECC * np.arctanh(G._ECC * sine))
    xi, eta = np.arctan2(t, np.cos(away)), np.arctanh(np.sin(away) / np.sqrt(1 + t * t))
    east, up = eta.copy(), xi.copy()
    for j, alpha in enumerate(G._ALPHA, 1):
        east += alpha * np.cos(2 * j * xi) * np.sinh(2 * j * eta)
        up += alpha * np.sin(2 * j * xi) * np.cosh(2 * j * eta)
    scale = G.UTM_K0 * G._RECT_A
    return np.stack([G.UTM_FALSE_EASTING + scale * east, north + scale * up], 1)


def measure(col: pa.Array, epsg: int | None = None, with_area: bool = True) -> pa.Array:
    """Struct of centroid (x, y) and, if wanted, area in square metres, in UTM zone ``epsg`` or each footprint's own."""
    v = read_wkb(col)
    flat, moments = _moments(v, v.xy)
    centre, located = _centroids(v, flat, moments)
    out = {"x": pa.array(centre[:, 0], mask=~located), "y": pa.array(centre[:, 1], mask=~located)}
    if with_area:
        if epsg is None:
            zone, south = np.floor((centre[:, 0] + 180) / 6) + 1, centre[:, 1] < 0
        else:
            zone, south = np.full(len(flat), epsg % 100), np.full(len(flat), epsg >= 32700)
        row = np.repeat(np.repeat(np.repeat(np.arange(len(flat)), v.row_parts), v.part_rings), v.ring_points)
        xy = _projected(*v.xy.T, (6.0 * zone - 183)[row], np.where(south, G.UTM_FALSE_NORTHING_SOUTH, 0.0)[row])
        out["area"] = pa.array(np.where(flat == 0, 0.0, np.abs(_moments(v, xy)[0])), mask=~v.valid)
    return pa.StructArray.from_arrays(list(out.values()), list(out))


def centroid_of(wkb: Column) -> Column:
    """struct<x, y>: area-weighted centroid of a WKB column, fields null without vertices."""

    @arrow_udf("struct<x:double,y:double>")
    def centroids(col: pa.Array) -> pa.Array:
        return measure(col, with_area=False)

    # Evaluated once, where it is placed: see decode_wkb.
    return centroids.asNondeterministic()(wkb)


def centroid_and_area_of(wkb: Column, epsg: int | None = None) -> Column:
    """struct<x, y, area>: centroid in degrees, and area in m2 in UTM zone ``epsg`` or the footprint's own."""

    @arrow_udf("struct<x:double,y:double,area:double>")
    def measured(col: pa.Array) -> pa.Array:
        return measure(col, epsg)

    return measured.asNondeterministic()(wkb)
