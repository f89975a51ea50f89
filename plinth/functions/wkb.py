"""WKB codec as Arrow-batched UDFs.

Spark has no function that turns eight bytes into a double, so decoding
OGC WKB is the one step that runs in Python.  It runs once per row, in
Arrow batches, and returns the nested ``GEOM`` struct that every geometry
expression in :mod:`plinth.functions.geometry` works on:

    struct<kind: string,                                   -- 'point', 'polygon' or 'multipolygon'
           parts: array<array<array<struct<x, y>>>>>       -- part > ring > vertex

The first ring of a part is its shell, the others are holes.  Both byte
orders are read.  Bytes that are not exactly one WKB polygon or
multipolygon decode to null (the validator reports them as ``bad_wkb``).
"""

from __future__ import annotations

import struct
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StringType, StructField, StructType

GEOM_TYPE = (
    "struct<kind:string,parts:array<array<array<struct<x:double,y:double>>>>>"
)

POINT_SPARK_TYPE = StructType([StructField("x", DoubleType()), StructField("y", DoubleType())])
GEOM_SPARK_TYPE = StructType(
    [
        StructField("kind", StringType()),
        StructField("parts", ArrayType(ArrayType(ArrayType(POINT_SPARK_TYPE)))),
    ]
)

_POINT = pa.struct([("x", pa.float64()), ("y", pa.float64())])
_RING = pa.list_(_POINT)
_PART = pa.list_(_RING)
_PARTS = pa.list_(_PART)

# OGC geometry type codes used by the layer (2-D only).
WKB_POLYGON = 3
WKB_MULTIPOLYGON = 6


class _Bad(Exception):
    pass


def _read_polygon(buf: bytes, pos: int, order: str):
    """Parse the body of a polygon starting at ``pos`` (after its type word)."""
    if pos + 4 > len(buf):
        raise _Bad()
    (nrings,) = struct.unpack_from(order + "I", buf, pos)
    pos += 4
    rings = []
    for _ in range(nrings):
        if pos + 4 > len(buf):
            raise _Bad()
        (npts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        end = pos + 16 * npts
        if end > len(buf):
            raise _Bad()
        rings.append(np.frombuffer(buf, dtype=order + "f8", count=2 * npts, offset=pos))
        pos = end
    return rings, pos


def _header(buf: bytes, pos: int):
    if pos + 5 > len(buf):
        raise _Bad()
    bo = buf[pos]
    if bo not in (0, 1):
        raise _Bad()
    order = "<" if bo == 1 else ">"
    (typ,) = struct.unpack_from(order + "I", buf, pos + 1)
    return order, typ, pos + 5


def parse_wkb(buf: bytes):
    """Return (kind, [part -> [ring as flat x,y array]]) or raise on malformed bytes."""
    order, typ, pos = _header(buf, 0)
    if typ == WKB_POLYGON:
        rings, pos = _read_polygon(buf, pos, order)
        parts = [rings] if rings else []
        kind = "polygon"
    elif typ == WKB_MULTIPOLYGON:
        if pos + 4 > len(buf):
            raise _Bad()
        (nparts,) = struct.unpack_from(order + "I", buf, pos)
        pos += 4
        parts = []
        for _ in range(nparts):
            porder, ptyp, pos = _header(buf, pos)
            if ptyp != WKB_POLYGON:
                raise _Bad()
            rings, pos = _read_polygon(buf, pos, porder)
            parts.append(rings)
        kind = "multipolygon"
    else:
        raise _Bad()
    if pos != len(buf):
        raise _Bad()
    return kind, parts


@dataclass
class Vertices:
    """All geometries of a batch as flat arrays: vertices in order, and how rings, parts and rows divide them."""

    valid: np.ndarray
    multi: np.ndarray
    xy: np.ndarray
    ring_points: np.ndarray
    part_rings: np.ndarray
    row_parts: np.ndarray


# Little-endian polygon of one ring: byte order, type, number of rings, number of points.
_HEADER = 13


def _bytes_at(raw: np.ndarray, starts: np.ndarray, count: int) -> np.ndarray:
    """``count`` bytes from each start, one row each."""
    return np.lib.stride_tricks.sliding_window_view(raw, count)[starts] if len(starts) else np.zeros((0, count), np.uint8)


def read_wkb(col: pa.Array) -> Vertices:
    """Parse a column of WKB; rows that are null or malformed are not ``valid`` and have no parts.

    Almost all footprints are little-endian polygons of one ring.  These are
    read together, the others one by one.
    """
    col = col.cast(pa.large_binary())
    n = len(col)
    _, offsets, data = col.buffers()
    at = np.frombuffer(offsets, np.int64)[col.offset : col.offset + n + 1] if n else np.zeros(1, np.int64)
    raw = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    filled, length = ~col.is_null().to_numpy(zero_copy_only=False), np.diff(at)
    plain = np.flatnonzero(filled & (length >= _HEADER))
    head = _bytes_at(raw, at[plain], _HEADER)
    typ, rings, points = head[:, 1:].copy().view("<u4").T.astype(np.int64)
    fits = (head[:, 0] == 1) & (typ == WKB_POLYGON) & (rings == 1) & (length[plain] == _HEADER + 16 * points)
    plain, points = plain[fits], points[fits]

    row_points, row_rings, row_parts = (np.zeros(n, np.int64) for _ in range(3))
    row_points[plain], row_rings[plain], row_parts[plain] = points, 1, 1
    valid, multi, others = np.zeros(n, bool), np.zeros(n, bool), {}
    valid[plain] = True
    for i in np.flatnonzero(filled & ~valid):
        try:
            kind, parts = parse_wkb(raw[at[i] : at[i + 1]].tobytes())
        except (_Bad, struct.error, ValueError):
            continue
        valid[i], multi[i], others[i] = True, kind == "multipolygon", parts
        row_parts[i], row_rings[i] = len(parts), sum(map(len, parts))
        row_points[i] = sum(len(ring) // 2 for rings in parts for ring in rings)

    # Each row's place among all points, rings and parts.
    point, ring, part = (np.concatenate([[0], np.cumsum(c)]) for c in (row_points, row_rings, row_parts))
    xy, ring_points, part_rings = np.zeros((point[-1], 2)), np.zeros(ring[-1], np.int64), np.ones(part[-1], np.int64)
    ring_points[ring[plain]] = points
    within = np.arange(points.sum()) - np.repeat(np.cumsum(points) - points, points)
    source = np.repeat(at[plain] + _HEADER, points) + 16 * within
    xy[np.repeat(point[plain], points) + within] = _bytes_at(raw, source, 16).view("<f8")
    for i, parts in others.items():
        flat = [r for rings in parts for r in rings]
        part_rings[part[i] : part[i + 1]] = [len(rings) for rings in parts]
        ring_points[ring[i] : ring[i + 1]] = [len(r) // 2 for r in flat]
        if flat:
            xy[point[i] : point[i + 1]] = np.concatenate(flat).reshape(-1, 2)
    return Vertices(valid, multi, xy, ring_points, part_rings, row_parts)


def _decode_array(col: pa.Array) -> pa.Array:
    v = read_wkb(col)
    nested = pa.StructArray.from_arrays([pa.array(v.xy[:, 0]), pa.array(v.xy[:, 1])], fields=list(_POINT))
    for counts in (v.ring_points, v.part_rings, v.row_parts):
        nested = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32()), nested)
    kinds = pa.array(["polygon", "multipolygon"]).take(pa.array(v.multi.astype(np.int8), mask=~v.valid))
    fields = [pa.field("kind", pa.string()), pa.field("parts", _PARTS)]
    return pa.StructArray.from_arrays([kinds, nested.cast(_PARTS)], fields=fields, mask=pa.array(~v.valid))


@arrow_udf(GEOM_SPARK_TYPE)
def _decode_wkb(col: pa.Array) -> pa.Array:
    if isinstance(col, pa.ChunkedArray):
        col = col.combine_chunks()
    return _decode_array(col)


# WKB -> GEOM struct; null for null or malformed bytes.  Declared
# nondeterministic on purpose: the optimizer then evaluates it exactly
# once where it is placed, instead of pushing filters on derived geometry
# columns below it (which would decode, and compute centroids and cells,
# a second time before a repartition) or copying it into several
# projections.
decode_wkb = _decode_wkb.asNondeterministic()


# A little-endian WKB polygon with one closed ring of five points:
# byte order, type, ring count, point count, then five (x, y) pairs.
_RECT_DTYPE = np.dtype(
    [("bo", "u1"), ("typ", "<u4"), ("nrings", "<u4"), ("npts", "<u4"), ("xy", "<f8", (10,))]
)


def rectangle_wkb_bytes(xmin, ymin, xmax, ymax) -> np.ndarray:
    """Vectorised WKB for axis-aligned rectangles; returns an (n, 93) uint8 array."""
    xmin, ymin, xmax, ymax = (np.asarray(v, dtype=np.float64) for v in (xmin, ymin, xmax, ymax))
    rec = np.zeros(len(xmin), dtype=_RECT_DTYPE)
    rec["bo"] = 1
    rec["typ"] = WKB_POLYGON
    rec["nrings"] = 1
    rec["npts"] = 5
    rec["xy"] = np.stack([xmin, ymin, xmax, ymin, xmax, ymax, xmin, ymax, xmin, ymin], axis=1)
    return rec.view(np.uint8).reshape(len(xmin), _RECT_DTYPE.itemsize)


@arrow_udf(BinaryType())
def rectangle_wkb(xmin: pa.Array, ymin: pa.Array, xmax: pa.Array, ymax: pa.Array) -> pa.Array:
    """WKB polygon (little-endian, one ring of five points) for four bounds; null if any is null."""
    arrays = (xmin, ymin, xmax, ymax)
    nulls = np.zeros(len(xmin), dtype=bool)
    for c in arrays:
        nulls |= c.is_null().to_numpy(zero_copy_only=False)
    cols = [c.cast(pa.float64()).fill_null(0.0).to_numpy(zero_copy_only=False) for c in arrays]
    raw = rectangle_wkb_bytes(*cols)
    return pa.array(
        [None if nulls[i] else raw[i].tobytes() for i in range(len(raw))], pa.binary()
    )
