"""Equal-area hexagonal grid as Spark SQL expressions.

The grid has the nominal cell areas of the H3 system but is not H3: ids
and boundaries differ, so columns are called ``cell_r7`` and so on.

1. Points are projected with the spherical Lambert azimuthal equal-area
   projection (Snyder 1987, USGS PP 1395) about an origin, by default
   134 E, 28 S, with R = 6371007.181 m.
2. At resolution ``res`` the cell area is 4 pi R^2 / (2 + 120 * 7^res) and
   the hexagon edge is s = sqrt(2 A / (3 sqrt 3)); hexagons are pointy-top.
3. Axial coordinates are q = (x sqrt3/3 - y/3) / s and r = (2y/3) / s,
   rounded in cube coordinates (each rounded with floor(v + 0.5), then the
   one that moved most is recomputed from the other two).
4. The id is res * 2^56 + (q + 2^27) * 2^28 + (r + 2^27).
5. The distance in steps is (|dq| + |dr| + |dq + dr|) / 2, null across
   resolutions.

Everything except the ring and cover builders is plain arithmetic, so
Spark compiles it into whole-stage code.
"""

from __future__ import annotations

import math

from plinth.functions.geometry import _v, let, point_in, rings_intersect

EARTH_RADIUS = 6371007.181
ORIGIN_LON = 134.0
ORIGIN_LAT = -28.0
RES_SHIFT = 2**56
AXIS_SHIFT = 2**28
AXIS_OFFSET = 2**27
SQRT3 = math.sqrt(3.0)


def cell_area(res: int) -> float:
    """Nominal cell area in square metres at a resolution."""
    return 4 * math.pi * EARTH_RADIUS**2 / (2 + 120 * 7**res)


def cell_edge(res: int) -> float:
    """Hexagon edge length in metres at a resolution."""
    return math.sqrt(2 * cell_area(res) / (3 * SQRT3))


def check_res(res) -> int:
    if not isinstance(res, int) or isinstance(res, bool) or not 0 <= res <= 15:
        raise ValueError(f"grid resolution must be an integer from 0 to 15, got {res!r}")
    return res


def laea_forward(lon: str, lat: str, lon0: float = ORIGIN_LON, lat0: float = ORIGIN_LAT) -> str:
    """struct<x, y> in metres for lon/lat in degrees (spherical Lambert azimuthal equal-area)."""
    s1, c1 = math.sin(math.radians(lat0)), math.cos(math.radians(lat0))
    trig = (
        f"named_struct('sp', sin(radians({lat})), 'cp', cos(radians({lat})), "
        f"'sl', sin(radians({lon} - {lon0!r}D)), 'cl', cos(radians({lon} - {lon0!r}D)))"
    )

    def body(u):
        k = f"sqrt(2D / (1D + {s1!r}D * {u}.sp + {c1!r}D * {u}.cp * {u}.cl))"
        return let(
            f"named_struct('k', {k}, 'sp', {u}.sp, 'cp', {u}.cp, 'sl', {u}.sl, 'cl', {u}.cl)",
            lambda w: (
                f"named_struct('x', {EARTH_RADIUS!r}D * {w}.k * {w}.cp * {w}.sl, "
                f"'y', {EARTH_RADIUS!r}D * {w}.k * ({c1!r}D * {w}.sp - {s1!r}D * {w}.cp * {w}.cl))"
            ),
        )

    return let(trig, body)


def laea_inverse(x: str, y: str, lon0: float = ORIGIN_LON, lat0: float = ORIGIN_LAT) -> str:
    """struct<x=lon, y=lat> in degrees for projected metres."""
    s1, c1 = math.sin(math.radians(lat0)), math.cos(math.radians(lat0))
    rho = f"hypot({x}, {y})"
    c = f"(2D * asin({rho} / {2 * EARTH_RADIUS!r}D))"
    lat = f"IF({rho} = 0, {lat0!r}D, degrees(asin(cos({c}) * {s1!r}D + {y} * sin({c}) * {c1!r}D / {rho})))"
    lon = (
        f"IF({rho} = 0, {lon0!r}D, {lon0!r}D + degrees(atan2({x} * sin({c}), "
        f"{rho} * {c1!r}D * cos({c}) - {y} * {s1!r}D * sin({c}))))"
    )
    return f"named_struct('x', {lon}, 'y', {lat})"


def axial_round(q: str, r: str) -> str:
    """struct<q:bigint, r:bigint> of the hexagon holding fractional axial (q, r)."""

    def rounded(v):
        return let(
            f"named_struct('rq', floor({v}.q + 0.5D), 'rr', floor({v}.r + 0.5D), "
            f"'rs', floor(-{v}.q - {v}.r + 0.5D), 'q', {v}.q, 'r', {v}.r)",
            lambda w: let(
                f"named_struct('rq', {w}.rq, 'rr', {w}.rr, 'rs', {w}.rs, 'dq', abs({w}.rq - {w}.q), "
                f"'dr', abs({w}.rr - {w}.r), 'ds', abs({w}.rs + {w}.q + {w}.r))",
                lambda d: (
                    f"named_struct("
                    f"'q', CAST(CASE WHEN {d}.dq > {d}.dr AND {d}.dq > {d}.ds THEN -{d}.rr - {d}.rs ELSE {d}.rq END AS BIGINT), "
                    f"'r', CAST(CASE WHEN {d}.dq > {d}.dr AND {d}.dq > {d}.ds THEN {d}.rr "
                    f"WHEN {d}.dr > {d}.ds THEN -{d}.rq - {d}.rs ELSE {d}.rr END AS BIGINT))"
                ),
            ),
        )

    return let(f"named_struct('q', CAST({q} AS DOUBLE), 'r', CAST({r} AS DOUBLE))", rounded)


def _edge(res) -> str:
    """Hexagon edge as SQL: a literal for an int resolution, an expression for a SQL one."""
    return f"{cell_edge(check_res(res))!r}D" if isinstance(res, int) else cell_edge_sql(res)


def encode(res, q: str, r: str) -> str:
    base = f"CAST({res * RES_SHIFT} AS BIGINT)" if isinstance(res, int) else f"shiftleft(CAST({res} AS BIGINT), 56)"
    return f"{base} + ({q} + {AXIS_OFFSET}) * {AXIS_SHIFT} + ({r} + {AXIS_OFFSET})"


def cell_of_xy(x: str, y: str, res) -> str:
    """Cell id for a point already in the grid's projected plane; null for a null point.

    ``res`` is an int (checked, folded into literals) or SQL text.
    """
    s = _edge(res)

    def body(p):
        q = f"({p}.x * {SQRT3 / 3!r}D - {p}.y / 3D) / {s}"
        r = f"(2D * {p}.y / 3D) / {s}"
        return let(axial_round(q, r), lambda a: encode(res, f"{a}.q", f"{a}.r"))

    return let(f"named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE))",
               lambda p: f"IF({p}.x IS NULL OR {p}.y IS NULL, CAST(NULL AS BIGINT), {body(p)})")


def cell_of(lon: str, lat: str, res: int) -> str:
    """Cell id of the hexagon holding (lon, lat) at a resolution; null for a null point."""
    return let(f"named_struct('lon', CAST({lon} AS DOUBLE), 'lat', CAST({lat} AS DOUBLE))",
               lambda u: f"IF({u}.lon IS NULL OR {u}.lat IS NULL, CAST(NULL AS BIGINT), "
                         f"{let(laea_forward(f'{u}.lon', f'{u}.lat'), lambda p: cell_of_xy(f'{p}.x', f'{p}.y', res))})")


def cell_column(lon, lat, res: int):
    """Cell id of (lon, lat) as a plain Column expression, for DataFrame code.

    Same arithmetic, in the same order, as :func:`cell_of`, but without
    lambda bindings: repeated subexpressions are left in the tree, and
    whole-stage code generation evaluates each of them once per row
    (common subexpression elimination), so the whole formula compiles to
    straight-line code.  ``lon`` and ``lat`` should be column references.
    """
    from pyspark.sql import functions as F

    res = check_res(res)
    s = F.lit(cell_edge(res))
    s1, c1 = math.sin(math.radians(ORIGIN_LAT)), math.cos(math.radians(ORIGIN_LAT))
    lon, lat = lon.cast("double"), lat.cast("double")
    sp, cp = F.sin(F.radians(lat)), F.cos(F.radians(lat))
    sl, cl = F.sin(F.radians(lon - F.lit(ORIGIN_LON))), F.cos(F.radians(lon - F.lit(ORIGIN_LON)))
    k = F.sqrt(F.lit(2.0) / (F.lit(1.0) + F.lit(s1) * sp + F.lit(c1) * cp * cl))
    x = F.lit(EARTH_RADIUS) * k * cp * sl
    y = F.lit(EARTH_RADIUS) * k * (F.lit(c1) * sp - F.lit(s1) * cp * cl)
    q = (x * F.lit(SQRT3 / 3) - y / F.lit(3.0)) / s
    r = (F.lit(2.0) * y / F.lit(3.0)) / s
    rq, rr, rs = F.floor(q + F.lit(0.5)), F.floor(r + F.lit(0.5)), F.floor(-q - r + F.lit(0.5))
    dq, dr, ds = F.abs(rq - q), F.abs(rr - r), F.abs(rs + q + r)
    # Branch-free choice of the coordinate to recompute (0/1 flags), so every
    # subexpression is evaluated unconditionally and code generation can
    # share it instead of repeating it in each branch.
    q_moved = (dq > dr).cast("bigint") * (dq > ds).cast("bigint")
    r_moved = (F.lit(1) - q_moved) * (dr > ds).cast("bigint")
    qi = rq + q_moved * (-rr - rs - rq)
    ri = rr + r_moved * (-rq - rs - rr)
    return F.lit(res * RES_SHIFT).cast("bigint") + (qi + F.lit(AXIS_OFFSET)) * F.lit(AXIS_SHIFT) + (ri + F.lit(AXIS_OFFSET))


def cell_res(cell: str) -> str:
    return f"shiftright({cell}, 56)"


def cell_q(cell: str) -> str:
    return f"(shiftright({cell}, 28) & {AXIS_SHIFT - 1}) - {AXIS_OFFSET}"


def cell_r(cell: str) -> str:
    return f"({cell} & {AXIS_SHIFT - 1}) - {AXIS_OFFSET}"


def cell_edge_sql(res: str) -> str:
    """Hexagon edge in metres for a resolution held in a column."""
    return (
        f"sqrt(2D * (4D * pi() * {EARTH_RADIUS!r}D * {EARTH_RADIUS!r}D / (2D + 120D * pow(7D, {res}))) "
        f"/ (3D * sqrt(3D)))"
    )


def cell_center_xy(cell: str) -> str:
    """Centre of a cell in the projected plane."""
    s = cell_edge_sql(cell_res(cell))
    q, r = cell_q(cell), cell_r(cell)
    return (
        f"named_struct('x', {s} * ({SQRT3!r}D * ({q}) + {SQRT3 / 2!r}D * ({r})), "
        f"'y', {s} * 1.5D * ({r}))"
    )


def cell_distance(a: str, b: str) -> str:
    """Grid steps between two cells; null when either is null or resolutions differ."""
    dq = f"({cell_q(a)} - ({cell_q(b)}))"
    dr = f"({cell_r(a)} - ({cell_r(b)}))"
    return (
        f"IF({a} IS NULL OR {b} IS NULL OR {cell_res(a)} != {cell_res(b)}, CAST(NULL AS BIGINT), "
        f"CAST((abs({dq}) + abs({dr}) + abs({dq} + {dr})) / 2 AS BIGINT))"
    )


def cell_ring(cell: str, k: str) -> str:
    """array<struct<cell, steps>> of every cell within k steps of ``cell`` (itself at 0)."""
    dq, dr = _v("dq"), _v("dr")
    res = cell_res(cell)
    q, r = cell_q(cell), cell_r(cell)
    return (
        f"flatten(transform(sequence(-{k}, {k}), {dq} -> transform("
        f"sequence(greatest(-{k}, -{dq} - {k}), least({k}, -{dq} + {k})), {dr} -> named_struct("
        f"'cell', shiftleft(CAST({res} AS BIGINT), 56) + ({q} + {dq} + {AXIS_OFFSET}) * {AXIS_SHIFT} "
        f"+ ({r} + {dr} + {AXIS_OFFSET}), "
        f"'steps', CAST((abs({dq}) + abs({dr}) + abs({dq} + {dr})) / 2 AS INT)))))"
    )


def neighbours(cell: str) -> str:
    """The six cells one step away."""
    res = cell_res(cell)
    q, r = cell_q(cell), cell_r(cell)
    dirs = [(1, 0), (1, -1), (0, -1), (-1, 0), (-1, 1), (0, 1)]
    items = ", ".join(
        f"shiftleft(CAST({res} AS BIGINT), 56) + ({q} + {dq} + {AXIS_OFFSET}) * {AXIS_SHIFT} + ({r} + {dr} + {AXIS_OFFSET})"
        for dq, dr in dirs
    )
    return f"array({items})"


def cell_corners_xy(cell: str) -> str:
    """array<struct<x, y>> of the six corners in the projected plane, counter-clockwise from 30 degrees."""
    c = cell_center_xy(cell)
    s = cell_edge_sql(cell_res(cell))
    k = _v("k")
    return (
        f"transform(sequence(0, 5), {k} -> named_struct("
        f"'x', {c}.x + {s} * cos(radians(30D + 60D * {k})), "
        f"'y', {c}.y + {s} * sin(radians(30D + 60D * {k}))))"
    )


def cell_corners_lonlat(cell: str) -> str:
    """array<struct<x=lon, y=lat>> of the six corners mapped back through the inverse projection."""
    p = _v("p")
    return f"transform({cell_corners_xy(cell)}, {p} -> {laea_inverse(f'{p}.x', f'{p}.y')})"


def cell_polygon(cell: str) -> str:
    """GEOM polygon of a cell in lon/lat (closed ring of its six corners)."""
    pts = cell_corners_lonlat(cell)
    return (
        f"IF({cell} IS NULL, NULL, named_struct('kind', 'polygon', "
        f"'parts', array(array(concat({pts}, slice({pts}, 1, 1))))))"
    )


def project_rings(rings: str) -> str:
    """Ring list in lon/lat -> ring list in the grid plane."""
    r, p = _v("r"), _v("p")
    return f"transform({rings}, {r} -> transform({r}, {p} -> {laea_forward(f'{p}.x', f'{p}.y')}))"


def cover_candidates(rings_xy: str, res) -> str:
    """Cells whose hexagon may meet a polygon (ring list in the grid plane): its box, grown by two cells."""
    s = _edge(res)
    p, qq, rr = _v("p"), _v("q"), _v("r")
    pts = f"flatten({rings_xy})"
    xmin = f"array_min(transform({pts}, {p} -> {p}.x))"
    xmax = f"array_max(transform({pts}, {p} -> {p}.x))"
    ymin = f"array_min(transform({pts}, {p} -> {p}.y))"
    ymax = f"array_max(transform({pts}, {p} -> {p}.y))"
    rlo = f"CAST(floor(2D * {ymin} / 3D / {s}) - 2 AS BIGINT)"
    rhi = f"CAST(ceil(2D * {ymax} / 3D / {s}) + 2 AS BIGINT)"
    qlo = f"CAST(floor(({xmin} * {SQRT3 / 3!r}D - {ymax} / 3D) / {s}) - 2 AS BIGINT)"
    qhi = f"CAST(ceil(({xmax} * {SQRT3 / 3!r}D - {ymin} / 3D) / {s}) + 2 AS BIGINT)"
    return (
        f"flatten(transform(sequence({rlo}, {rhi}), {rr} -> transform(sequence({qlo}, {qhi}), {qq} -> "
        f"{encode(res, qq, rr)})))"
    )


def cell_meets_polygon(cell: str, rings_xy: str) -> str:
    """The closed hexagon of ``cell`` shares a point with a polygon given in the grid plane."""
    pts = cell_corners_xy(cell)
    hexagon = f"array(concat({pts}, slice({pts}, 1, 1)))"
    return rings_intersect(hexagon, rings_xy)


def cell_centre_in_polygon(cell: str, rings_xy: str) -> str:
    c = cell_center_xy(cell)
    return point_in(f"{c}.x", f"{c}.y", rings_xy, closed=False)
