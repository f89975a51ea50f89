"""Geometry as Spark SQL expressions over the nested ``GEOM`` struct.

Every builder takes SQL text for its inputs and returns SQL text, so one
formula serves ``F.expr`` in DataFrame code and the SQL functions that
:mod:`plinth.functions.sql_functions` registers.  Nothing here calls
Python per row: the work runs in the JVM as higher-order functions
(``transform``, ``aggregate``, ``exists``, ``forall``).

Conventions
-----------
* A *ring list* is ``array<array<struct<x,y>>>``; ``flatten(g.parts)``
  gives one for a geometry.  Rings are closed (last point = first).
* Point-in-polygon uses the even-odd rule over all rings, so holes are
  outside and the parts of a multipolygon add.
* Lambda variables get unique names, because the builders nest.
"""

from __future__ import annotations

import itertools
import math

_ids = itertools.count()


def fresh_name(prefix: str = "v") -> str:
    """A fresh lambda variable name."""
    return f"{prefix}{next(_ids)}"


_v = fresh_name


def let(value: str, body) -> str:
    """Bind ``value`` once and use it in ``body`` (a function of the bound name).

    Spark SQL has no let; a one-element ``transform`` evaluates the value a
    single time, where repeating its text would make Catalyst build (and
    evaluate) the same subtree many times over.
    """
    name = _v("b")
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def rings_of(g: str) -> str:
    """Ring list of a GEOM (shells and holes of all parts)."""
    return f"flatten({g}.parts)"


def edge_index(r: str) -> str:
    """0-based indices i of the edges (r[i], r[i+1]) of a ring; empty below two points."""
    return f"slice(sequence(0, greatest(size({r}) - 2, 0)), 1, greatest(size({r}) - 1, 0))"


def num_vertices(g: str) -> str:
    return f"aggregate({rings_of(g)}, 0, (a, r) -> a + size(r))"


# --------------------------------------------------------------------------
# Area and centroid (planar, in the coordinates the geometry is held in)
# --------------------------------------------------------------------------

def _ring_sums(r: str) -> str:
    """Twice the signed area and the first moments of a ring, taken about its first vertex.

    Subtracting the first vertex keeps the cross products small, which
    matters for footprints of a few metres held in degrees.
    """
    i, e, a = _v("i"), _v("e"), _v("a")
    x0, y0 = f"{r}[0].x", f"{r}[0].y"
    xi, yi = f"({r}[{i}].x - {x0})", f"({r}[{i}].y - {y0})"
    xj, yj = f"({r}[{i} + 1].x - {x0})", f"({r}[{i} + 1].y - {y0})"
    edges = (
        f"transform({edge_index(r)}, {i} -> named_struct("
        f"'c', {xi} * {yj} - {xj} * {yi}, 'sx', {xi} + {xj}, 'sy', {yi} + {yj}))"
    )
    zero = "named_struct('a2', 0D, 'mx', 0D, 'my', 0D)"
    return (
        f"IF(size({r}) < 3, {zero}, aggregate({edges}, {zero}, ({a}, {e}) -> named_struct("
        f"'a2', {a}.a2 + {e}.c, 'mx', {a}.mx + {e}.sx * {e}.c, 'my', {a}.my + {e}.sy * {e}.c)))"
    )


def ring_terms(g: str) -> str:
    """Per ring of a GEOM: sign (+1 shell, -1 hole), first vertex and its area sums."""
    p, r, k = _v("p"), _v("r"), _v("k")
    return (
        f"flatten(transform({g}.parts, {p} -> transform({p}, ({r}, {k}) -> named_struct("
        f"'s', IF({k} = 0, 1D, -1D), "
        f"'x0', coalesce(try_element_at({r}, 1).x, 0D), "
        f"'y0', coalesce(try_element_at({r}, 1).y, 0D), "
        f"'t', {_ring_sums(r)}))))"
    )


def area_moments(g: str) -> str:
    """struct(w, x, y): signed planar area (shells minus holes) and its first moments."""
    t, a = _v("t"), _v("a")
    zero = "named_struct('w', 0D, 'x', 0D, 'y', 0D)"
    w = f"{t}.s * abs({t}.t.a2) / 2"
    sg = f"{t}.s * signum({t}.t.a2)"
    return (
        f"aggregate({ring_terms(g)}, {zero}, ({a}, {t}) -> named_struct("
        f"'w', {a}.w + {w}, "
        f"'x', {a}.x + {sg} * {t}.t.mx / 6 + {w} * {t}.x0, "
        f"'y', {a}.y + {sg} * {t}.t.my / 6 + {w} * {t}.y0))"
    )


def first_vertex(g: str) -> str:
    return f"try_element_at(flatten({rings_of(g)}), 1)"


def planar_area(g: str) -> str:
    """Area of a GEOM in its own coordinates; null for null geometry, 0 when empty."""
    return f"IF({g} IS NULL, CAST(NULL AS DOUBLE), abs({area_moments(g)}.w))"


def centroid_from_moments(g: str, m: str) -> str:
    """Area-weighted centroid from precomputed moments ``m`` (see :func:`area_moments`).

    Null for null or vertex-less geometry; the first vertex when the area is zero.
    """
    fv = first_vertex(g)
    return (
        f"CASE WHEN {g} IS NULL OR {fv} IS NULL THEN CAST(NULL AS struct<x:double,y:double>) "
        f"WHEN {m}.w != 0 THEN named_struct('x', {m}.x / {m}.w, 'y', {m}.y / {m}.w) "
        f"ELSE named_struct('x', {fv}.x, 'y', {fv}.y) END"
    )


def centroid(g: str) -> str:
    return let(area_moments(g), lambda m: centroid_from_moments(g, m))


def vertex_bounds(g: str) -> str:
    """struct(xmin, ymin, xmax, ymax) of all vertices; fields null when there are none."""
    pts = f"flatten({rings_of(g)})"
    return (
        f"named_struct('xmin', array_min(transform({pts}, q -> q.x)), "
        f"'ymin', array_min(transform({pts}, q -> q.y)), "
        f"'xmax', array_max(transform({pts}, q -> q.x)), "
        f"'ymax', array_max(transform({pts}, q -> q.y)))"
    )


# --------------------------------------------------------------------------
# Constructors
# --------------------------------------------------------------------------

def point_geom(x: str, y: str) -> str:
    return (
        f"IF({x} IS NULL OR {y} IS NULL, NULL, named_struct('kind', 'point', "
        f"'parts', array(array(array(named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE)))))))"
    )


def envelope_geom(xmin: str, ymin: str, xmax: str, ymax: str) -> str:
    """Rectangle polygon, anticlockwise from (xmin, ymin)."""
    def pt(x, y):
        return f"named_struct('x', CAST({x} AS DOUBLE), 'y', CAST({y} AS DOUBLE))"

    ring = ", ".join(
        [pt(xmin, ymin), pt(xmax, ymin), pt(xmax, ymax), pt(xmin, ymax), pt(xmin, ymin)]
    )
    return f"named_struct('kind', 'polygon', 'parts', array(array(array({ring}))))"


def geom_literal(kind: str, parts) -> str:
    """SQL literal for a GEOM given as nested Python lists of (x, y)."""
    def pt(p):
        return f"named_struct('x', {float(p[0])!r}D, 'y', {float(p[1])!r}D)"

    def ring(r):
        return "array(" + ", ".join(pt(p) for p in r) + ")"

    def part(pr):
        return "array(" + ", ".join(ring(r) for r in pr) + ")"

    body = ", ".join(part(pr) for pr in parts)
    parts_sql = (
        f"array({body})" if parts else "CAST(array() AS array<array<array<struct<x:double,y:double>>>>)"
    )
    return f"named_struct('kind', '{kind}', 'parts', {parts_sql})"


# --------------------------------------------------------------------------
# Predicates (closed sets, planar, straight edges)
# --------------------------------------------------------------------------

def _orient(ax, ay, bx, by, cx, cy) -> str:
    return f"signum(({bx} - {ax}) * ({cy} - {ay}) - ({by} - {ay}) * ({cx} - {ax}))"


def segments_meet(a: str, b: str, c: str, d: str) -> str:
    """Closed segments ab and cd share a point (a..d are struct<x,y> expressions)."""
    o1 = _orient(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", f"{c}.x", f"{c}.y")
    o2 = _orient(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", f"{d}.x", f"{d}.y")
    o3 = _orient(f"{c}.x", f"{c}.y", f"{d}.x", f"{d}.y", f"{a}.x", f"{a}.y")
    o4 = _orient(f"{c}.x", f"{c}.y", f"{d}.x", f"{d}.y", f"{b}.x", f"{b}.y")
    box = (
        f"least({a}.x, {b}.x) <= greatest({c}.x, {d}.x) AND least({c}.x, {d}.x) <= greatest({a}.x, {b}.x) "
        f"AND least({a}.y, {b}.y) <= greatest({c}.y, {d}.y) AND least({c}.y, {d}.y) <= greatest({a}.y, {b}.y)"
    )
    return f"({box} AND {o1} * {o2} <= 0 AND {o3} * {o4} <= 0)"


def point_location(px: str, py: str, rings: str) -> str:
    """2 when (px, py) is interior to the polygon given by a ring list, 1 on its boundary, 0 outside."""
    r, i, r2, j, a = _v("r"), _v("i"), _v("r"), _v("j"), _v("a")
    on_edge = (
        f"exists({rings}, {r} -> exists({edge_index(r)}, {i} -> "
        f"({r}[{i} + 1].x - {r}[{i}].x) * ({py} - {r}[{i}].y) - ({r}[{i} + 1].y - {r}[{i}].y) * ({px} - {r}[{i}].x) = 0 "
        f"AND {px} BETWEEN least({r}[{i}].x, {r}[{i} + 1].x) AND greatest({r}[{i}].x, {r}[{i} + 1].x) "
        f"AND {py} BETWEEN least({r}[{i}].y, {r}[{i} + 1].y) AND greatest({r}[{i}].y, {r}[{i} + 1].y)))"
    )
    crossings = (
        f"aggregate({rings}, 0, ({a}, {r2}) -> {a} + size(filter({edge_index(r2)}, {j} -> "
        f"({r2}[{j}].y > {py}) != ({r2}[{j} + 1].y > {py}) AND "
        f"{px} < ({r2}[{j} + 1].x - {r2}[{j}].x) * ({py} - {r2}[{j}].y) / ({r2}[{j} + 1].y - {r2}[{j}].y) + {r2}[{j}].x)))"
    )
    return f"(CASE WHEN {on_edge} THEN 1 WHEN {crossings} % 2 = 1 THEN 2 ELSE 0 END)"


def point_in(px: str, py: str, rings: str, closed: bool = True) -> str:
    loc = point_location(px, py, rings)
    return f"({loc} >= 1)" if closed else f"({loc} = 2)"


def rings_intersect(ra: str, rb: str) -> str:
    """Two polygons, as ring lists, share at least one point (closed sets, holes outside).

    Either an edge of one meets an edge of the other, or, when no edges
    meet, a ring of one lies inside the other; testing one vertex per ring
    decides that case.
    """
    r1, i, r2, j, r3, r4 = _v("r"), _v("i"), _v("r"), _v("j"), _v("r"), _v("r")
    edges = (
        f"exists({ra}, {r1} -> exists({edge_index(r1)}, {i} -> exists({rb}, {r2} -> "
        f"exists({edge_index(r2)}, {j} -> "
        f"{segments_meet(f'{r1}[{i}]', f'{r1}[{i} + 1]', f'{r2}[{j}]', f'{r2}[{j} + 1]')}))))"
    )
    a_in_b = (
        f"exists({ra}, {r3} -> size({r3}) > 0 AND "
        f"{point_in(f'{r3}[0].x', f'{r3}[0].y', rb)})"
    )
    b_in_a = (
        f"exists({rb}, {r4} -> size({r4}) > 0 AND "
        f"{point_in(f'{r4}[0].x', f'{r4}[0].y', ra)})"
    )
    return f"({edges} OR {a_in_b} OR {b_in_a})"


def intersects(a: str, b: str) -> str:
    """ST_Intersects for two GEOMs; null in, null out; empty geometry never intersects."""
    return (
        f"IF({a} IS NULL OR {b} IS NULL, NULL, "
        f"{rings_intersect(rings_of(a), rings_of(b))})"
    )


def covers_box(g: str, box: str) -> str:
    """GEOM ``g`` covers a box (struct xmin, xmax, ymin, ymax): no edge meets the box, and its centre lies inside."""
    r, i, rings = _v("r"), _v("i"), rings_of(g)
    a, b = f"{r}[{i}]", f"{r}[{i} + 1]"
    corners = " + ".join(_orient(f"{a}.x", f"{a}.y", f"{b}.x", f"{b}.y", f"{box}.{x}", f"{box}.{y}") for x in ("xmin", "xmax") for y in ("ymin", "ymax"))
    apart = (
        f"greatest({a}.x, {b}.x) < {box}.xmin OR least({a}.x, {b}.x) > {box}.xmax "
        f"OR greatest({a}.y, {b}.y) < {box}.ymin OR least({a}.y, {b}.y) > {box}.ymax OR abs({corners}) = 4"
    )
    centre = point_in(f"({box}.xmin + {box}.xmax) / 2", f"({box}.ymin + {box}.ymax) / 2", rings, False)
    return f"(forall({rings}, {r} -> forall({edge_index(r)}, {i} -> {apart})) AND {centre})"


def _edge_split_params(a: str, b: str, zr: str) -> str:
    """Sorted parameters t in [0, 1] where segment ab meets the edges of ring list ``zr``."""
    r, j, q = _v("r"), _v("j"), _v("q")
    c, d = f"{r}[{j}]", f"{r}[{j} + 1]"
    den = f"(({b}.x - {a}.x) * ({d}.y - {c}.y) - ({b}.y - {a}.y) * ({d}.x - {c}.x))"
    num = f"(({c}.x - {a}.x) * ({d}.y - {c}.y) - ({c}.y - {a}.y) * ({d}.x - {c}.x))"
    len2 = f"(({b}.x - {a}.x) * ({b}.x - {a}.x) + ({b}.y - {a}.y) * ({b}.y - {a}.y))"
    proj_c = f"((({c}.x - {a}.x) * ({b}.x - {a}.x) + ({c}.y - {a}.y) * ({b}.y - {a}.y)) / {len2})"
    proj_d = f"((({d}.x - {a}.x) * ({b}.x - {a}.x) + ({d}.y - {a}.y) * ({b}.y - {a}.y)) / {len2})"
    per_edge = (
        f"IF(NOT {segments_meet(a, b, c, d)} OR {len2} = 0, array(), "
        f"IF({den} != 0, array({num} / {den}), array({proj_c}, {proj_d})))"
    )
    ts = f"flatten(flatten(transform({zr}, {r} -> transform({edge_index(r)}, {j} -> {per_edge}))))"
    return (
        f"array_sort(array_distinct(concat(array(0D, 1D), "
        f"transform({ts}, {q} -> least(greatest({q}, 0D), 1D)))))"
    )


def _segment_inside(a: str, b: str, zr: str, closed: bool) -> str:
    """Every piece of segment ab, split where it meets ring list zr, lies in the polygon zr."""
    ts, k = _v("ts"), _v("k")
    split = _edge_split_params(a, b, zr)
    mid = f"(({ts}[{k}] + {ts}[{k} + 1]) / 2)"
    mx = f"({a}.x + {mid} * ({b}.x - {a}.x))"
    my = f"({a}.y + {mid} * ({b}.y - {a}.y))"
    # Bind the split parameters once through a one-element transform.
    return (
        f"forall(array({split}), {ts} -> forall(slice(sequence(0, greatest(size({ts}) - 2, 0)), 1, "
        f"greatest(size({ts}) - 1, 0)), {k} -> {point_in(mx, my, zr, closed)}))"
    )


def _segment_enters(a: str, b: str, zr: str) -> str:
    """Some piece of segment ab, split where it meets ring list zr, lies strictly inside zr."""
    ts, k = _v("ts"), _v("k")
    split = _edge_split_params(a, b, zr)
    mid = f"(({ts}[{k}] + {ts}[{k} + 1]) / 2)"
    mx = f"({a}.x + {mid} * ({b}.x - {a}.x))"
    my = f"({a}.y + {mid} * ({b}.y - {a}.y))"
    return (
        f"exists(array({split}), {ts} -> exists(slice(sequence(0, greatest(size({ts}) - 2, 0)), 1, "
        f"greatest(size({ts}) - 1, 0)), {k} -> {point_in(mx, my, zr, False)}))"
    )


def contains(z: str, a: str) -> str:
    """ST_Contains(z, a): ``a`` has positive area and no point outside the closed polygon ``z``.

    Checks that every vertex of ``a`` lies in ``z``, that every edge of ``a``
    stays in ``z`` between the points where it meets z's boundary, and that
    no hole of ``z`` reaches into the interior of ``a``.
    """
    zr, ar = rings_of(z), rings_of(a)
    r1, p1, r2, i, p, h, r3, j, q = (_v(n) for n in "rpriphrjq")
    verts = f"forall({ar}, {r1} -> forall({r1}, {p1} -> {point_in(f'{p1}.x', f'{p1}.y', zr)}))"
    edges = (
        f"forall({ar}, {r2} -> forall({edge_index(r2)}, {i} -> "
        f"{_segment_inside(f'{r2}[{i}]', f'{r2}[{i} + 1]', zr, True)}))"
    )
    holes_z = f"flatten(transform({z}.parts, {p} -> slice({p}, 2, greatest(size({p}) - 1, 0))))"
    holes = (
        f"NOT exists({holes_z}, {h} -> exists({h}, {q} -> {point_in(f'{q}.x', f'{q}.y', ar, False)}) "
        f"OR exists(array({h}), {r3} -> exists({edge_index(r3)}, {j} -> "
        f"{_segment_enters(f'{r3}[{j}]', f'{r3}[{j} + 1]', ar)})))"
    )
    positive = f"abs({area_moments(a)}.w) > 0"
    return (
        f"IF({z} IS NULL OR {a} IS NULL, NULL, "
        f"{first_vertex(a)} IS NOT NULL AND {positive} AND {verts} AND {edges} AND {holes})"
    )


def point_in_geom(px: str, py: str, g: str, closed: bool = True) -> str:
    """Point (px, py) inside GEOM g: closed includes the boundary, strict excludes it."""
    return f"IF({px} IS NULL OR {py} IS NULL OR {g} IS NULL, NULL, {point_in(px, py, rings_of(g), closed)})"


# --------------------------------------------------------------------------
# Transverse Mercator (UTM) on WGS84, fourth-order Krueger series
# --------------------------------------------------------------------------

WGS84_A = 6378137.0
WGS84_F = 1 / 298.257223563
UTM_K0 = 0.9996
UTM_FALSE_EASTING = 500000.0
UTM_FALSE_NORTHING_SOUTH = 10000000.0

_N = WGS84_F / (2 - WGS84_F)
_RECT_A = WGS84_A / (1 + _N) * (1 + _N**2 / 4 + _N**4 / 64)
_ECC = 2 * math.sqrt(_N) / (1 + _N)
_ALPHA = (
    _N / 2 - 2 * _N**2 / 3 + 5 * _N**3 / 16 + 41 * _N**4 / 180,
    13 * _N**2 / 48 - 3 * _N**3 / 5 + 557 * _N**4 / 1440,
    61 * _N**3 / 240 - 103 * _N**4 / 140,
    49561 * _N**4 / 161280,
)


def utm_zone_of(lon: str) -> str:
    return f"CAST(floor(({lon} + 180) / 6) + 1 AS INT)"


def utm_epsg_of(lon: str, lat: str) -> str:
    """EPSG code of the UTM zone holding (lon, lat): 327xx south of the equator, else 326xx."""
    return f"IF({lon} IS NULL OR {lat} IS NULL, NULL, IF({lat} < 0, 32700, 32600) + {utm_zone_of(lon)})"


def utm_params(epsg: str) -> str:
    """struct(lon0 degrees, fn metres) for an EPSG code of the 326xx/327xx families."""
    return (
        f"named_struct('lon0', CAST(6 * ({epsg} % 100) - 183 AS DOUBLE), "
        f"'fn', IF({epsg} >= 32700, {UTM_FALSE_NORTHING_SOUTH!r}D, 0D))"
    )


def project_points(pts: str, lon0: str, fn: str) -> str:
    """transform an array<struct<x=lon, y=lat>> to UTM easting/northing in metres."""
    p, u, w = _v("p"), _v("u"), _v("w")
    stage1 = (
        f"transform({pts}, {p} -> named_struct("
        f"'t', sinh(atanh(sin(radians({p}.y))) - {_ECC!r}D * atanh({_ECC!r}D * sin(radians({p}.y)))), "
        f"'l', radians({p}.x - {lon0})))"
    )
    stage2 = (
        f"transform({stage1}, {u} -> named_struct("
        f"'xi', atan2({u}.t, cos({u}.l)), 'eta', atanh(sin({u}.l) / sqrt(1 + {u}.t * {u}.t))))"
    )
    ka = UTM_K0 * _RECT_A
    e_terms = " + ".join(
        f"{al!r}D * cos({2 * (j + 1)} * {w}.xi) * sinh({2 * (j + 1)} * {w}.eta)" for j, al in enumerate(_ALPHA)
    )
    n_terms = " + ".join(
        f"{al!r}D * sin({2 * (j + 1)} * {w}.xi) * cosh({2 * (j + 1)} * {w}.eta)" for j, al in enumerate(_ALPHA)
    )
    return (
        f"transform({stage2}, {w} -> named_struct("
        f"'x', {UTM_FALSE_EASTING!r}D + {ka!r}D * ({w}.eta + {e_terms}), "
        f"'y', {fn} + {ka!r}D * ({w}.xi + {n_terms})))"
    )


def project_geom(g: str, lon0: str, fn: str) -> str:
    """GEOM in lon/lat -> GEOM in UTM metres (same parts, rings and vertex order)."""
    p, r = _v("p"), _v("r")
    return (
        f"IF({g} IS NULL, NULL, named_struct('kind', {g}.kind, 'parts', "
        f"transform({g}.parts, {p} -> transform({p}, {r} -> {project_points(r, lon0, fn)}))))"
    )


def project_point(x: str, y: str, lon0: str, fn: str) -> str:
    """One lon/lat point -> struct<x, y> in UTM metres."""
    one = f"array(named_struct('x', {x}, 'y', {y}))"
    return f"element_at({project_points(one, lon0, fn)}, 1)"


def point_segment_distance(px: str, py: str, a: str, b: str) -> str:
    """Planar distance from a point to the closed segment ab."""
    dx, dy = f"({b}.x - {a}.x)", f"({b}.y - {a}.y)"
    len2 = f"({dx} * {dx} + {dy} * {dy})"
    t = f"IF({len2} = 0, 0D, least(greatest((({px} - {a}.x) * {dx} + ({py} - {a}.y) * {dy}) / {len2}, 0D), 1D))"
    return f"hypot({px} - ({a}.x + {t} * {dx}), {py} - ({a}.y + {t} * {dy}))"


def point_polygon_distance(px: str, py: str, rings: str) -> str:
    """Distance from a point to a polygon given as a ring list; 0 inside or on its boundary."""
    r, i = _v("r"), _v("i")
    edges = (
        f"array_min(flatten(transform({rings}, {r} -> transform({edge_index(r)}, {i} -> "
        f"{point_segment_distance(px, py, f'{r}[{i}]', f'{r}[{i} + 1]')}))))"
    )
    return f"IF({point_in(px, py, rings)}, 0D, {edges})"


def interiors_overlap(a: str, b: str) -> str:
    """The interiors of two polygons share a point (their common part has positive area).

    True when a piece of an edge of one, split where it meets the other's
    boundary, runs strictly inside the other, or when the centroid of one
    lies strictly inside both (polygons with the same boundary).
    """
    ra, rb = rings_of(a), rings_of(b)
    r1, i, r2, j = _v("r"), _v("i"), _v("r"), _v("j")
    a_enters = (
        f"exists({ra}, {r1} -> exists({edge_index(r1)}, {i} -> "
        f"{_segment_enters(f'{r1}[{i}]', f'{r1}[{i} + 1]', rb)}))"
    )
    b_enters = (
        f"exists({rb}, {r2} -> exists({edge_index(r2)}, {j} -> "
        f"{_segment_enters(f'{r2}[{j}]', f'{r2}[{j} + 1]', ra)}))"
    )
    same = let(
        centroid(a),
        lambda c: f"({c} IS NOT NULL AND {point_in(f'{c}.x', f'{c}.y', ra, False)} "
        f"AND {point_in(f'{c}.x', f'{c}.y', rb, False)})",
    )
    return f"IF({a} IS NULL OR {b} IS NULL, NULL, {a_enters} OR {b_enters} OR {same})"


def is_box(g: str, box: str) -> str:
    """The polygon is exactly its bounding box: one part, one ring of five points on the box corners, box area."""
    p = fresh_name("p")
    ring = f"{g}.parts[0][0]"
    return (
        f"({g} IS NOT NULL AND size({g}.parts) = 1 AND size({g}.parts[0]) = 1 AND size({ring}) = 5 "
        f"AND forall({ring}, {p} -> ({p}.x = {box}.xmin OR {p}.x = {box}.xmax) AND ({p}.y = {box}.ymin OR {p}.y = {box}.ymax)) "
        f"AND {planar_area(g)} = ({box}.xmax - {box}.xmin) * ({box}.ymax - {box}.ymin))"
    )
