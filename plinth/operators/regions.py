"""Footprints against regions: city cuts, box joins and exact zone joins.

Candidate pairs come from an equi-join on square tiles of the lon/lat
plane (Patel and DeWitt's partition-based spatial-merge join): each side
is exploded to the tiles its box covers, and a pair is kept only in the
tile that holds the lower-left corner of the two boxes' overlap (Dittrich
and Seeger's reference-point rule), so no ``distinct`` is needed.  Tiles
come in levels of growing size and a box is stored on the level of its own
size, so even a corrupt one around the whole globe takes a handful of tiles.  The
region side is broadcast when its tile table has a checked, bounded row
count; then the footprint side is never shuffled and a hot tile costs
nothing extra.  Beyond that bound both sides shuffle on the tile, with
the footprint side salted so one dense tile is split over many tasks.
"""

from __future__ import annotations

from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.functions import geometry as G
from plinth.functions.wkb import decode_wkb
from plinth.operators.shapes import GEOM, with_geom
from plinth.sources import storage
from plinth.sources import tables as T

# Row bound for broadcasting a region-tile table (rows are a few hundred bytes).
BROADCAST_TILE_ROWS = 2_000_000
# Salt buckets for the shuffled fallback, so one tile's footprints spread over this many tasks.
SALT_BUCKETS = 32
DEFAULT_TILE_DEG = 0.05


# Row bound for broadcasting a small dimension table (registry, zones, per-city parameters).
BROADCAST_DIM_ROWS = 100_000


def broadcast_checked(df: DataFrame, max_rows: int = BROADCAST_DIM_ROWS) -> DataFrame:
    """Broadcast ``df`` only after counting it under a bound; otherwise leave the join to the planner."""
    return F.broadcast(df) if df.count() <= max_rows else df


def city_box(spark, data_dir: str, city: str) -> tuple[str, tuple[float, float, float, float]]:
    """Registry lookup of one city (name normalised); raises listing the known cities."""
    key = T.normalise_city(city)
    reg = T.cities(spark, data_dir)
    rows = reg.filter(F.col("city") == F.lit(key)).select("city", "min_lon", "min_lat", "max_lon", "max_lat").take(2)
    if not rows:
        # The registry is a small dimension table (one row per city).
        known = sorted(r["city"] for r in reg.select("city").collect())
        raise ValueError(f"unknown city {city!r}; known cities: {', '.join(known)}")
    r = rows[0]
    return r["city"], (r["min_lon"], r["min_lat"], r["max_lon"], r["max_lat"])


def city_cut(spark, data_dir: str, city: str) -> DataFrame:
    """Footprints rows whose published bbox overlaps the city box (closed); nothing is clipped.

    The box test is on literal bounds, so it reaches the Parquet scan as
    pushed filters on the nested bbox fields.
    """
    _, (x0, y0, x1, y1) = city_box(spark, data_dir, city)
    return T.footprints(spark, data_dir).filter(T.box_filter(x0, y0, x1, y1))


# Every level of tiles has sides this many times as long as the one below.
LEVEL_FACTOR = 8
# A box goes to the lowest level where it is at most this many tiles wide and high.  Regions are
# few, so they may take many tiles; footprints take one to four unless they are corrupt.
FOOTPRINT_SPAN = 4
REGION_SPAN = 64
# Coordinates beyond this (degrees) count as lying here when tiles are chosen.
_FAR = 400.0


def _level_count(tile: float) -> int:
    return 1 + next(n for n in range(64) if tile * LEVEL_FACTOR**n * FOOTPRINT_SPAN >= 2 * _FAR)


def _near(v):
    return F.least(F.greatest(v, F.lit(-_FAR)), F.lit(_FAR))


def _tile_index(v, level, tile: float):
    return F.floor(_near(v) / (F.lit(tile) * F.pow(F.lit(float(LEVEL_FACTOR)), level))).cast("long")


def _box_level(box: str, tile: float, span: int):
    b = F.col(box)
    side = F.greatest(_near(b["xmax"]) - _near(b["xmin"]), _near(b["ymax"]) - _near(b["ymin"]))
    levels = [F.when(side <= span * tile * LEVEL_FACTOR**n, F.lit(n)) for n in range(_level_count(tile))]
    return F.coalesce(*levels)


def _explode_tiles(df: DataFrame, box: str, tile: float, span: int, meets: set[int] | None = None) -> DataFrame:
    """One row per tile that a box covers, on its own level (``_own``) and on higher ones.

    Two boxes meet on the level of the larger one, so a box is needed on all
    levels above its own where the other side has any (``meets``, default all).
    """
    b = F.col(box)
    wanted = F.array(*[F.lit(n) for n in range(_level_count(tile)) if meets is None or n in meets])
    levels = F.array_distinct(F.concat(F.array("_own"), F.filter(wanted, lambda n: n > F.col("_own"))))

    def covered(level):
        xs = F.sequence(_tile_index(b["xmin"], level, tile), _tile_index(b["xmax"], level, tile))
        ys = F.sequence(_tile_index(b["ymin"], level, tile), _tile_index(b["ymax"], level, tile))
        return F.flatten(F.transform(xs, lambda x: F.transform(ys, lambda y: F.struct(level.alias("level"), x.alias("x"), y.alias("y")))))

    return df.withColumn("_own", _box_level(box, tile, span)).withColumn("_tile", F.explode(F.flatten(F.transform(levels, covered))))


def box_join(
    left: DataFrame,
    right: DataFrame,
    left_box: str,
    right_box: str,
    tile: float = DEFAULT_TILE_DEG,
    salt_key: str | None = None,
    exact: str | None = None,
) -> DataFrame:
    """Inner join of rows whose boxes overlap (closed); each pair appears once per input row pair.

    Boxes are struct<xmin, xmax, ymin, ymax> columns; rows with a null box
    never pair.  ``right`` is the region side, the one that is broadcast
    when its tile table is small enough.  ``exact`` (SQL text over both
    sides' columns) is an expensive predicate the pairs must also pass; it
    is evaluated only for pairs that pass the cheap box and tile tests,
    whatever order Spark gives the conditions once it folds them into the
    join.
    """
    # A null box gives a null tile range, which explodes to no rows: no filter
    # is needed (a filter on a computed box would be pushed below, and computed twice).
    rt = _explode_tiles(right, right_box, tile, REGION_SPAN).withColumnsRenamed({"_tile": "_rtile", "_own": "_rown"})
    rows, levels = rt.agg(F.count(F.lit(1)), F.collect_set("_rown")).first()
    lt = _explode_tiles(left, left_box, tile, FOOTPRINT_SPAN, set(levels))
    lb, rb = F.col(left_box), F.col(right_box)
    overlap = (
        (lb["xmin"] <= rb["xmax"]) & (lb["xmax"] >= rb["xmin"]) & (lb["ymin"] <= rb["ymax"]) & (lb["ymax"] >= rb["ymin"])
    )
    # Keep the pair only on the larger box's level, in the tile holding the lower-left corner of the overlap box.
    level = F.col("_tile.level")
    ref_tile = (
        (level == F.greatest("_own", "_rown"))
        & (_tile_index(F.greatest(lb["xmin"], rb["xmin"]), level, tile) == F.col("_tile.x"))
        & (_tile_index(F.greatest(lb["ymin"], rb["ymin"]), level, tile) == F.col("_tile.y"))
    )
    keep = _guarded(overlap & ref_tile, exact)
    same_tile = F.col("_tile") == F.col("_rtile")
    if rows <= BROADCAST_TILE_ROWS:
        return lt.join(F.broadcast(rt), same_tile & overlap).filter(keep).drop("_tile", "_own", "_rtile", "_rown")
    # Shuffled fallback: salt the footprint side, replicate the region side per salt.
    key = F.col(salt_key) if salt_key else F.monotonically_increasing_id()
    lt = lt.withColumn("_salt", F.pmod(F.xxhash64(key), F.lit(SALT_BUCKETS)))
    rt = rt.withColumn("_rsalt", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(SALT_BUCKETS - 1).cast("long"))))
    joined = lt.join(rt, same_tile & (F.col("_salt") == F.col("_rsalt")) & overlap)
    return joined.filter(keep).drop("_tile", "_own", "_rtile", "_rown", "_salt", "_rsalt")


def _guarded(cheap, exact: str | None):
    """``cheap AND exact`` with ``exact`` evaluated only where ``cheap`` holds."""
    if exact is None:
        return cheap
    return F.when(cheap, F.expr(exact)).otherwise(F.lit(False))


def region_boxes(df: DataFrame, out: str = "_rbox") -> DataFrame:
    """Box struct from min_lon/min_lat/max_lon/max_lat columns."""
    return df.withColumn(
        out,
        F.struct(
            F.col("min_lon").alias("xmin"), F.col("max_lon").alias("xmax"),
            F.col("min_lat").alias("ymin"), F.col("max_lat").alias("ymax"),
        ),
    )


# City boxes written one by one into the scan's filter; more are replaced by the box around them all.
PUSHED_BOXES = 50


def all_city_cuts(fp: DataFrame, registry: DataFrame, bbox: str = "bbox") -> DataFrame:
    """Every footprints row tagged with each registry city whose box its published ``bbox`` overlaps.

    The registry has one row per city.  Its boxes are tested row by row,
    without a join, and reach the Parquet scan as pushed filters.
    """
    cities = [tuple(r) for r in registry.select("min_lon", "min_lat", "max_lon", "max_lat", "city").collect()]
    boxes = [c[:4] for c in cities]
    if len(boxes) > PUSHED_BOXES:
        west, south, east, north = zip(*boxes)
        boxes = [(min(west), min(south), max(east), max(north))]
    near = reduce(or_, [T.box_filter(*b, bbox=bbox) for b in boxes], F.lit(False))
    meets = [F.when(T.box_filter(*c[:4], bbox=bbox), F.lit(c[4])) for c in cities] or [F.lit(None).cast("string")]
    return fp.filter(near).withColumn("city", F.explode(F.array_compact(F.array(*meets))))


def with_geom_box(df: DataFrame, geom: str = GEOM, out: str = "_gbox") -> DataFrame:
    """Box of the decoded vertices (independent of the published bbox); null without vertices."""
    vb = G.vertex_bounds(geom)
    return df.withColumn(
        out,
        F.expr(
            f"IF({geom} IS NULL OR {G.first_vertex(geom)} IS NULL, NULL, "
            f"named_struct('xmin', {vb}.xmin, 'xmax', {vb}.xmax, 'ymin', {vb}.ymin, 'ymax', {vb}.ymax))"
        ),
    )


def prepared_zones(zones: DataFrame) -> DataFrame:
    """Zones with decoded polygon (``_zgeom``), vertex box (``_zbox``) and whether the polygon is its box (``_zrect``)."""
    z = zones.withColumn("_zgeom", decode_wkb(F.col("geometry"))).drop("geometry")
    z = with_geom_box(z, "_zgeom", "_zbox")
    return z.withColumn("_zrect", F.coalesce(F.expr(G.is_box("_zgeom", "_zbox")), F.lit(False)))


def _box_inside(inner: str, outer: str) -> str:
    return (
        f"({inner}.xmin >= {outer}.xmin AND {inner}.xmax <= {outer}.xmax "
        f"AND {inner}.ymin >= {outer}.ymin AND {inner}.ymax <= {outer}.ymax)"
    )


def zone_predicate(predicate: str, geom: str, gbox: str, zgeom: str, zbox: str, zrect: str) -> str:
    """Exact footprint-zone predicate, answered from boxes when the zone is a rectangle holding the footprint's box."""
    inside = f"({zrect} AND {_box_inside(gbox, zbox)})"
    if predicate == "intersects":
        return f"({inside} OR {G.intersects(geom, zgeom)})"
    if predicate == "contains":
        return f"IF({inside}, abs({G.area_moments(geom)}.w) > 0, {G.contains(zgeom, geom)})"
    raise ValueError(f"predicate must be 'intersects' or 'contains', got {predicate!r}")


def zone_pairs(
    fp: DataFrame, zones: DataFrame, predicate: str = "intersects", tile: float = DEFAULT_TILE_DEG,
    keep_boxes: bool = False,
) -> DataFrame:
    """Pairs of footprints rows and zones rows that meet (``intersects``) or where the zone contains the footprint.

    ``fp`` must carry the decoded ``_geom``; zone columns come back with
    their own names (zone_id, zone, ...) and ``_zgeom``.  Repeated
    footprints rows give repeated pairs.  ``keep_boxes`` leaves ``_gbox``,
    ``_zbox`` and ``_zrect`` in place for further predicates.
    """
    if GEOM not in fp.columns:
        fp = with_geom(fp)
    fp = with_geom_box(fp)
    z = prepared_zones(zones)
    z = z.select(*[F.col(c).alias(f"_z_{c}") if c in fp.columns else F.col(c) for c in z.columns])
    cond = zone_predicate(predicate, GEOM, "_gbox", "_zgeom", "_zbox", "_zrect")
    pairs = box_join(fp, z, "_gbox", "_zbox", tile=tile, salt_key="id" if "id" in fp.columns else None, exact=cond)
    return pairs if keep_boxes else pairs.drop("_gbox", "_zbox", "_zrect")


def zone_join(
    fp: DataFrame,
    zones: DataFrame,
    predicate: str = "intersects",
    how: str = "inner",
    keys: tuple[str, ...] = ("id", "version"),
    tile: float = DEFAULT_TILE_DEG,
) -> DataFrame:
    """Join footprints to zones by an exact spatial predicate.

    ``how``: ``inner`` (one row per matching pair), ``left`` (also the
    footprints that match no zone, with null zone columns), ``semi``
    (footprints matching some zone) or ``anti`` (footprints matching none).
    Rows equal in ``keys`` are copies, so unmatched rows are found with an
    anti-join on those keys and repeated rows stay repeated.
    """
    if GEOM not in fp.columns:
        fp = with_geom(fp)
    pairs = zone_pairs(fp, zones, predicate, tile)
    if how == "inner":
        return pairs
    matched = pairs.select(*keys).distinct()
    if how == "semi":
        return fp.join(matched, list(keys), "left_semi")
    unmatched = fp.join(matched, list(keys), "left_anti")
    if how == "anti":
        return unmatched
    if how == "left":
        return pairs.unionByName(unmatched, allowMissingColumns=True)
    raise ValueError(f"how must be inner, left, semi or anti, got {how!r}")


class ZoneLiteral(NamedTuple):
    row: dict
    geom: str
    bounds: tuple
    is_box: bool


def zone_literal_info(spark, data_dir: str, zone: str) -> ZoneLiteral:
    """One zones row by name: the row, its polygon as a GEOM SQL literal, its vertex bounds,
    and whether the polygon is exactly its bounding box.

    Only the one row selected by the unique zone name reaches the driver.
    """
    from plinth.functions.wkb import parse_wkb

    rows = T.zones(spark, data_dir).filter(F.col("zone") == F.lit(zone)).take(2)
    if not rows:
        raise ValueError(f"unknown zone {zone!r}")
    row = rows[0].asDict()
    kind, parts = parse_wkb(bytes(row["geometry"]))
    py_parts = [[[(float(r[i]), float(r[i + 1])) for i in range(0, len(r), 2)] for r in part] for part in parts]
    xs = [p[0] for part in py_parts for ring in part for p in ring]
    ys = [p[1] for part in py_parts for ring in part for p in ring]
    bounds = (min(xs), min(ys), max(xs), max(ys)) if xs else (0.0, 0.0, -1.0, -1.0)
    is_box = (
        len(py_parts) == 1 and len(py_parts[0]) == 1 and len(py_parts[0][0]) == 5 and bounds[0] < bounds[2]
        and bounds[1] < bounds[3]
        and all(x in (bounds[0], bounds[2]) and y in (bounds[1], bounds[3]) for x, y in py_parts[0][0])
        and len({(x, y) for x, y in py_parts[0][0][:4]}) == 4
    )
    return ZoneLiteral(row, G.geom_literal(kind, py_parts), bounds, is_box)


def zone_literal(spark, data_dir: str, zone: str) -> tuple[dict, str, tuple]:
    """One zones row by name: its row, its polygon as a GEOM SQL literal and its vertex bounds."""
    z = zone_literal_info(spark, data_dir, zone)
    return z.row, z.geom, z.bounds


def zone_filter(fp: DataFrame, zone_geom_sql: str, bounds, predicate: str = "intersects", is_box: bool = False) -> DataFrame:
    """Footprints meeting (or contained in) one literal zone polygon.

    A box test on the decoded vertices runs first, so the exact test only
    sees footprints near the zone; for a rectangular zone (``is_box``),
    footprints whose box lies inside it are answered without the exact test.
    """
    if GEOM not in fp.columns:
        fp = with_geom(fp)
    x0, y0, x1, y1 = bounds
    fp = with_geom_box(fp)
    near = fp.filter(
        (F.col("_gbox.xmin") <= x1) & (F.col("_gbox.xmax") >= x0) & (F.col("_gbox.ymin") <= y1) & (F.col("_gbox.ymax") >= y0)
    )
    zbox = f"named_struct('xmin', {x0!r}D, 'xmax', {x1!r}D, 'ymin', {y0!r}D, 'ymax', {y1!r}D)"
    cond = zone_predicate(predicate, GEOM, "_gbox", zone_geom_sql, zbox, "true" if is_box else "false")
    return near.filter(F.expr(cond)).drop("_gbox")


_PIECE = ["_tx", "_ty", "_f", "_sx", "_sy"]


def _piece_index(v, origin, tile: float):
    piece = F.floor((v - origin) / (F.lit(tile) / F.col("_f"))).cast("long")
    return F.least(F.greatest(piece, F.lit(0).cast("long")), F.col("_f") - 1)


def _in_pieces(df: DataFrame, box: str, tile: float, cap: int) -> DataFrame:
    """One row per piece of a tile that a box meets; the columns ``_PIECE`` name the piece.

    A tile with more than ``cap`` rows (counted with a map-side combined
    aggregate) has f x f pieces, with f = ceil(sqrt(rows / cap)), but none
    smaller than a quarter of its rows' mean size, so a row takes a bounded
    number of them.  The map of split tiles has at most rows / cap entries;
    it is broadcast after a size check.
    """
    b = F.col(box)
    base = df.withColumn("_tx", F.explode(F.sequence(F.floor(b["xmin"] / tile).cast("long"), F.floor(b["xmax"] / tile).cast("long"))))
    base = base.withColumn("_ty", F.explode(F.sequence(F.floor(b["ymin"] / tile).cast("long"), F.floor(b["ymax"] / tile).cast("long"))))
    size = F.avg(F.greatest(b["xmax"] - b["xmin"], b["ymax"] - b["ymin"]))
    fits = F.least(F.sqrt(F.col("n") / F.lit(float(cap))), F.try_divide(F.lit(4 * tile), F.col("size")))
    hot = (
        base.groupBy("_tx", "_ty").agg(F.count(F.lit(1)).alias("n"), size.alias("size")).filter(F.col("n") > cap)
        .select("_tx", "_ty", F.ceil(fits).cast("long").alias("_f"))
    )
    tiles = base.join(broadcast_checked(hot), ["_tx", "_ty"], "left").withColumn("_f", F.coalesce("_f", F.lit(1).cast("long")))
    for piece, at, low, high in (("_sx", "_tx", "xmin", "xmax"), ("_sy", "_ty", "ymin", "ymax")):
        ends = [_piece_index(b[side], F.col(at) * F.lit(tile), tile) for side in (low, high)]
        tiles = tiles.withColumn(piece, F.explode(F.sequence(*ends)))
    return tiles


def _boxes_meet(a, b):
    return (a["xmin"] <= b["xmax"]) & (a["xmax"] >= b["xmin"]) & (a["ymin"] <= b["ymax"]) & (a["ymax"] >= b["ymin"])


def overlapping_pairs(
    df: DataFrame, box: str, key: str, tile: float = 0.002, cap: int = 256, exact: str | None = None
) -> DataFrame:
    """All pairs (src, dst), src < dst, of rows whose boxes overlap (closed): a spatial self-join.

    Rows are compared within square tiles, dense ones split into pieces.
    A pair is kept only in the piece holding the lower-left corner of the
    two boxes' overlap, so each pair appears once.
    Other columns of ``df`` come back with ``_a`` and ``_b`` suffixes.
    ``exact`` (SQL over those suffixed columns) is evaluated only for pairs
    that pass the cheap tests.
    """
    tiles = _in_pieces(df, box, tile, cap)
    a, c = (tiles.select(*_PIECE, *[F.col(c).alias(f"{c}_{side}") for c in df.columns]) for side in "ab")
    ba, bb = F.col(f"{box}_a"), F.col(f"{box}_b")
    cond = (F.col(f"{key}_a") < F.col(f"{key}_b")) & _boxes_meet(ba, bb)
    cx, cy = F.greatest(ba["xmin"], bb["xmin"]), F.greatest(ba["ymin"], bb["ymin"])
    ref = (
        (F.floor(cx / tile).cast("long") == F.col("_tx")) & (F.floor(cy / tile).cast("long") == F.col("_ty"))
        & (_piece_index(cx, F.col("_tx") * F.lit(tile), tile) == F.col("_sx"))
        & (_piece_index(cy, F.col("_ty") * F.lit(tile), tile) == F.col("_sy"))
    )
    return a.join(c, _PIECE).filter(_guarded(cond & ref, exact)).drop(*_PIECE)


def touching_links(df: DataFrame, key: str, geom: str = GEOM, box: str = "_gbox", tile: float = 0.002, cap: int = 4) -> DataFrame:
    """Pairs (src, dst) of touching footprints that connect all footprints which touch, directly or through others.

    Where footprints lie many deep, their pairs grow with the square of
    their number, but few of them are needed.  Space is cut into pieces,
    smaller ones where it is dense.  If one footprint covers a whole piece,
    any two that meet there both touch that one, so each is compared with it
    alone.  Only in the other pieces is each compared with each.
    ``df`` is read several times: pass a checkpoint with one row per ``key``.
    """
    rows = df.select(key, geom, box)
    pieces = _in_pieces(rows, box, tile, cap)
    b, side = F.col(box), F.lit(tile) / F.col("_f")
    # A piece with a margin, against rounding where pieces meet.
    west, south = F.col("_tx") * F.lit(tile) + (F.col("_sx") - 0.01) * side, F.col("_ty") * F.lit(tile) + (F.col("_sy") - 0.01) * side
    piece = F.struct(west.alias("xmin"), (west + 1.02 * side).alias("xmax"), south.alias("ymin"), (south + 1.02 * side).alias("ymax"))
    wide = pieces.filter("_f > 1").withColumn("_piece", piece).filter(F.expr(_box_inside("_piece", box)))
    covering = wide.filter(F.expr(G.covers_box(geom, "_piece")))
    # The largest one, so that neighbouring pieces mostly have the same.
    size = (b["xmax"] - b["xmin"]) * (b["ymax"] - b["ymin"])
    cover = storage.durable(covering.groupBy(*_PIECE).agg(F.max(F.struct(size.alias("size"), F.col(key).alias("key")))["key"].alias("_cover")))
    cover = broadcast_checked(cover)
    boxes = pieces.select(*_PIECE, key, box)
    covered = boxes.join(cover, _PIECE).select(F.col(key).alias("src"), F.col("_cover").alias("dst"))
    others = boxes.join(cover, _PIECE, "left_anti")
    a, c = (others.select(*_PIECE, F.col(key).alias(name), F.col(box).alias(f"_{name}")) for name in ("src", "dst"))
    open_pairs = a.join(c, _PIECE).filter((F.col("src") < F.col("dst")) & _boxes_meet(F.col("_src"), F.col("_dst"))).select("src", "dst")
    pairs = covered.filter("src != dst").union(open_pairs).select(F.least("src", "dst").alias("src"), F.greatest("src", "dst").alias("dst")).distinct()
    for name in ("src", "dst"):
        pairs = pairs.join(df.select(F.col(key).alias(name), F.col(geom).alias(f"_{name}")), name)
    return pairs.filter(F.expr(G.intersects("_src", "_dst"))).select("src", "dst")


def top_cells(df: DataFrame, by: str, n: int = 15, cell: str = "cell") -> DataFrame:
    """The ``n`` rows with the highest ``by``, ties broken by cell id, nulls last (a top-k, no full sort)."""
    return df.orderBy(F.desc_nulls_last(by), F.asc_nulls_last(cell)).limit(n)
