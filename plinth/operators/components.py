"""Connected components of a graph held as DataFrames.

The alternating large-star / small-star algorithm (Kiveris, Lattanzi,
Mirrokni, Rastogi and Vassilvitskii, "Connected Components in MapReduce and
Beyond", SoCC 2014) rewires the edge set until every component is a star
around its smallest vertex; it needs about O(log n) rounds in practice,
where plain label propagation needs as many rounds as a component's
diameter.  Each step is a grouped ``min``, combined map-side, and a lookup
of that minimum by vertex.  The centre of a large star has as many edges as
its component has vertices; ``joins.lookup`` leaves the edges of such a
vertex where they are instead of gathering them.  Every round's edges are
checkpointed to the shared checkpoint folder, so lineage stays short and a
lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plinth.operators import joins
from plinth.sources import storage


def _both_ways(pairs: DataFrame) -> DataFrame:
    """Each pair in both directions."""
    return pairs.union(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))


def _lowest(edges: DataFrame) -> DataFrame:
    """(u, m, n): the smallest vertex next to u, and the number of its edges."""
    return storage.durable(edges.groupBy("u").agg(F.min("v").alias("m"), F.count(F.lit(1)).alias("n")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of u to the smallest vertex of u's closed neighbourhood."""
    both = _both_ways(edges)
    low = _lowest(both)
    centre = low.select("u", F.least("u", "m").alias("m"))
    moved = joins.lookup(both, centre, "u", counts=low.select("u", "n")).filter("v > u")
    return storage.durable(moved.select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect u and its smaller neighbours to the smallest of them."""
    low = _lowest(edges)
    spokes = joins.lookup(edges, low.select("u", "m"), "u", counts=low.select("u", "n"))
    moved = spokes.select(F.col("v").alias("u"), F.col("m").alias("v")).filter("u > v")
    return storage.durable(moved.union(low.select("u", F.col("m").alias("v"))).distinct())


def _signature(edges: DataFrame) -> tuple:
    """Edge count and an order-independent hash sum: one cheap job per round to detect a fixed point."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(id, component) for every vertex; component is the smallest id of its component.

    ``vertices`` has a column ``id``; ``edges`` has ``src`` and ``dst``
    (either direction; duplicates and self loops are harmless).
    """
    # Every edge is kept once, from its larger to its smaller vertex.
    pairs = edges.select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
    cur = storage.durable(pairs.filter("u > v").distinct())
    sig = _signature(cur)
    for _ in range(max_rounds):
        if not sig[0]:
            break
        nxt = _small_star(_large_star(cur))
        nxt_sig = _signature(nxt)
        # Equal signatures are confirmed exactly before stopping.
        done = nxt_sig == sig and nxt.exceptAll(cur).isEmpty()
        cur, sig = nxt, nxt_sig
        if done:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # Now every vertex but the smallest has one edge, to the smallest.
    star = cur.select(F.col("u").alias("id"), F.col("v").alias("component"))
    return vertices.select("id").distinct().join(star, "id", "left").select("id", F.coalesce("component", "id").alias("component"))
