"""Where high values cluster on the grid beyond chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.functions import grid as H
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.sources import storage
from plinth.sources import tables as T


def local_clusters(cells: DataFrame, value: str, group: str) -> DataFrame:
    """Add ``neighbours`` and ``z``, the Getis-Ord Gi* score of every cell within its group.

    ``cells`` holds each cell of a group once.  A cell's neighbourhood is the
    cell itself and those of its group one step away.  Each cell hands its
    value to its neighbours, so the work grows with the occupied cells and
    not with the area.  The score is null where it isn't defined: for groups
    of one cell or of equal values, and for cells that neighbour all others.
    """
    cells = storage.durable(cells)
    x = F.col(value)
    spread = F.when(F.min(x) < F.max(x), F.stddev_pop(x))
    whole = cells.groupBy(group).agg(F.count(F.lit(1)).alias("_n"), F.avg(x).alias("_mean"), spread.alias("_spread"))
    near = F.concat(F.array("cell"), F.expr(H.neighbours("cell")))
    sums = cells.select(group, x.alias("_value"), F.explode(near).alias("cell"))
    sums = sums.groupBy(group, "cell").agg(F.count(F.lit(1)).alias("neighbours"), F.sum("_value").alias("_sum"))
    n, k = F.col("_n"), F.col("neighbours")
    error = F.col("_spread") * F.sqrt((n * k - k * k) / (n - 1))
    z = F.when((n > 1) & (k < n), (F.col("_sum") - k * F.col("_mean")) / error)
    found = cells.join(sums, [group, "cell"]).join(R.broadcast_checked(whole), group)
    return found.withColumn("z", z).select(*cells.columns, "neighbours", "z")


def heat_hotspots(spark: SparkSession, data_dir: str, res: int = 8) -> DataFrame:
    """Heat proxy of every occupied cell of each registry city, and how far its surroundings stand out."""
    cuts = S.keep_located(S.with_geom(R.all_city_cuts(T.spread(T.footprints(spark, data_dir)), T.cities(spark, data_dir))))
    rows = S.with_areas(S.with_centroid(cuts), zone56=None).withColumn("cell", S.cell_col("centroid_lon", "centroid_lat", res))
    heat = F.count(F.lit(1)) * F.sum("area_m2") / 1_000_000
    return local_clusters(rows.groupBy("city", "cell").agg(heat.alias("heat")), "heat", "city")
