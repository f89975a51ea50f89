"""Position of a place along a Hilbert curve over the globe, for storing neighbours together."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Halvings of the globe: at 20 the smallest square is about 40 metres wide at the equator.
LEVELS = 20


def hilbert_position(lon: Column, lat: Column, levels: int = LEVELS) -> Column:
    """Number of the square that holds a place, along the curve; null for null coordinates.

    Consecutive numbers are neighbouring squares.  Places outside the globe
    count as lying on its edge.
    """
    side = 1 << levels

    def index(value: Column, extent: float) -> Column:
        share = (value + extent) / (2 * extent)
        return F.floor(F.least(F.greatest(share, F.lit(0.0)), F.lit(1.0)) * (side - 1)).cast("long")

    def step(at: Column, bit: Column) -> Column:
        half = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        right, upper = at["x"].bitwiseAND(half) > 0, at["y"].bitwiseAND(half) > 0
        quarter = F.when(right, F.when(upper, 2).otherwise(3)).otherwise(F.when(upper, 1).otherwise(0))
        # The lower quarters are turned: the left one along its diagonal, the right one along the other.
        turned = lambda own, other: F.when(upper, own).when(right, side - 1 - other).otherwise(other)
        return F.struct(
            turned(at["x"], at["y"]).alias("x"), turned(at["y"], at["x"]).alias("y"), (at["position"] * 4 + quarter).alias("position")
        )

    start = F.struct(index(lon, 180.0).alias("x"), index(lat, 90.0).alias("y"), F.lit(0).cast("long").alias("position"))
    walked = F.aggregate(F.sequence(F.lit(levels - 1), F.lit(0), F.lit(-1)), start, step)["position"]
    return F.when(lon.isNotNull() & lat.isNotNull(), walked)
