"""A join that survives hot keys."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A key is hot when it holds more than one part in this many of the rows, so fewer keys than this can be hot.
HOT_SHARE = 200


def lookup(rows: DataFrame, values: DataFrame, key: str, how: str = "inner", counts: DataFrame | None = None) -> DataFrame:
    """Join ``rows`` with ``values``, which holds each ``key`` once, without gathering a hot key in one task.

    Keys holding more than 1/200 of the rows are fewer than 200, whatever the
    data, so their values are broadcast and their rows stay where they are.
    All other rows are shuffled on the key.  ``how`` is "inner" or "left";
    null keys match nothing.  Both inputs are read more than once: pass
    tables or checkpoints.  ``counts`` (key, n) saves counting the rows of
    each key when the caller has done so.
    """
    if counts is None:
        counts = rows.filter(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    total = counts.agg(F.sum("n")).first()[0] or 0
    hot = F.broadcast(counts.filter(F.col("n") * HOT_SHARE > total).select(F.col(key).alias("_hot")))
    hot_values = F.broadcast(values.join(hot, F.col(key) == F.col("_hot"), "left_semi"))
    in_place = rows.join(hot_values, key)
    others = rows.join(hot, F.col(key) == F.col("_hot"), "left_anti").join(values, key, how)
    if how == "left":  # hot keys without a value
        missing = hot.join(values, F.col(key) == F.col("_hot"), "left_anti")
        unmatched = rows.join(F.broadcast(missing), F.col(key) == F.col("_hot"), "left_semi")
        in_place = in_place.unionByName(unmatched, allowMissingColumns=True)
    return in_place.unionByName(others)
