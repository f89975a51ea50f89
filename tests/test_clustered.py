"""Spatial order of the stored layer: the curve itself, and what cuts read."""

import json
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from plinth.functions.curve import hilbert_position
from plinth.operators import regions as R
from plinth.operators import shapes as S
from plinth.plans import clustered
from plinth.sources import tables as T


def test_neighbours_on_the_curve_are_neighbours_on_the_map(spark):
    side = 16
    cells = spark.range(side * side).select((F.col("id") % side).alias("x"), F.floor(F.col("id") / side).alias("y"))
    lon, lat = ((F.col(c) + 0.01) / (side - 1) * extent - extent / 2 for c, extent in (("x", 360), ("y", 180)))
    walk = [(r["x"], r["y"]) for r in cells.withColumn("p", hilbert_position(lon, lat, 4)).orderBy("p").collect()]
    assert len(set(walk)) == side * side
    assert all(abs(a - c) + abs(b - d) == 1 for (a, b), (c, d) in zip(walk, walk[1:]))
    assert spark.range(1).select(hilbert_position(F.lit(None).cast("double"), F.lit(1.0))).first()[0] is None


def test_cluster_layer(spark, medium, scratch_dir):
    table = f"{scratch_dir}/store/layer"
    found = {r["city"]: r for r in clustered.cluster_layer(spark, medium, table).collect()}
    layer = T.footprints(spark, medium)
    boxes = R.with_geom_box(S.with_geom(layer)).select("_gbox.*").collect()
    for city in T.cities(spark, medium).collect():
        expected = sum(
            b["xmin"] is not None and b["xmin"] <= city["max_lon"] and b["xmax"] >= city["min_lon"] and b["ymin"] <= city["max_lat"] and b["ymax"] >= city["min_lat"]
            for b in boxes
        )
        row = found[city["city"]]
        assert row["rows"] == expected <= row["rows_read"] <= len(boxes)
    assert sum(r["rows_read"] for r in found.values()) < 3 * len(boxes)  # six unordered cuts read six times the layer
    stored = spark.read.parquet(table)
    assert stored.columns == [*layer.columns, "box"]
    assert stored.drop("box").exceptAll(layer).count() == layer.exceptAll(stored.drop("box")).count() == 0
    part = next(name for name in os.listdir(table) if name.startswith("part-"))
    covering = json.loads(pq.read_metadata(f"{table}/{part}").metadata[b"geo"])["columns"]["geometry"]["covering"]
    assert covering["bbox"]["xmin"] == ["box", "xmin"]
