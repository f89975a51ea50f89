"""Shards of nearly equal size from a k-d tree over document metadata.

Each node of the tree covers a range of shards.  It is split across the
dimension in which its documents spread widest, at the weighted median (or
the quantile that fits, when its number of shards is odd), until every leaf
is one shard of the target size.  Documents that are alike in source,
language and length end up together.

No rows are sorted or moved.  A median is found by a histogram of sizes,
summed map-side, that is refined around the place where half the bytes are
reached.  Tables of nodes have one row per shard at most.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.sources import storage

# Bytes that a record takes beside its text.
RECORD_BYTES = 16
# Bins of a histogram; more need fewer rounds.
BINS = 1 << 14
# Rows that are numbered together within a shard.
SLICE_ROWS = 2_000
_DIMENSION = 1 << 15
# Keys that share a value of the dimension.
_STEP = 1 << 48


def _dimensions() -> dict[str, Column]:
    """Metadata of a document, each as an integer below 2**15."""
    name = lambda c: F.when(F.col(c).isNull(), 0).otherwise(F.pmod(F.xxhash64(c), F.lit(_DIMENSION)))
    length = F.least(F.floor(F.log2("size") * 900), F.lit(_DIMENSION - 1))
    return {"_by_length": length.cast("long"), "_by_source": name("source").cast("long"), "_by_lang": name("lang").cast("long")}


def _widest(rows: DataFrame, names: list[str], whole: dict[str, int]) -> DataFrame:
    """Per unfinished node (first, shards): the widest dimension, relative to the whole table, and the bytes that go left."""
    spread = [F.struct(((F.max(n) - F.min(n)) / F.lit(whole[n] or 1)).alias("width"), F.lit(-i).alias("i")) for i, n in enumerate(names)]
    left = F.floor(F.col("shards") / 2)
    ends = F.array(*[F.struct(F.min(n).alias("low"), F.max(n).alias("high")) for n in names])
    nodes = rows.filter("shards > 1").groupBy("first", "shards").agg(
        (-F.greatest(*spread)["i"]).alias("_dimension"), F.sum("size").alias("_bytes"), ends.alias("_ends")
    )
    return nodes.select(
        "first",
        "_dimension",
        (F.col("_bytes") * left / F.col("shards")).alias("_goal"),
        (F.col("_ends")[F.col("_dimension")]["low"] * _STEP).alias("_low"),
        ((F.col("_ends")[F.col("_dimension")]["high"] + 1) * _STEP - 1).alias("_high"),
    )


def _cuts(keyed: DataFrame, goals: DataFrame) -> DataFrame:
    """Per node (first, _goal, and the ends of its keys) the largest ``_key`` that goes left, by refining histograms."""
    # _low.._high holds the cut; _base bytes lie below it.
    open_ = goals.withColumn("_base", F.lit(0).cast("long"))
    found = None
    order = Window.partitionBy("first").orderBy("_bin")
    while True:
        width = F.floor(F.col("_high") / BINS - F.col("_low") / BINS) + 1
        inside = keyed.join(F.broadcast(open_), "first").filter("_key between _low and _high")
        bins = inside.withColumn("_bin", F.floor((F.col("_key") - F.col("_low")) / width))
        bins = bins.groupBy("first", "_goal", "_base", "_bin").agg(
            F.sum("size").alias("_bytes"), F.min("_key").alias("_low"), F.max("_key").alias("_high")
        )
        bins = bins.withColumn("_upto", F.col("_base") + F.sum("_bytes").over(order))
        # The first bin that reaches the goal; half of its bytes decide on which side a single key lies.
        reach = bins.filter("_upto >= _goal").groupBy("first", "_goal").agg(F.min_by(F.struct("_low", "_high", "_upto", "_bytes"), "_bin").alias("b"))
        step = storage.durable(reach.select("first", "_goal", "b.*").withColumn("_base", F.col("_upto") - F.col("_bytes")))
        cut = F.when(F.col("_upto") - F.col("_bytes") / 2 <= F.col("_goal"), F.col("_low")).otherwise(F.col("_low") - 1)
        ready = step.filter("_low = _high").select("first", cut.alias("_cut"))
        found = ready if found is None else found.unionByName(ready)
        open_ = step.filter("_low < _high").select("first", "_goal", "_low", "_high", "_base")
        if open_.isEmpty():
            return found


def sharded(docs: DataFrame, shards: int | None = None, target_bytes: int = 1 << 30) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every row of ``docs``.

    ``shards`` defaults to as many as hold ``target_bytes`` each.  Slots
    number the rows of a shard without gaps.  A null text counts as empty;
    rows without source or language stay together.  Repeated rows get slots
    of their own.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = docs.select(
        "doc_id", "source", "lang",
        (F.octet_length(text) + RECORD_BYTES).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    )
    dimensions = _dimensions()
    names = list(dimensions)
    rows = storage.durable(rows.withColumns(dimensions).drop("source", "lang"))
    whole = rows.agg(
        F.count(F.lit(1)).alias("rows"), F.sum("size").alias("bytes"), *[(F.max(n) - F.min(n)).alias(n) for n in names]
    ).first().asDict()
    shards = shards or max(1, -(-(whole["bytes"] or 0) // target_bytes))

    # Copies of a text are neighbours in every dimension, and the doc_id separates them where a cut has to.
    tie = F.pmod("text_crc32", F.lit(1 << 24)) * (1 << 24) + F.pmod(F.xxhash64("doc_id"), F.lit(1 << 24))
    rows = rows.withColumns({"first": F.lit(0), "shards": F.lit(shards)})
    for _ in range((shards - 1).bit_length() if whole["rows"] else 0):
        goals = storage.durable(_widest(rows, names, whole))
        chosen = reduce(lambda other, i: F.when(F.col("_dimension") == i, F.col(names[i])).otherwise(other), range(1, len(names)), F.col(names[0]))
        keyed = rows.join(F.broadcast(goals.select("first", "_dimension")), "first", "left").withColumn("_key", chosen * _STEP + tie)
        cuts = _cuts(keyed.filter("shards > 1").select("first", "_key", "size"), goals.drop("_dimension"))
        placed = keyed.join(F.broadcast(cuts), "first", "left")
        half, right = F.floor(F.col("shards") / 2).cast("int"), F.col("_key") > F.col("_cut")
        placed = placed.withColumns(
            {
                "first": F.when((F.col("shards") > 1) & right, F.col("first") + half).otherwise(F.col("first")),
                "shards": F.when(F.col("shards") < 2, 1).when(right, F.col("shards") - half).otherwise(half),
            }
        )
        rows = storage.durable(placed.select(rows.columns))

    slices = 1 + (whole["rows"] or 0) // (shards * SLICE_ROWS)
    numbered = rows.select(
        "doc_id", "size", "text_crc32", F.col("first").alias("shard"),
        F.pmod(F.xxhash64("doc_id"), F.lit(slices)).alias("_slice"), F.lit(1).alias("_one"),
    )
    return tables.running_total(numbered, ["shard"], "_slice", ["doc_id", "text_crc32"], "_one", "slot").drop("_slice", "_one")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places all documents in 40 shards of nearly equal bytes."""
    placed = sharded(tables.documents(spark, data_dir), shards=40)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("slot").cast("long").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"),
    )
