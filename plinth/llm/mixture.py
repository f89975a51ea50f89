"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a budget of words.  A source that is smaller than its
budget is taken whole as many times as fits; the rest of the budget is
filled by sampling.  Every document draws an exponential key, divided by its
quality weight (Efraimidis and Spirakis, "Weighted random sampling with a
reservoir", 2006), and documents are taken in the order of their keys,
passing over those that no longer fit, until none fits or next to nothing is
missing; one more may then bring the source nearer to its budget.  The draw is a hash of the doc_id, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.operators import joins
from plinth.sources import storage

# Most often that a document may be taken.
MAX_EPOCHS = 3
# Documents whose keys are sorted together.
SLICE_ROWS = 2_000
# Share of a target that sampling in order may leave to the last document, which is chosen by its size.
LEFT_TO_LAST = 0.001


def quality_weight(text: Column) -> Column:
    """Weight between 0.1 and 1: the share of letters and white space in a text, squared.

    Tables, markup and strings of symbols are sampled less often than prose.
    """
    other = F.length(F.regexp_replace(text, r"[\p{L}\s]+", "")) / F.greatest(F.length(text), F.lit(1))
    return F.greatest(F.coalesce(F.pow(1 - other, 2), F.lit(0.0)), F.lit(0.1))


def budgets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to ``sources`` (source, source_size): the words to take from each source.

    In the order of their names, null last, sources weigh 1, 2, 3, 1, 2, 3
    and so on, and share the total size by weight.  No target exceeds
    ``max_epochs`` times its source; what is cut off goes to the others by
    weight.  Taking sources in the order of limit / weight settles all cuts in one
    pass: the share per unit of weight rises while sources are cut and falls
    afterwards, so its maximum is the final share.  The window has one row per
    source.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(max_epochs)
    named = sources.withColumn("_weight", (F.row_number().over(by_name) - 1) % 3 + 1).withColumn("_limit", limit)
    by_room = Window.orderBy(F.col("_limit") / F.col("_weight"), "source").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.orderBy(F.lit(1)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left_over = F.sum("source_size").over(everything) - F.coalesce(F.sum("_limit").over(by_room), F.lit(0))
    weight_left = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(by_room), F.lit(0))
    share = named.withColumn("_share", left_over / weight_left).withColumn("_share", F.max("_share").over(everything))
    target = F.least(F.col("_limit").cast("double"), F.col("_share") * F.col("_weight"))
    return share.withColumn("target", target).drop("_weight", "_limit", "_share")


def _drawn(docs: DataFrame, seed: int) -> DataFrame:
    """Add _source (never null), _size and _draw, whose order is the order of sampling."""
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / F.lit(float(1 << 52))
    size = tables.word_count(F.col("text"))
    return docs.withColumns(
        {
            "_source": F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")),
            "_size": size,
            "_draw": F.struct((-F.log(uniform) / quality_weight(F.col("text"))).alias("key"), F.col("doc_id").alias("id"), size.alias("size")),
        }
    )


def _plan(drawn: DataFrame, max_epochs: int) -> DataFrame:
    """Per source: source_size, target, full epochs, the steps that sample the rest and the draw that fills it up.

    Each step takes documents no longer than its ``room``, in the order of
    their draws up to ``last``, where the first one doesn't fit any more.
    The next step goes on behind it with what room is left.
    """
    sizes = drawn.groupBy("_source").agg(
        F.first("source").alias("source"), F.sum("_size").alias("source_size"), F.count(F.lit(1)).alias("_rows")
    )
    sources = budgets(sizes, max_epochs)
    epochs = F.least(F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))), F.lit(max_epochs)).cast("long")
    rest = F.greatest(F.col("target") - F.col("_epochs") * F.col("source_size"), F.lit(0.0))
    sources = storage.durable(sources.withColumn("_epochs", epochs).withColumn("_rest", rest).drop("source"))

    budget = sources.select("_source", F.col("_rest").alias("_room"), (F.col("target") * LEFT_TO_LAST).alias("_open"), "_rows")
    rows = joins.lookup(drawn.select("_source", "_size", "_draw"), budget, "_source")
    # Rises with the key and is about uniform, so that slices are about even.
    slices = F.floor((1 - F.exp(-F.col("_draw.key"))) * F.ceil(F.col("_rows") / SLICE_ROWS))
    fitting = (F.col("_size") <= F.col("_room")) & (F.col("_room") > F.col("_open"))
    left = storage.durable(rows.withColumn("_slice", slices).drop("_rows").filter(fitting))
    steps = left.select("_source", F.col("_draw").alias("last"), F.col("_room").alias("room"), F.col("_size").alias("filled")).limit(0)
    partitions = left.rdd.getNumPartitions()
    while not left.isEmpty():
        summed = tables.running_total(left, ["_source"], "_slice", ["_draw"], "_size", "_before")
        fits = summed.filter(F.col("_before") + F.col("_size") <= F.col("_room"))
        taken = fits.groupBy("_source").agg(F.max("_draw").alias("last"), F.max("_room").alias("room"), F.sum("_size").alias("filled"))
        taken = storage.durable(taken)
        steps = steps.unionByName(taken)
        # At least one document of every source that is left fits, so this ends.
        after = taken.select("_source", "last", (F.col("room") - F.col("filled")).alias("_room"))
        left = joins.lookup(left.drop("_room"), after, "_source").filter(F.col("_draw") > F.col("last")).drop("last")
        # The join adds partitions, which would double from step to step.
        left = storage.durable(left.filter(fitting).coalesce(partitions))
    steps = steps.groupBy("_source").agg(F.collect_list(F.struct("last", "room")).alias("_steps"), F.sum("filled").alias("_filled"))
    sources = storage.durable(sources.join(steps, "_source", "left"))

    # The gap that is left takes the one document that fits it best, if any makes it smaller.
    gap = F.col("_rest") - F.coalesce("_filled", F.lit(0))
    rows = joins.lookup(drawn.select("_source", "_size", "_draw"), sources.select("_source", gap.alias("_gap"), "_steps"), "_source")
    error = F.abs(F.col("_size") - F.col("_gap"))
    others = rows.filter(~_in_steps()).filter(error < F.col("_gap"))
    filler = others.groupBy("_source").agg(F.min_by("_draw", F.struct(error, "_draw")).alias("_filler"))
    return storage.durable(sources.join(filler, "_source", "left").drop("_rest", "_rows", "_filled"))


def _in_steps() -> Column:
    """Whether a step of the plan takes a document.  Room shrinks from step to step, so a later step adds nothing to an earlier one's range."""
    step = F.exists("_steps", lambda s: (F.col("_draw") <= s["last"]) & (F.col("_size") <= s["room"]))
    return F.coalesce(step, F.lit(False))


def mixture(docs: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """doc_id, source_size, target, size and ``copies``, how often to take the document, for every row of ``docs``.

    Sizes are numbers of words.  A null text has size 0; rows without source
    form a source of their own.  Repeated rows count, and are taken, each for
    itself.
    """
    drawn = storage.durable(_drawn(docs, seed).select("doc_id", "source", "_source", "_size", "_draw"))
    planned = joins.lookup(drawn, _plan(drawn, max_epochs), "_source")
    return planned.select("doc_id", F.col("_size").alias("size"), "source_size", "target", _copies().alias("copies"))


def _copies() -> Column:
    sampled = _in_steps() | (F.col("_draw") == F.col("_filler"))
    return F.col("_epochs") + F.coalesce(sampled.cast("long"), F.lit(0))


@tables.keeping_columns("doc_id", "text", "source")
def mixed(docs: DataFrame, max_epochs: int = MAX_EPOCHS, seed: int = 42) -> DataFrame:
    """The rows of ``docs``, each as often as the mixture takes it; columns stay as they are.

    Only the plan, one row per source, meets the texts; they are not shuffled by document.
    """
    drawn = _drawn(docs, seed)
    plan = _plan(storage.durable(drawn.select("source", "_source", "_size", "_draw")), max_epochs)
    taken = joins.lookup(drawn, plan.drop("source_size", "target"), "_source").withColumn("_copies", _copies())
    return taken.withColumn("_copy", F.explode(F.expr("filter(sequence(1, greatest(_copies, 1)), i -> i <= _copies)"))).select(docs.columns)


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words taken from every document, with the size and target of its source."""
    found = mixture(tables.documents(spark, data_dir))
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))
