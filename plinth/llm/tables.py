"""Readers of the corpus tables and the helpers that several operators share."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce, wraps

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
PAGES = "page_id bigint, url string, html string"
EMBEDDINGS = "vec_id bigint, embedding array<float>, label int"
BENCHMARK = "item_id bigint, text string"

# ASCII white space: the characters that separate words everywhere in this package.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(DOCUMENTS).parquet(f"{data_dir.rstrip('/')}/documents.parquet")


def pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(PAGES).parquet(f"{data_dir.rstrip('/')}/pages.parquet")


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(EMBEDDINGS).parquet(f"{data_dir.rstrip('/')}/embeddings.parquet")


def benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(BENCHMARK).parquet(f"{data_dir.rstrip('/')}/benchmark.parquet")


def keeping_columns(*used: str) -> Callable:
    """Decorator for functions that return rows of their first argument: other columns than ``used`` pass through.

    While the function works they have names that no operator uses, so
    they can't clash with its own columns.
    """

    def decorate(work: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(work)
        def run(docs: DataFrame, *args, **options) -> DataFrame:
            names = {c if c.lower() in used else f"_own_{i}": c for i, c in enumerate(docs.columns)}
            out = work(docs.toDF(*names), *args, **options)
            return out.toDF(*[names.get(c, c) for c in out.columns])

        return run

    return decorate


def word_count(text: Column) -> Column:
    """Number of words of a text, separated by ASCII white space; 0 for null.

    A word starts at each non-space character that follows a space, so the
    text is turned into one character per word and measured.
    """
    starts = F.regexp_replace(text, r"[^ \t\n\x0b\x0c\r]+[ \t\n\x0b\x0c\r]*", "w")
    return F.coalesce(F.length(F.ltrim(F.translate(starts, WHITE_SPACE, " " * len(WHITE_SPACE)))), F.lit(0)).cast("long")


def joined(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Null-safe equi-join that keeps the left side's key columns and the right side's other columns."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    on = reduce(lambda a, b: a & b, [left[k].eqNullSafe(renamed[f"_right_{k}"]) for k in keys])
    out = left.join(renamed, on, how)
    return out if how in ("left_semi", "left_anti") else out.drop(*[f"_right_{k}" for k in keys])


def running_total(df: DataFrame, groups: list[str], slice_: str, order: list[str], amount: str, name: str) -> DataFrame:
    """Add ``name``: the sum of ``amount`` over all earlier rows of the row's group.

    A group may hold a third of the table, so it isn't summed in one task.
    ``slice_`` is a column that rises with ``order`` and cuts each group into
    slices of moderate size.  Slice totals are combined map-side and
    accumulated over the few slices of a group; rows are only sorted within
    their slice.  ``order`` should be unique within a group, else the order
    of equal rows is arbitrary.  Groups and slices mustn't be null.
    """
    before = f"_{name}_before"
    totals = df.groupBy(*groups, slice_).agg(F.sum(amount).alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy(slice_).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(*groups, slice_, F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias(before))
    within = Window.partitionBy(*groups, slice_).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    summed = df.withColumn(name, F.coalesce(F.sum(amount).over(within), F.lit(0)))
    return summed.join(totals, [*groups, slice_]).withColumn(name, F.col(name) + F.col(before)).drop(before)
