"""Removal of line runs that occur again, by suffix ranks over line ids.

Each text is a sequence of lines, and every position starts a suffix.
Prefix doubling ranks all suffixes: from their order by the first n lines
follows their order by the first 2n.  Suffixes that share a rank agree on
those lines; they are the intervals of the suffix array whose longest common
prefix is at least that long.  Each position asks for as many lines as make
up the least number of words.  Two overlapping blocks of known rank settle
any length in between, so a few rounds suffice, whatever the length of the
runs.  Of each interval the first position stays; the lines of the others,
joined up, are the maximal repeated runs, and are removed.

Lines that occur once end every run.  They leave the data before the first
round, and positions leave as soon as what follows them is unique.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.operators import joins
from plinth.sources import storage

# Blank lines belong to the line before them.
_LINE_BREAK = r"\n(?=[^\n]*\S)"
_KEY = ["doc_id", "_text"]
# Ids that are ordered together.
SLICE_ROWS = 2_000


def _lines(docs: DataFrame) -> DataFrame:
    """(doc_id, _text, line, words, content): one row per line with a word; content is a 128-bit hash of the line."""
    lines = docs.select("doc_id", F.xxhash64("text").alias("_text"), F.posexplode(F.split("text", _LINE_BREAK)).alias("line", "_line"))
    line = F.trim(F.translate("_line", tables.WHITE_SPACE, " " * len(tables.WHITE_SPACE)))
    content = F.struct(F.xxhash64(line).alias("a"), F.xxhash64(F.lit(1), line).alias("b"))
    return lines.select(*_KEY, "line", tables.word_count(F.col("_line")).alias("words"), content.alias("content")).filter("words > 0")


def _ranked(rows: DataFrame, group: str | None, order: str, slices: Column) -> DataFrame:
    """Replace the rank: rows before in the order of (group, order), and drop rows that are alone in theirs.

    Equal rows are counted before anything is shuffled or ordered.
    """
    group = group or "_all"
    rows = rows.withColumn("_all", F.lit(0)) if group == "_all" else rows
    rows = rows.withColumn("_pair", F.struct(group, order))
    counts = storage.durable(rows.groupBy("_pair").agg(F.count(F.lit(1)).alias("n")).filter("n > 1"))
    ordered = counts.select("_pair", "n", F.col(f"_pair.{group}").alias("_group"), F.col(f"_pair.{order}").alias("_order"))
    before = tables.running_total(ordered.withColumn("_slice", slices), ["_group"], "_slice", ["_order"], "n", "_before")
    base = F.lit(0) if group == "_all" else F.col("_group")
    values = storage.durable(before.select("_pair", (base + F.col("_before")).alias("rank")))
    kept = [c for c in rows.columns if c not in ("_pair", "_all", "rank", group, order)]
    return storage.durable(joins.lookup(rows.select(*kept, "_pair"), values, "_pair", counts=counts).drop("_pair"))


def _later_copies(rows: DataFrame) -> DataFrame:
    """Rows whose ``_block`` occurs at an earlier position, as (doc_id, _text, line, last)."""
    place = F.struct(*_KEY, "line")
    first = storage.durable(rows.groupBy("_block").agg(F.min(place).alias("_first"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    found = joins.lookup(rows, first.select("_block", "_first"), "_block")
    return found.filter(place > F.col("_first")).select(*_KEY, "line", (F.col("line") + F.col("length") - 1).cast("int").alias("last"))


def repeated_runs(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """Maximal runs of lines that repeat earlier ones, as (doc_id, _text, runs).

    ``runs`` is an ordered array of (first, last) line numbers, from 0,
    counting only lines with a word.  Every stretch of at least ``min_words``
    words that occurs before, in a document with a smaller doc_id or earlier
    in the same one, lies in a run.  ``_text`` is the xxhash64 of the text:
    rows that share a doc_id are different documents unless their texts are
    equal.  Equal rows count as one and don't repeat each other.
    """
    lines = storage.durable(_lines(docs).distinct())
    total = lines.count()
    in_order = F.shiftright(F.col("_order.a"), 40) * F.lit(1 + total // SLICE_ROWS) / (1 << 24)
    rows = _ranked(lines, None, "content", F.floor(in_order))

    # The lines that a position needs to reach min_words, as far as they follow each other.
    by_line = Window.partitionBy(*_KEY).orderBy("line")
    rows = rows.withColumn("_stretch", F.col("line") - F.row_number().over(by_line))
    stretch = Window.partitionBy(*_KEY, "_stretch")
    rows = rows.withColumn("_upto", F.sum("words").over(stretch.orderBy("line")))
    rows = rows.withColumn("_start", F.col("_upto") - F.col("words"))
    needed = stretch.orderBy("_start").rangeBetween(0, min_words - 1)
    enough = F.max("_upto").over(needed) - F.col("_start") >= min_words
    rows = storage.durable(rows.select(*_KEY, "line", "rank", F.when(enough, F.count(F.lit(1)).over(needed)).alias("length")))

    repeats = None
    known = 1  # the ranks tell the order by so many lines
    while True:
        # A block of up to 2 * known lines is told by the ranks of its first and its last ``known`` lines.
        asked = rows.filter(F.col("length").between(known, 2 * known - 1))
        last = rows.select(*_KEY, F.col("line").alias("_end"), F.col("rank").alias("_last_rank"))
        asked = tables.joined(asked.withColumn("_end", F.col("line") + F.col("length") - known), last, [*_KEY, "_end"])
        asked = asked.select(*_KEY, "line", "length", F.struct("length", "rank", "_last_rank").alias("_block"))
        found = storage.durable(_later_copies(storage.durable(asked)))
        repeats = found if repeats is None else repeats.unionByName(found)
        if rows.filter(F.col("length") >= 2 * known).isEmpty():
            break
        ahead = by_line.rangeBetween(known, known)
        rows = rows.withColumn("_next", F.max("rank").over(ahead)).filter("_next is not null")
        rows = _ranked(rows.withColumnRenamed("rank", "_rank"), "_rank", "_next", F.floor(F.col("_order") / SLICE_ROWS))
        known *= 2

    reach = F.max("last").over(by_line.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reach >= F.col("line") - 1, 0).otherwise(1)
    runs = repeats.withColumn("_begins", begins).withColumn("_run", F.sum("_begins").over(by_line))
    runs = runs.groupBy(*_KEY, "_run").agg(F.min("line").alias("first"), F.max("last").alias("last"))
    return runs.groupBy(*_KEY).agg(F.array_sort(F.collect_list(F.struct("first", "last"))).alias("runs"))


def _without(text: Column, runs: Column) -> Column:
    """The text without the lines of its runs: the slices between them, put together."""
    lines = F.split(text, _LINE_BREAK)
    # Leading blank lines are a piece of their own number, like any other line.
    bounds = F.concat(F.array(F.struct(F.lit(-1).alias("first"), F.lit(-1).alias("last"))), runs)
    starts = F.transform(bounds, lambda r: r["last"] + 1)
    ends = F.concat(F.transform(runs, lambda r: r["first"]), F.array(F.size(lines)))
    slices = F.zip_with(starts, ends, lambda a, b: F.slice(lines, a + 1, F.greatest(b - a, F.lit(0))))
    return F.array_join(F.flatten(slices), "\n")


@tables.keeping_columns("doc_id", "text", "removed_lines")
def without_repeats(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``docs`` with repeated runs removed from ``text``, and ``removed_lines``, their number of lines.

    All rows stay; a text of which nothing is left is empty.  Null and empty
    texts, and texts without repeats, are returned as they are.  Rows of one
    doc_id are told apart by their texts.  A column ``removed_lines`` that
    ``docs`` has already is replaced.
    """
    rows = docs.withColumn("_text", F.xxhash64("text"))
    found = tables.joined(rows, repeated_runs(docs, min_words).withColumnRenamed("runs", "_runs"), _KEY, "left")
    removed = F.aggregate("_runs", F.lit(0), lambda n, r: n + r["last"] - r["first"] + 1)
    text = F.when(F.col("_runs").isNull(), F.col("text")).otherwise(_without(F.col("text"), F.col("_runs")))
    return found.withColumn("text", text).withColumn("removed_lines", F.coalesce(removed, F.lit(0))).drop("_runs", "_text")


@tables.keeping_columns("doc_id", "text", "n_chars")
def first_copies(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The rows of ``docs`` without repeated runs, in the same columns; documents of which nothing is left go."""
    left = without_repeats(docs, min_words).filter((F.col("removed_lines") == 0) | F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        left = left.withColumn("n_chars", F.when(F.col("removed_lines") > 0, F.length("text")).otherwise(F.col("n_chars")))
    return left.select(docs.columns)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's text without line runs of 50 words or more that occur earlier."""
    return without_repeats(tables.documents(spark, data_dir)).select("doc_id", "text", "removed_lines")
