"""Operators on whole documents leave other columns alone, whatever their names."""

import random

from pyspark.sql import functions as F

from plinth.llm import line_rules, mixture, repeated_lines, simhash

CLASHING = ["_size", "_draw", "_source", "_text", "_runs", "_verdict", "_copies", "_own", "_own_1", "removed_lines", "id", "code", "n"]


def documents(spark):
    rng = random.Random(4)
    words = [f"{a}{b}" for a in ("ri", "bo", "ba", "sto", "la") for b in ("ver", "at", "nk", "ne", "ke", "w", "st")]
    texts = ["\n".join(" ".join(rng.choices(words, k=20)).capitalize() + "." for _ in range(4)) for _ in range(8)]
    rows = [(i, t, "ab"[i % 2]) for i, t in enumerate([*texts, texts[0], None])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    # Each column tells its own name and its row.
    return docs.withColumns({c: F.concat(F.lit(f"{c} of "), "doc_id") for c in CLASHING})


def test_other_columns_pass_through(spark):
    docs = documents(spark)
    for work in (mixture.mixed, repeated_lines.first_copies, simhash.one_of_each, line_rules.good_documents):
        out = work(docs)
        rows = out.collect()
        assert out.columns == docs.columns and len(rows) >= 8, work
        assert all(r[c] == f"{c} of {r.doc_id}" for r in rows for c in CLASHING), work


def test_removed_lines_are_counted_beside_other_columns(spark):
    out = repeated_lines.without_repeats(documents(spark))
    removed = {r.doc_id: (r.removed_lines, r["_runs"]) for r in out.collect()}
    assert removed == {i: (4 if i == 8 else 0, f"_runs of {i}") for i in range(10)}
    assert out.columns.count("removed_lines") == 1


def test_columns_of_one_name(spark):
    docs = documents(spark).select("doc_id", "text", "source", F.lit(1).alias("x"), F.lit(2).alias("x"))
    for work in (mixture.mixed, repeated_lines.first_copies, simhash.one_of_each, line_rules.good_documents):
        assert {tuple(r)[3:] for r in work(docs).collect()} == {(1, 2)}
