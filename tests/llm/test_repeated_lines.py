"""Removal of repeated line runs against a direct search, on made-up texts."""

import random

from plinth.llm import repeated_lines


def brute(rows, min_words):
    """Texts without lines that lie in a stretch of min_words words found earlier."""
    docs = {i: [x for x in t.split("\n")] for i, t in rows if t}
    places = {}
    gone = set()
    for i in sorted(docs):
        for a in range(len(docs[i])):
            words = 0
            for b in range(a, len(docs[i])):
                words += len(docs[i][b].split())
                if words >= min_words:
                    key = tuple(docs[i][a : b + 1])
                    if key in places:
                        gone.update((i, x) for x in range(a, b + 1))
                    else:
                        places[key] = i, a
                    break
    return {i: "\n".join(x for n, x in enumerate(docs[i]) if (i, n) not in gone) if i in docs else t for i, t in rows}


def test_matches_direct_search(spark):
    rng = random.Random(3)
    lines = [" ".join(rng.choices("abcdefgh", k=rng.choice([1, 1, 2, 3, 9]))) for _ in range(14)]
    passages = [rng.choices(lines, k=rng.randrange(2, 12)) for _ in range(6)]
    rows = []
    for i in range(60):
        parts = [rng.choice(passages) if rng.random() < 0.5 else rng.choices(lines, k=3) + [f"only here {i}"] for _ in range(4)]
        rows.append((i, "\n".join(x for p in parts for x in p)))
    rows += [(100, rows[5][1]), (101, None), (102, ""), (103, "a\n" * 3 + "a")]
    want = brute(rows, 10)
    found = repeated_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"), 10).collect()
    assert {r.doc_id: r.text for r in found} == want
    assert sum(r.removed_lines > 0 for r in found) > 20


def test_blank_lines_follow_their_line(spark):
    long = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"\n\none\n\n{long}\n \ntwo"), (2, f"three\n{long}\n\nfour\n"), (3, f"five\n\n{long}")]
    found = repeated_lines.without_repeats(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "three\nfour\n", 3: "five\n"}


def test_first_copies_drops_emptied_rows_and_keeps_columns(spark):
    long = " ".join(f"w{i}" for i in range(60))
    schema = "doc_id long, text string, runs int, removed_lines int, n_chars long"
    rows = [(1, long, 1, 5, 7), (2, long, 2, 6, 7), (None, "x", 3, 7, 1), (3, f"a\n{long}", None, 8, 7), (1, long, 1, 5, 7)]
    docs = spark.createDataFrame(rows, schema)
    kept = repeated_lines.first_copies(docs)
    assert kept.columns == docs.columns
    # A missing doc_id comes first.  Equal rows are one document.
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[0], rows[2], (3, "a", None, 8, 1)], key=str)
    assert repeated_lines.first_copies(docs.limit(0)).collect() == []


def test_first_copies_drops_rows_with_only_blank_lines_left(spark):
    run = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(1, run), (2, f"\n \t\n{run}\n\n")], "doc_id long, text string")
    assert [r.doc_id for r in repeated_lines.first_copies(docs).collect()] == [1]
