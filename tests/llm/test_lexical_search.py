"""Ranked search against a direct calculation, on made-up documents and the small tables."""

import math
import random
import re
from collections import Counter

from plinth.llm import lexical_search, tables


def terms(text):
    folded = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", folded)


def brute(docs, items, k=50):
    counted = [(i, Counter(terms(t))) for i, t in docs]
    counted = [(i, c, sum(c.values())) for i, c in counted if c]
    documents, total = len(counted), sum(n for _, _, n in counted)
    df = Counter(t for _, c, _ in counted for t in c)
    asked = {}
    for i, text in items:
        asked.setdefault(i, set()).update(terms(text))
    found = []
    for item, wanted in asked.items():
        scores = []
        for i, c, n in counted:
            m = 50 + 50 * n * documents // total
            weight = lambda t: math.floor(1000 * math.log((2 * documents + 2) / (2 * df[t] + 1)))
            score = sum(weight(t) * (1_000_000_000 * c[t] // (1000 * c[t] + 20 * m)) for t in wanted if t in c)
            if score > 0 and i is not None:
                scores.append((-score, i))
        found += [(item, rank + 1, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:k])]
    return sorted(found, key=str)


def made_up(count, seed=3):
    rng = random.Random(seed)
    words = [a + b for a in ("ka", "lo", "mi", "É", "re", "7") for b in ("", "n", "Sta", "x", "vü", "ß")]
    text = lambda: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", " "]) for _ in range(int(rng.paretovariate(0.8) * 4) % 900))
    return [(i, text()) for i in range(count)]


def test_matches_direct_calculation(spark, monkeypatch):
    monkeypatch.setattr(lexical_search, "SEGMENT", 90)
    monkeypatch.setattr(lexical_search, "VISIT_CELLS", 400)
    monkeypatch.setattr(lexical_search, "ITEM_BLOCK", 6)
    monkeypatch.setattr(lexical_search, "_PIECE", 50)
    docs = made_up(600)
    docs += [(i, docs[5][1]) for i in range(600, 640)]  # ties
    docs += [(7, docs[7][1]), (None, "Kan lost"), (700, None), (701, ""), (702, " .,-"), (703, "kan " * 20_000)]
    items = [(i, t[:60]) for i, t in made_up(11, 4)] + [(20, None), (21, ""), (22, "unknown"), (3, "lon"), (None, "kan Lo")]
    frame = spark.createDataFrame([(*d, 1, "x") for d in docs], "doc_id long, text string, score int, item string").repartition(3)
    found = lexical_search.ranked(frame, spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, doc_id int"))
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect()), key=str) == brute(docs, items)


def test_benchmark_of_small_tables(spark, small):
    pairs = lambda table: [tuple(r)[:2] for r in table.collect()]
    expected = brute(pairs(tables.documents(spark, small).select("doc_id", "text")), pairs(tables.benchmark(spark, small)))
    assert sorted(map(tuple, lexical_search.benchmark_matches(spark, small).collect()), key=str) == expected


def test_no_documents_or_items(spark):
    docs = spark.createDataFrame([(1, "one two")], "doc_id long, text string")
    items = docs.withColumnRenamed("doc_id", "item_id")
    assert lexical_search.ranked(docs.limit(0), items).collect() == []
    assert lexical_search.ranked(docs, items.limit(0)).collect() == []


def test_bounds_skip_strata():
    import numpy as np

    rng = np.random.default_rng(1)
    m, docs, words, tfs = np.sort(rng.integers(50, 2000, 4000)), np.arange(4000), np.zeros(4000, int), np.ones(4000, int)
    best = lexical_search.Best(1, 10)
    scored = lexical_search.search_segment(docs, m, docs, words, tfs, np.full((300, 1), 5.0), best)
    assert best.ids[0].tolist() == list(range(10)) and scored < len(docs)
