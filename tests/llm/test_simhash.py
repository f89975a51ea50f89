"""SimHash groups against a comparison of all pairs, on made-up texts."""

import random

import xxhash

from plinth.llm import simhash


def brute_fingerprint(text):
    words = [w for w in (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")).encode().split()]
    shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s, seed=42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def brute_groups(rows, max_bits=3):
    codes = {i: brute_fingerprint(t) for i, t in rows}
    label = {i: i for i in codes}
    changed = True
    while changed:
        changed = False
        for a in codes:
            for b in codes:
                if (codes[a] ^ codes[b]).bit_count() <= max_bits and label[a] > label[b]:
                    label[a], changed = label[b], True
    return codes, label


def made_up_rows():
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    texts = [" ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 3, 40, 400]))) for _ in range(60)]
    for t in texts[:40]:
        words = t.split()
        for _ in range(rng.randrange(4)):
            words[rng.randrange(len(words))] = rng.choice(vocabulary)
        texts.append(" ".join(words))
    texts += [texts[3]] * 5 + [None, "", " \n\t", "Word", "word", "É é É", "é É é"]
    return list(enumerate(texts))


def test_groups_match_all_pairs(spark):
    rows = made_up_rows()
    codes, label = brute_groups(rows)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in found} == codes
    assert {r.doc_id: r.component_id for r in found} == label
    assert len(set(label.values())) < len(rows)


def test_nodes_are_split_without_losing_links(spark, monkeypatch):
    rows = made_up_rows()
    monkeypatch.setattr(simhash, "NODE_ROWS", 2)
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.component_id for r in found} == brute_groups(rows)[1]


def test_empty_table_missing_ids_and_repeated_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert simhash.near_duplicates(empty).collect() == []
    rows = [(1, "a b c d"), (1, "a b c d"), (None, "a b c d"), (None, "x y z"), (4, "x y z")]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.component_id) for r in found.collect()) == [(0, 1), (0, 4), (1, 1), (1, 1), (4, 4)]


def test_one_of_each_keeps_columns(spark):
    rows = [(2, "a b c d", "x", 1), (1, "a b c d", "y", 2), (3, "completely different words here", "z", 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, code string, component_id int")
    kept = simhash.one_of_each(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect())) == [rows[1], rows[2]]


def test_one_of_each_with_missing_and_repeated_ids(spark):
    rows = [(1, "a b c d", "x"), (1, "a b c d", "x"), (None, "a b c d", "x"), (None, "only here and nowhere else", "y")]
    rows += [(None, "twice without any id", "z")] * 2 + [(5, "one id for two texts", "v"), (5, "something entirely different again", "w")]
    kept = simhash.one_of_each(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted({rows[0], *rows[3:]}, key=str)
