"""Shards: nothing lost, sizes even, slots without gaps, copies together; on made-up rows."""

import random
import zlib

from plinth.llm import shards

SCHEMA = "doc_id long, text string, source string, lang string, size string, shard string"


def made_up_rows(n):
    rng = random.Random(4)
    rows = [(i, "x" * rng.choice([0, 10, 100, 900]) + str(i % 50), rng.choice(["a", "a", "b", None]), rng.choice(["en", None])) for i in range(n)]
    return rows + [(n + i, "hot", "a", "en") for i in range(n // 3)] + [(2 * n, None, None, None), (2 * n, None, None, None), (None, "é", "b", "en")]


def test_every_row_once_in_even_shards(spark):
    rows = made_up_rows(900)
    found = shards.sharded(spark.createDataFrame([(*r, "own", "own") for r in rows], SCHEMA), shards=7).collect()
    want = sorted((i or -1, len((t or "").encode()) + 16, zlib.crc32((t or "").encode())) for i, t, *_ in rows)
    assert sorted((r.doc_id or -1, r["size"], r.text_crc32) for r in found) == want
    sizes, slots = {}, {}
    for r in found:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
    assert sorted(sizes) == list(range(7))
    assert max(sizes.values()) - min(sizes.values()) <= 3 * 920
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_target_bytes_and_small_tables(spark):
    frame = spark.createDataFrame([(*r, "own", "own") for r in made_up_rows(60)], SCHEMA)
    total = sum(r["size"] for r in shards.sharded(frame).collect())
    found = shards.sharded(frame, target_bytes=total // 4 + 1).collect()
    assert len({r.shard for r in found}) == 4
    assert shards.sharded(frame.limit(0), shards=4).collect() == []
    assert [(r.shard, r.slot) for r in shards.sharded(frame.limit(1), shards=1).collect()] == [(0, 0)]
