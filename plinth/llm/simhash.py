"""SimHash fingerprints and groups of near-duplicate documents.

Fingerprints within a few bits of each other are found with an index in
Gray order.  Neighbours in that order share most of their bits.  A node of
the index keeps the bits that all fingerprints below it share; its children
keep only the rest, so differences add up on the way down and a whole group
is left as soon as they pass the limit.

The upper nodes are spread over the cluster.  A node with more fingerprints
than a task should hold is split: its free bits are cut into one block more
than the allowed number of differing bits, and each block that is added to
the shared pattern makes a child.  Two fingerprints within the limit agree
on at least one block, so they meet below some child, and none is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.operators import joins
from plinth.operators.components import connected_components
from plinth.sources import storage

BITS = 64
# Children per index node.
FAN = 8
# Fingerprints below one distributed node; a node with more is split.
NODE_ROWS = 20_000
# Fingerprints that descend the index at once.
QUERY_ROWS = 4_096
_SHINGLES_AT_ONCE = 1 << 16


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """64-bit SimHash of the word shingles of a text, as a signed integer.

    Words are separated by ASCII white space and A-Z lower-cased.  Repeated
    shingles count each time.  A text shorter than a shingle is one shingle;
    one without words has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = (ends - sizes).tolist()
    ends = ends.tolist()[min(shingle_words, len(words)) - 1 :]
    digest = xxhash.xxh64_intdigest
    set_bits = np.zeros(BITS, np.int64)
    for i in range(0, len(ends), _SHINGLES_AT_ONCE):
        part = ends[i : i + _SHINGLES_AT_ONCE]
        hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts[i:], part)], np.uint64)
        set_bits += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * set_bits > len(ends), bitorder="little").view(np.int64)[0])


def fingerprints(text: Column, shingle_words: int = 3) -> Column:
    @F.arrow_udf("bigint")
    def hashed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t.as_py(), shingle_words) for t in texts], pa.int64())

    return hashed(text)


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """Position of each code in the reflected binary (Gray) order."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The integers of many ranges, one range after the other."""
    ends = np.cumsum(sizes)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + sizes, sizes)


class GrayIndex:
    """Index over fingerprints that belong to groups; only members of one group are compared.

    ``group`` must be ascending and the codes of a group in Gray order.
    """

    def __init__(self, group: np.ndarray, codes: np.ndarray):
        self.codes = codes
        self.levels: list[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]] = []
        pattern, shared = codes, np.full(len(codes), np.uint64(2**64 - 1))
        owner, last = group, np.arange(len(codes))
        first_child = n_children = np.zeros(len(codes), np.int64)
        while True:
            begins = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]])
            place = np.arange(len(owner)) - np.repeat(begins, np.diff(np.r_[begins, len(owner)]))
            heads = np.flatnonzero(place % FAN == 0)
            sizes = np.diff(np.r_[heads, len(owner)])
            differs = np.bitwise_or.reduceat(pattern ^ np.repeat(pattern[heads], sizes), heads)
            common = np.bitwise_and.reduceat(shared, heads) & ~differs
            # What the parent holds is taken out of the children.
            self.levels.append((pattern, shared & ~np.repeat(common, sizes), first_child, n_children, last))
            one_root_each = len(heads) == len(begins)
            pattern, shared = pattern[heads] & common, common
            owner, last = owner[heads], last[heads + sizes - 1]
            first_child, n_children = heads, sizes
            if one_root_each:
                self.levels.append((pattern, shared, first_child, n_children, last))
                self.root = np.repeat(np.arange(len(begins)), np.diff(np.r_[np.searchsorted(group, owner), len(codes)]))
                return

    def later_neighbours(self, rows: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (row, other) of one group with row < other and at most ``max_bits`` differing bits."""
        node, differing = self.root[rows], np.zeros(len(rows), np.int64)
        for depth in range(len(self.levels) - 1, -1, -1):
            pattern, own_bits, first_child, n_children, last = self.levels[depth]
            differing = differing + np.bitwise_count((self.codes[rows] ^ pattern[node]) & own_bits[node])
            keep = (differing <= max_bits) & (last[node] > rows)
            rows, node, differing = rows[keep], node[keep], differing[keep]
            if depth:
                sizes = n_children[node]
                rows, differing, node = np.repeat(rows, sizes), np.repeat(differing, sizes), _ranges(first_child[node], sizes)
        return rows, node


def _unite(parent: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair; a set's root is its smallest member."""
    while len(a):
        while (parent[a] != a).any():
            a = parent[a]
        while (parent[b] != b).any():
            b = parent[b]
        apart = a != b
        a, b = np.minimum(a, b)[apart], np.maximum(a, b)[apart]
        np.minimum.at(parent, b, a)


def _links(max_bits: int):
    """Links that hold together the near neighbours below the nodes of one partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches)) if (batches := list(batches)) else None
        if table is None or not table.num_rows:
            return
        mask, pattern, code, ids = (table[c].to_numpy() for c in ("mask", "pattern", "code", "id"))
        code = code.view(np.uint64)
        order = np.lexsort((gray_rank(code), pattern, mask))
        mask, pattern, code, ids = mask[order], pattern[order], code[order], ids[order]
        group = np.cumsum(np.r_[False, (mask[1:] != mask[:-1]) | (pattern[1:] != pattern[:-1])])
        index, parent = GrayIndex(group, code), np.arange(len(code))
        for i in range(0, len(code), QUERY_ROWS):
            _unite(parent, *index.later_neighbours(np.arange(i, min(i + QUERY_ROWS, len(code))), max_bits))
        root = parent
        while (root != parent[root]).any():
            root = parent[root]
        linked = np.flatnonzero(root != np.arange(len(code)))
        yield pa.RecordBatch.from_arrays([pa.array(ids[linked]), pa.array(ids[root[linked]])], ["src", "dst"])

    return run


def _split(nodes: DataFrame, max_bits: int) -> DataFrame:
    """Children of index nodes: each shares one block more of the free bits."""

    @F.arrow_udf("array<bigint>")
    def child_masks(masks: pa.Array) -> pa.Array:
        known: dict[int, list[int]] = {}
        for m in set(masks.to_pylist()):
            free = [b for b in range(BITS) if not m >> b & 1]
            blocks = [sum(1 << b for b in free[k :: max_bits + 1]) for k in range(max_bits + 1)]
            known[m] = np.array([(m | x) & (2**64 - 1) for x in blocks], np.uint64).view(np.int64).tolist()
        return pa.array([known[m] for m in masks.to_pylist()], pa.list_(pa.int64()))

    wider = nodes.withColumn("mask", F.explode(child_masks("mask")))
    return wider.withColumn("pattern", F.col("code").bitwiseAND(F.col("mask")))


def near_links(codes: DataFrame, max_bits: int = 3) -> DataFrame:
    """(src, dst) links between the ids of distinct fingerprints at most ``max_bits`` apart.

    ``codes`` has id and code, each code once.  The links are a spanning
    subset: two fingerprints within the limit are always connected, but not
    always by a link of their own.
    """
    nodes = _split(codes.select("id", "code", F.lit(0).cast("long").alias("mask")), max_bits)
    ready = None
    while True:
        sizes = nodes.groupBy("mask", "pattern").agg(F.count(F.lit(1)).alias("_n"))
        # Fewer nodes than rows / NODE_ROWS can be this large; with few free bits left a node is small by itself.
        large = sizes.filter(f"_n > {NODE_ROWS} and bit_count(mask) < {BITS - 2 * max_bits}").select("mask", "pattern")
        if large.isEmpty():
            done = nodes
        else:
            done = nodes.join(large, ["mask", "pattern"], "left_anti")
        ready = done if ready is None else ready.unionByName(done)
        if done is nodes:
            break
        nodes = _split(nodes.join(large, ["mask", "pattern"], "left_semi"), max_bits)
    return ready.repartition("mask", "pattern").mapInArrow(_links(max_bits), "src bigint, dst bigint")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row of ``docs``.

    Documents are linked when their fingerprints differ in at most
    ``max_bits`` bits; component_id is the smallest doc_id that links reach.
    Copies share a fingerprint and are compared once.  Null and empty texts
    have fingerprint 0 and are linked like any other.  A row without doc_id
    gets the component of its fingerprint.
    """
    rows = storage.durable(docs.select(F.col("doc_id").alias("id"), fingerprints(F.col("text"), shingle_words).alias("code")))
    return _grouped(rows, max_bits).select(F.col("id").alias("doc_id"), F.col("code").alias("fingerprint"), "component_id")


def _grouped(rows: DataFrame, max_bits: int) -> DataFrame:
    """Add component_id, the smallest id that links reach, to checkpointed ``rows`` with id and code."""
    codes = storage.durable(rows.groupBy("code").agg(F.min("id").alias("id")))
    known = codes.filter("id is not null")
    component = connected_components(known.select("id"), near_links(known, max_bits))
    by_code = codes.join(component, "id", "left").select("code", F.col("component").alias("component_id"))
    return joins.lookup(rows, storage.durable(by_code), "code")


@tables.keeping_columns("doc_id", "text")
def one_of_each(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """One row of every near-duplicate group of ``docs``, that with the smallest doc_id; columns stay as they are.

    Rows are grouped by numbers of their own, so rows without doc_id count
    like any other; one is kept only where its group has no doc_id.  Of rows
    that share doc_id and text, one is kept.
    """
    key = ["doc_id", "_text"]
    text_hash = F.xxhash64("text").alias("_text")
    code = fingerprints(F.col("text"), shingle_words).alias("code")
    rows = storage.durable(docs.select(F.monotonically_increasing_id().alias("id"), "doc_id", text_hash, code))
    distinct = _grouped(rows, max_bits).groupBy("component_id", *key).agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("missing"), *key, "n")).alias("first")
    kept = storage.durable(distinct.groupBy("component_id").agg(first).select("first.*"))
    keyed = docs.withColumn("_text", F.xxhash64("text"))
    out = tables.joined(keyed, kept.filter("n = 1").select(*key), key, "left_semi").select(docs.columns)
    repeated = kept.filter("n > 1").select(*key)
    if repeated.isEmpty():
        return out
    copies = tables.joined(keyed, repeated, key, "left_semi")
    row = F.min_by(F.struct(*docs.columns), F.xxhash64(*docs.columns)).alias("_row")
    return out.unionByName(copies.groupBy(*key).agg(row).select("_row.*"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint in hexadecimal and near-duplicate group of every document."""
    found = near_duplicates(tables.documents(spark, data_dir))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
