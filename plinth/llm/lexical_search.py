"""Exact ranked search for words over a length-stratified index.

Long documents count for less: a document's normaliser m grows with its
number of terms.  The index is kept in segments of bounded size.  Within a
segment, documents with equal m form a stratum, and the stratum's postings
are ordered by tf (how often a term occurs in a document).  All documents of
a stratum share m, so a posting's impact depends on tf alone and is computed
once for each tf.

The highest tf of each term bounds the score that any document of a stratum
can reach.  A search visits strata from the highest bound down, and skips a
stratum for every item whose k-th best score so far is above its bound.

Segments are searched where they lie; only the best k documents of an item
in each task are brought together.  Items are searched in blocks, so that
their terms and weights fit in a task however many items there are.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.sources import storage

# Every character is part of a term but ASCII ones that are neither letters nor digits.
TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# For UTF-8 bytes: separators become spaces and A-Z become a-z.
_FOLD = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))

# Most items, and about as many different terms, that are searched at once.
ITEM_BLOCK = 500
TERM_BLOCK = 10_000
# Documents in a segment of the index.
SEGMENT = 8_192
# Cells (documents times terms) scored at once.
VISIT_CELLS = 1 << 20
# Bytes of a text split into words at once.
_PIECE = 1 << 20

_COUNTED = "doc_id bigint, length bigint, terms array<int>, tfs array<int>"
_FOUND = "item int, doc_id bigint, score bigint"


def item_terms(items: DataFrame) -> DataFrame:
    """(item_id, term): the different terms of each item; rows with one item_id form one item."""
    lower = F.translate("text", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return items.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(TERM), 0)).alias("term")).distinct()


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text in portions, with empty strings among them."""
    text, start = text.translate(_FOLD), 0
    while start < len(text):
        end = text.find(b" ", start + _PIECE)
        end = len(text) if end < 0 else end
        yield text[start:end].split(b" ")
        start = end


def count_terms(docs: DataFrame, vocabulary: list[str]) -> DataFrame:
    """(doc_id, length, terms, tfs): number of all terms of a document, and how often it has those of ``vocabulary``.

    ``terms`` are positions in the vocabulary.  Documents without any term are left out.
    """
    numbers = {term.encode(): i for i, term in enumerate(vocabulary)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, lengths, ends, terms, tfs = [], [], [0], [], []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                found, length = Counter(), 0
                for words in _words(text.as_buffer().to_pybytes() if text.is_valid else b""):
                    length += len(words) - words.count(b"")
                    found.update(map(numbers.get, words))
                if length:
                    found.pop(None, None)
                    ids.append(doc_id)
                    lengths.append(length)
                    terms.extend(found)
                    tfs.extend(found.values())
                    ends.append(len(terms))
            ends = pa.array(ends, pa.int32())
            columns = [pa.array(ids, pa.int64()), pa.array(lengths, pa.int64())]
            columns += [pa.ListArray.from_arrays(ends, pa.array(values, pa.int32())) for values in (terms, tfs)]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "length", "terms", "tfs"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(count, _COUNTED)


def impact(tf: np.ndarray, m: np.ndarray | int) -> np.ndarray:
    return 1_000_000_000 * tf // (1000 * tf + 20 * m)


class Best:
    """The k best documents of each item so far: highest scores first, ties to the smaller doc_id."""

    def __init__(self, items: int, k: int):
        self.k, self.scores, self.ids = k, [np.zeros(0)] * items, [np.zeros(0, np.int64)] * items
        # A document must reach this score; 1, as scores of 0 don't count.
        self.least = np.ones(items)

    def add(self, items: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has one row per document and one column per item."""
        enough = scores >= self.least[items]
        for column in np.flatnonzero(enough.any(axis=0)):
            item, rows = items[column], enough[:, column]
            own, own_ids = np.r_[self.scores[item], scores[rows, column]], np.r_[self.ids[item], ids[rows]]
            order = np.lexsort((own_ids, -own))[: self.k]
            self.scores[item], self.ids[item] = own[order], own_ids[order]
            if len(order) == self.k:
                self.least[item] = own[order[-1]]


def search_segment(ids: np.ndarray, m: np.ndarray, docs: np.ndarray, terms: np.ndarray, tfs: np.ndarray, weights: np.ndarray, best: Best) -> int:
    """Search one segment for all items and return how many pairs of document and item were scored.

    ``docs``, ``terms`` and ``tfs`` are its postings: position of the
    document, number of the term, frequency.  ``weights`` has one row per
    term and one column per item.  Every score is a whole number below 2**53,
    so sums of doubles are exact.
    """
    normalisers, stratum = np.unique(m, return_inverse=True)
    # Postings by stratum, then by tf.
    order = np.lexsort((tfs, stratum[docs]))
    docs, terms, tfs = docs[order], terms[order], tfs[order]
    of = stratum[docs]
    # One impact for each tf of a stratum.
    first = np.r_[True, (np.diff(of) != 0) | (np.diff(tfs) != 0)] if len(of) else np.zeros(0, bool)
    impacts = impact(tfs[first], normalisers[of[first]]).astype(float)[np.cumsum(first) - 1]
    starts = np.searchsorted(of, np.arange(len(normalisers) + 1))
    sizes = np.bincount(stratum, minlength=len(normalisers))
    members = np.argsort(stratum, kind="stable")
    offsets = np.r_[0, np.cumsum(sizes)]
    width = max(1, VISIT_CELLS // max(1, len(weights)))

    bounds = np.empty((len(normalisers), weights.shape[1]))
    for low in range(0, len(normalisers), width):
        high = min(low + width, len(normalisers))
        peaks = np.zeros((high - low, len(weights)))
        part = slice(starts[low], starts[high])
        peaks[of[part] - low, terms[part]] = impacts[part]  # the last posting has the highest tf
        bounds[low:high] = peaks @ weights

    scored = 0
    visits = np.argsort(-bounds.max(axis=1), kind="stable")
    place = np.empty(len(ids), np.int64)
    while len(visits):
        # As many strata as fit, or a part of one after the other if it is large.
        taken = max(1, int(np.searchsorted(np.cumsum(sizes[visits]), width, side="right")))
        now, visits = visits[:taken], visits[taken:]
        wanted = np.flatnonzero((bounds[now] >= best.least).any(axis=0))
        if not len(wanted):
            continue
        rows = np.concatenate([members[offsets[s] : offsets[s + 1]] for s in now])
        postings = np.concatenate([np.arange(starts[s], starts[s + 1]) for s in now])
        place[rows] = np.arange(len(rows))
        at = place[docs[postings]]
        for low in range(0, len(rows), width):
            part = slice(None) if len(rows) <= width else (at >= low) & (at < low + width)
            matrix = np.zeros((min(width, len(rows) - low), len(weights)))
            matrix[at[part] - low, terms[postings[part]]] = impacts[postings[part]]
            best.add(wanted, ids[rows[low : low + width]], matrix @ weights[:, wanted])
            scored += len(matrix) * len(wanted)
    return scored


def _best_of_tasks(counted: DataFrame, documents: int, total: int, pairs: np.ndarray, shape: tuple[int, int], k: int) -> DataFrame:
    """(item, doc_id, score): the best k documents of every item in each task.  ``pairs``: term, item, weight."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, best = np.zeros(shape), Best(shape[1], k)
        weights[pairs[0], pairs[1]] = pairs[2]
        waiting, rows = [], 0

        def segment() -> None:
            table = pa.Table.from_batches(waiting).combine_chunks()
            ends = table["terms"].combine_chunks().offsets.to_numpy()
            m = 50 + 50 * table["length"].to_numpy() * documents // total
            docs = np.repeat(np.arange(table.num_rows), np.diff(ends))
            terms, tfs = (table[c].combine_chunks().flatten().to_numpy() for c in ("terms", "tfs"))
            search_segment(table["doc_id"].to_numpy(), m, docs, terms, tfs.astype(np.int64), weights, best)

        for batch in batches:
            for start in range(0, batch.num_rows, SEGMENT):
                part = batch.slice(start, SEGMENT)
                if rows + part.num_rows > SEGMENT:
                    segment()
                    waiting, rows = [], 0
                waiting.append(part)
                rows += part.num_rows
        if rows:
            segment()
        found = [np.full(len(ids), item, np.int32) for item, ids in enumerate(best.ids)]
        columns = [np.concatenate(found), np.concatenate(best.ids), np.concatenate(best.scores).astype(np.int64)]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["item", "doc_id", "score"])

    return counted.filter(F.col("doc_id").isNotNull()).mapInArrow(search, _FOUND)


def _search_block(docs: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    """(item_id, doc_id, score): candidates for the items of one block, given by their terms."""
    spark = docs.sparkSession
    rows = asked.collect()  # bounded by the size of a block
    vocabulary = sorted({r["term"] for r in rows})
    items = list(dict.fromkeys(r["item_id"] for r in rows))
    counted = storage.durable(count_terms(docs, vocabulary))
    documents, total = counted.agg(F.count(F.lit(1)), F.sum("length")).first()
    term_number, item_number = ({value: i for i, value in enumerate(values)} for values in (vocabulary, items))
    df = np.zeros(len(vocabulary))
    for term, n in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        df[term] = n
    weight = np.floor(1000 * np.log((2 * documents + 2) / (2 * df + 1)))
    terms = np.array([term_number[r["term"]] for r in rows], np.int64)
    pairs = np.array([terms, [item_number[r["item_id"]] for r in rows], weight[terms]]).astype(np.int64)
    names = spark.createDataFrame(list(enumerate(items)), f"item int, item_id {asked.schema['item_id'].dataType.simpleString()}")
    found = _best_of_tasks(counted, documents, total or 1, pairs, (len(vocabulary), len(items)), k)
    return found.join(F.broadcast(names), "item").select("item_id", "doc_id", "score")


def ranked(docs: DataFrame, items: DataFrame, k: int = 50) -> DataFrame:
    """(item_id, rank, doc_id, score): the ``k`` best documents for the terms of every item.

    ``docs`` needs doc_id and text, ``items`` item_id and text; other columns
    are ignored.  A document scores a term by its rarity times
    tf / (tf + m / 50), in whole numbers; documents without any of the terms,
    or only with terms that nearly all documents have, score 0 and are not
    returned.  Equal scores are ordered by doc_id.  Null and empty texts have
    no terms.  Repeated documents are ranked each by itself.  Documents
    without doc_id count for the rarity of terms and the mean length, but are
    not returned.  Items that share an item_id, or have none, are searched as
    one with all their terms.
    """
    asked = storage.durable(item_terms(items))
    pairs, count = asked.agg(F.count(F.lit(1)), F.count_distinct(F.struct("item_id"))).first()
    blocks = 1 + max(pairs // TERM_BLOCK, count // ITEM_BLOCK)
    block: Column = F.pmod(F.xxhash64("item_id"), F.lit(blocks))
    found = None
    for number in range(blocks if pairs else 0):
        part = _search_block(docs, asked.filter(block == number), k)
        found = part if found is None else found.unionByName(part)
    if found is None:
        found = asked.select("item_id", F.lit(0).cast("long").alias("doc_id"), F.lit(0).cast("long").alias("score"))
    best_first = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best, to find leaked benchmark passages."""
    return ranked(tables.documents(spark, data_dir), tables.benchmark(spark, data_dir))
