"""Exact top-k search by inner product with a pivot table.

Vectors get one more component that makes them all equally long, so that the
largest inner product becomes the smallest Euclidean distance.  Distances to
a set of pivots are computed once per vector.  By the triangle inequality
the largest difference between a query's and a candidate's distances to any
pivot is a lower bound of their own distance.  Candidates at like distances
from the pivots form small sets with one bound for all.  Every query visits
the sets in the order of their bounds until the next one can't reach its
k-th best score; the rest is eliminated without being looked at.  Queries
that visit the same set are multiplied with it together.  They start with
the k-th best score among a sample, so no part of the search begins blind.

Queries and candidates meet in groups of bounded size, one group per pair of
a block of queries and a block of candidates.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.sources import storage

PIVOTS = 32
# Vectors among which pivots are chosen.
PIVOT_SAMPLE = 2_000
QUERY_BLOCK = 4_000
CANDIDATE_BLOCK = 8_000
# Candidates that share one bound.
SET = 128
# Room for rounding in the bounds, relative to the squared length of the vectors.
_SLACK = 1e-9
_FOUND = "query_id bigint, vec_id bigint, score bigint"


def whole_vectors(vectors: DataFrame, scale: int = 64) -> DataFrame:
    """(vec_id, vector): components floor(scale * x) as double, for vectors whose components are all finite.

    Rows without vec_id are left out.  Of rows that share a vec_id, the one
    with the largest vector stays.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    good = vectors.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()).filter(finite)
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return good.groupBy("vec_id").agg(F.max(whole).alias("vector"))


def _matrix(vectors: pa.ChunkedArray | pa.Array, width: int) -> np.ndarray:
    """Vectors as rows; shorter ones are filled with zeros."""
    vectors = vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    sizes = np.diff(vectors.offsets.to_numpy())
    flat = vectors.flatten().to_numpy(zero_copy_only=False)
    if (sizes == width).all():
        return flat.reshape(len(sizes), width)
    out = np.zeros((len(sizes), width))
    out[np.repeat(np.arange(len(sizes)), sizes), np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = flat
    return out


def choose_pivots(sample: np.ndarray, count: int = PIVOTS) -> np.ndarray:
    """Rows of ``sample`` that are far from each other: each is the one farthest from those before."""
    chosen = [0]
    nearest = ((sample - sample[0]) ** 2).sum(axis=1)
    while len(chosen) < min(count, len(sample)) and nearest.max() > 0:
        chosen.append(int(nearest.argmax()))
        nearest = np.minimum(nearest, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
    return sample[chosen]


def lengthened(matrix: np.ndarray, square: float) -> np.ndarray:
    """Add the component that gives every row the squared length ``square``."""
    return np.c_[matrix, np.sqrt(np.maximum(square - (matrix**2).sum(axis=1), 0))]


def distances(points: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    squares = (points**2).sum(axis=1)[:, None] + (pivots**2).sum(axis=1) - 2 * points @ pivots.T
    return np.sqrt(np.maximum(squares, 0))


def kth_best(scores: np.ndarray, k: int) -> np.ndarray:
    """The k-th highest score of every row, minus infinity if there are fewer."""
    return np.partition(scores, -k, axis=1)[:, -k] if scores.shape[1] >= k else np.full(len(scores), -np.inf)


def search(queries: np.ndarray, query_ids: np.ndarray, near: np.ndarray, least: np.ndarray, ids: np.ndarray, matrix: np.ndarray, table: np.ndarray, square: float, k: int):
    """The k best candidates of every query: positions of the queries, ids, scores, and how many pairs were evaluated.

    ``near`` and ``table`` hold the distances of queries and candidates to the
    pivots, ``least`` the scores that are worth finding.  Ties go to the
    smaller id.
    """
    nearest_pivot = table.argmin(axis=1)
    order = np.lexsort((table.min(axis=1), nearest_pivot))
    # Sets begin anew at each pivot, so that their members are alike.
    own_pivot = nearest_pivot[order]
    starts = np.flatnonzero((np.arange(len(ids)) - np.searchsorted(own_pivot, own_pivot)) % SET == 0)
    ends = np.r_[starts[1:], len(ids)]
    low, high = np.minimum.reduceat(table[order], starts), np.maximum.reduceat(table[order], starts)
    apart = np.zeros((len(queries), len(starts)))
    for own, lowest, highest in zip(near.T, low.T, high.T):
        np.maximum(apart, own[:, None] - highest, out=apart)
        np.maximum(apart, lowest - own[:, None], out=apart)
    bounds = ((queries**2).sum(axis=1)[:, None] + square - apart**2) / 2 + _SLACK * square + 1e-6
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best, least, found, evaluated = np.full((len(queries), k), -np.inf), least.copy(), [], 0
    for turn in visits.T:
        going = np.flatnonzero(bounds[np.arange(len(queries)), turn] >= least)
        if not len(going):
            break
        for number in np.unique(turn[going]):
            rows, members = going[turn[going] == number], order[starts[number] : ends[number]]
            scores = queries[rows] @ matrix[members].T
            scores[query_ids[rows][:, None] == ids[members]] = -np.inf
            evaluated += scores.size
            row, column = np.nonzero(scores >= np.maximum(least[rows], -1e300)[:, None])
            found.append((rows[row], ids[members[column]], scores[row, column]))
            best[rows] = np.partition(np.c_[best[rows], scores], -k, axis=1)[:, -k:]
            least[rows] = np.maximum(least[rows], best[rows].min(axis=1))
    row, own_ids, scores = (np.concatenate(c) for c in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((own_ids, -scores, row))
    row, own_ids, scores = row[order], own_ids[order], scores[order]
    first = np.searchsorted(row, row)  # where the query's own results begin
    kept = np.arange(len(row)) - first < k
    return row[kept], own_ids[kept], scores[kept], evaluated


def top_k(vectors: DataFrame, query_every: int = 20, k: int = 20, scale: int = 64) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``k`` highest inner products of each query with all other vectors.

    Queries are the rows whose vec_id is divisible by ``query_every``.
    Components are turned into whole numbers first, so scores are exact; ties
    go to the smaller vec_id.  Shorter vectors count as filled up with zeros.
    See ``whole_vectors`` for rows that take no part.
    """
    spark = vectors.sparkSession
    whole = storage.durable(whole_vectors(vectors, scale))
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    n, width, longest = whole.agg(F.count(F.lit(1)), F.max(F.size("vector")), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score bigint")
    sample = whole.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOT_SAMPLE).toArrow()
    sample_ids, sample = sample["vec_id"].to_numpy(), _matrix(sample["vector"], width)
    pivots = choose_pivots(lengthened(sample, longest))

    @F.arrow_udf("array<double>")
    def to_pivots(rows: pa.Array) -> pa.Array:
        table = distances(lengthened(_matrix(rows, width), longest), pivots)
        return pa.ListArray.from_arrays(pa.array(np.arange(len(table) + 1) * len(pivots), pa.int32()), pa.array(table.ravel()))

    is_query = F.col("vec_id") % query_every == 0
    query_blocks, blocks = 1 + n // query_every // QUERY_BLOCK, 1 + n // CANDIDATE_BLOCK
    numbered = lambda count: F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
    every = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    queries = whole.filter(is_query).withColumn("q", numbered(query_blocks)).withColumn("c", every(blocks))
    candidates = whole.withColumn("to_pivots", to_pivots("vector")).withColumn("c", numbered(blocks)).withColumn("q", every(query_blocks))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        names = ("query_id", "vec_id", "score")
        if not left.num_rows or not right.num_rows:
            return pa.table({name: pa.array([], pa.int64()) for name in names})
        asked, query_ids = _matrix(left["vector"], width), left["vec_id"].to_numpy()
        near = distances(np.c_[asked, np.zeros(len(asked))], pivots)
        known = asked @ sample.T
        known[query_ids[:, None] == sample_ids] = -np.inf
        candidates = right["vec_id"].to_numpy(), _matrix(right["vector"], width), _matrix(right["to_pivots"], len(pivots))
        rows, ids, scores, _ = search(asked, query_ids, near, kth_best(known, k), *candidates, longest, k)
        return pa.table(dict(zip(names, map(pa.array, (query_ids[rows], ids, scores.astype(np.int64))))))

    found = queries.groupBy("q", "c").cogroup(candidates.groupBy("q", "c")).applyInArrow(meet, _FOUND)
    best_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best_first)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others."""
    return top_k(tables.embeddings(spark, data_dir))
