"""Whitening of embeddings: uncorrelated components of variance 1, by distributed block matrices.

Vectors are turned into whole numbers first.  Their centred rows are packed
into the blocks of an MLlib BlockMatrix.  The matrix times its own transpose
gives the scatter of all dimensions; its eigenvectors, found on the driver
from a matrix as small as the vectors are wide, make up the whitening matrix,
and a second multiplication projects the rows.

The mean and the covariance count every different vector once, so that a
vector with many copies doesn't bend the space.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plinth.llm import tables
from plinth.sources import storage

# Numbers in a block of the matrix, and blocks that one task multiplies with each other.
BLOCK_CELLS = 1 << 15
BLOCKS_PER_TASK = 256
# Components with less than this share of the largest variance have none but rounding errors.
_LEAST_VARIANCE = 1e-12
_WHITENED = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, x): entries floor(scale * c) as long, for vectors whose entries are all finite."""
    finite = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < F.lit(float("inf"))))
    good = vectors.filter(F.col("embedding").isNotNull()).filter(finite)
    return good.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda c: F.floor(c.cast("double") * scale).cast("long")).alias("x"))


def _flat(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False)


def _sums(rows: DataFrame, width: int) -> tuple[int, list[int]]:
    """Number of rows and exact sum of every dimension."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n, total = 0, np.zeros(width, np.int64)
        for batch in batches:
            n, total = n + batch.num_rows, total + _flat(batch["x"]).reshape(-1, width).sum(axis=0)
        yield pa.RecordBatch.from_pydict({"dimension": pa.array(range(-1, width), pa.int32()), "total": pa.array([n, *total], pa.int64())})

    totals = rows.mapInArrow(add, "dimension int, total bigint").groupBy("dimension").agg(F.sum("total")).collect()
    n, *sums = [total for _, total in sorted(map(tuple, totals))]
    return n, sums


def _blocks(rows: DataFrame, count: int, width: int, height: int) -> RDD:
    """(number, (vec_ids, x)) for every ``height`` of ``count`` rows; the last block of a task may be lower.

    The blocks are stored before they are numbered, so a block that is
    computed again after a loss keeps its rows.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, cells = [], []

        def block() -> pa.RecordBatch:
            packed = [pa.array([list(ids)], pa.list_(pa.int64())), pa.array([np.concatenate(cells).astype(np.int64).tobytes()], pa.binary())]
            ids.clear(), cells.clear()
            return pa.RecordBatch.from_arrays(packed, names=["ids", "x"])

        for batch in batches:
            while batch.num_rows:
                part = batch.slice(0, height - len(ids))
                batch = batch.slice(part.num_rows)
                ids.extend(part["vec_id"].to_pylist())
                cells.append(_flat(part["x"]))
                if len(ids) == height:
                    yield block()
        if ids:
            yield block()

    rows = rows.select("vec_id", "x").coalesce(1 + count // height)  # no more tasks than blocks
    stored = storage.durable(rows.mapInArrow(pack, "ids array<bigint>, x binary"))
    return stored.rdd.zipWithIndex().map(lambda pair: (pair[1], (pair[0]["ids"], np.frombuffer(pair[0]["x"], np.int64).reshape(-1, width))))


def _matrix(blocks: RDD, mean: np.ndarray, height: int) -> BlockMatrix:
    """Centred rows as a matrix that is one block wide, kept for the several passes of a multiplication."""

    def centred(pair) -> tuple[tuple[int, int], DenseMatrix]:
        number, (_, x) = pair
        return (number, 0), DenseMatrix(len(x), len(mean), (x - mean).ravel(), True)

    return BlockMatrix(blocks.map(centred), height, len(mean)).persist(StorageLevel.MEMORY_AND_DISK)


def _scatter(matrix: BlockMatrix) -> np.ndarray:
    """Transpose times matrix.  The sum over all rows is split into as many tasks as it takes."""
    splits = 1 + matrix.numRows() // matrix.rowsPerBlock // BLOCKS_PER_TASK
    # The number of splits is an argument of Spark's own method that its Python method doesn't pass on.
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, int(splits))
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """Unit eigenvectors over the roots of their eigenvalues, as columns, and each one's share of all variance.

    The largest entry of each eigenvector is positive, so that reruns agree.
    """
    values, vectors = np.linalg.eigh(covariance)
    order = np.argsort(-values)[:components]
    order = order[values[order] > max(values.max(), 0) * _LEAST_VARIANCE]
    vectors = vectors[:, order]
    signs = np.sign(vectors[np.abs(vectors).argmax(axis=0), np.arange(len(order))])
    return vectors * signs / np.sqrt(values[order]), values[order] / np.trace(covariance)


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> list[int | None]:
    """Sum over all dimensions of (n * x - sum)^2, exact; None if it doesn't fit in 64 bits."""
    largest = n * int(np.abs(x).max(initial=0)) + max(map(abs, sums))
    exact = np.int64 if largest**2 * len(sums) < 2**63 else object
    found = ((n * x.astype(exact) - np.array(sums, exact)) ** 2).sum(axis=1).tolist()
    return [value if value < 2**63 else None for value in found]


def whitened(vectors: DataFrame, components: int = 4, scale: int = 256) -> DataFrame:
    """One row per vector and component, for the ``components`` directions of most variance.

    ``vectors`` needs vec_id and embedding; other columns are ignored.
    Entries c become x = floor(scale * c).  Columns: vec_id; component, from
    1; n, the number of different vectors x; deviation, the sum over all
    dimensions of (n * x - S)^2, where S is the sum over the different
    vectors, null if it doesn't fit in 64 bits; whitened, the projection;
    explained, the component's share of the variance; identity_error, the
    largest difference between the covariance of the projected vectors and
    the identity matrix.

    Vectors that are null or hold null or non-finite entries are left out.
    Shorter vectors count as filled up with zeros.  Repeated rows are each
    returned, also those without vec_id.  Directions without any variance
    can't be whitened and are left out; if all vectors are equal, no row is
    returned.
    """
    spark = vectors.sparkSession
    rows = storage.durable(whole_vectors(vectors, scale))
    count, width = rows.agg(F.count(F.lit(1)), F.max(F.size("x"))).first()
    if not width:
        return spark.createDataFrame([], _WHITENED)
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), width - F.size("x"))))
    different = storage.durable(rows.select("x").distinct())
    n, sums = _sums(different, width)
    mean = np.array(sums, float) / n
    height = max(1, BLOCK_CELLS // width)

    fitted = _matrix(_blocks(different.withColumn("vec_id", F.lit(None).cast("long")), n, width, height), mean, height)
    directions, explained = whitening_matrix(_scatter(fitted) / n, components)
    found = directions.shape[1]
    if not found:
        return spark.createDataFrame([], _WHITENED)
    whitening = BlockMatrix(spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, found, directions.T.ravel()))], 1), width, found)
    error = float(np.abs(_scatter(fitted.multiply(whitening).persist(StorageLevel.MEMORY_AND_DISK)) / n - np.eye(found)).max())

    blocks = _blocks(rows, count, width, height)
    projected = _matrix(blocks, mean, height).multiply(whitening).blocks.map(lambda block: (block[0][0], block[1].toArray()))

    def label(pair) -> Iterator[tuple]:
        (ids, x), values = pair[1]
        return zip(ids, _deviations(x, n, sums), values.tolist())

    labelled = spark.createDataFrame(blocks.join(projected).flatMap(label), "vec_id bigint, deviation bigint, whitened array<double>")
    labelled = labelled.select("vec_id", "deviation", F.posexplode("whitened").alias("component", "whitened"))
    share = F.element_at(F.array(*[F.lit(float(value)) for value in explained]), F.col("component") + 1)
    return labelled.select(
        "vec_id",
        (F.col("component") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        "whitened",
        share.alias("explained"),
        F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    return whitened(tables.embeddings(spark, data_dir))
