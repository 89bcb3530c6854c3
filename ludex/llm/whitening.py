"""Whitening of embeddings with distributed block matrices.

Centred rows are indexed and cut into the blocks of a ``BlockMatrix``. Its
transpose times itself is the scatter matrix, whose size depends on the number
of dimensions only. That small matrix is decomposed where the job starts, and a
second block multiplication projects every row on the leading components,
scaled to unit variance.

The first product is made of partial products over ``GROUP_BLOCKS`` blocks each,
which are then added, so no task holds more rows when the table grows.

Rows whose vector is null, or holds null or non-finite entries, are dropped. So
are rows whose vector has not the most frequent number of dimensions (ties: the
larger number). Repeated rows and ids are kept and count each. Components
without variance, up to rounding, are left out; a table without usable vectors
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window, functions as F

from ludex.session import checkpoint_dir

BLOCK_ROWS, GROUP_BLOCKS = 1024, 64
_PART_BITS = 33  # monotonically increasing ids hold the partition above these bits


@dataclass
class Components:
    """What a whitening was fitted to; variances fall, directions are columns."""

    n: int
    sums: list
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float


def usable_vectors(rows: DataFrame, vector_col: str) -> DataFrame:
    """The rows with a vector of finite entries and the usual number of them."""
    def finite(x: Column) -> Column:
        return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))

    rows = rows.where((F.size(vector_col) > 0)
                      & F.forall(F.col(vector_col).cast("array<double>"), finite))
    usual = rows.groupBy(F.size(vector_col).alias("size")).count().orderBy(
        F.desc("count"), F.desc("size")).first()
    return rows.where(F.size(vector_col) == (usual["size"] if usual else 0))


def _indexed(rows: DataFrame, vector_col: str) -> DataFrame:
    """Every row as ``row``, with ``vector`` and an ``index`` from 0 without gaps.

    They are written, so that a repeated task does not number them anew.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.select(F.struct("*").alias("row"), F.col(vector_col).alias("vector"),
                       F.monotonically_increasing_id().alias("place")).checkpoint()
    part = F.shiftright("place", _PART_BITS)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows")).select(
        "part", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("first"))
    in_part = F.col("place") - F.shiftleft("part", _PART_BITS)
    return rows.withColumn("part", part).join(F.broadcast(first), "part").select(
        "row", "vector", (F.col("first") + in_part).alias("index"))


def _scatter(matrix: BlockMatrix, row_blocks: int) -> np.ndarray:
    """The transpose of ``matrix`` times itself.

    Python's ``multiply`` lacks the argument for partial products, so the method
    behind it is called; without them all blocks would meet in one task.
    """
    size, groups = matrix.colsPerBlock, -(-row_blocks // GROUP_BLOCKS)
    product = matrix.transpose()._java_matrix_wrapper.call(
        "multiply", matrix._java_matrix_wrapper._java_model, groups)
    return BlockMatrix(product, size, size).toLocalMatrix().toArray()


def whiten(rows: DataFrame, vector_col: str, components: int = 8) -> tuple[DataFrame, Components]:
    """The usable ``rows`` with ``whitened``, their coordinates on the leading components.

    These are uncorrelated with unit variance over all rows, largest component
    first. A column of that name is replaced.
    """
    spark, usable = rows.sparkSession, usable_vectors(rows, vector_col)
    rows = _indexed(usable, vector_col)
    without = usable.limit(0).withColumn("whitened", F.array().cast("array<double>"))
    size = rows.select(F.max(F.size("vector"))).first()[0]
    if not size:
        return without, Components(0, [], np.zeros(0), np.zeros((0, 0)), 0.0)
    n, *sums = rows.agg(F.count(F.lit(1)), *[
        F.sum(F.get("vector", F.lit(i))) for i in range(size)]).first()
    centred = F.zip_with(F.col("vector").cast("array<double>"),
                         F.array(*[F.lit(s / n) for s in sums]), lambda x, mean: x - mean)
    vectors = MLUtils.convertVectorColumnsFromML(
        rows.select("index", array_to_vector(centred).alias("vector")), "vector")
    # Cutting rows into blocks costs more than multiplying them: do it once.
    matrix = IndexedRowMatrix(vectors, n, size).toBlockMatrix(BLOCK_ROWS, size).persist(
        StorageLevel.MEMORY_AND_DISK)

    variances, directions = np.linalg.eigh(_scatter(matrix, -(-n // BLOCK_ROWS)) / n)
    fitted = Components(n, sums, variances[::-1], directions[:, ::-1], float(variances.sum()))
    rounding = max(fitted.variances[0], 0) * size * np.finfo(float).eps
    count = int((fitted.variances[:components] > rounding).sum())
    if not count:
        return without, fitted
    scaled = fitted.directions[:, :count] / np.sqrt(fitted.variances[:count])
    block = Matrices.dense(size, count, scaled.flatten("F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), block)], 1), size, count)
    projected = matrix.multiply(projection).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model).toDF(
        "index", "vector").select("index", vector_to_array("vector").alias("whitened"))
    return rows.join(found, "index").select("row", "whitened").select(
        *[F.col("row")[c].alias(c) for c in usable.columns if c != "whitened"], "whitened"), fitted


def identity_error(whitened: DataFrame, components: int) -> float:
    """The largest entry of the covariance of ``whitened`` minus the identity."""
    entries = [F.abs(F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
                     - float(i == j)) for i in range(components) for j in range(i + 1)]
    return whitened.select(F.greatest(F.lit(0.0), F.lit(0.0), *entries)).first()[0]
