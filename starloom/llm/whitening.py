"""Whitening of embeddings: uncorrelated components of unit variance.

The centred vectors are dealt into the blocks of a distributed matrix.  Its
transpose times itself is the scatter of the dimensions, whose eigenvectors are
found on the driver, and its product with the whitening matrix projects all
vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starloom.session import ensure_checkpoint_dir

# Numbers in a block of the matrix, about; a task holds BLOCKS_PER_TASK of them.
BLOCK_VALUES = 1 << 18
BLOCKS_PER_TASK = 32


def usable(vector: str) -> Column:
    """Whether a vector has entries and all of them are finite numbers."""
    wrong = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return F.coalesce((F.size(vector) > 0) & ~wrong, F.lit(False))


def dimension_sums(vectors: DataFrame) -> tuple[int, list]:
    """Number of ``vectors`` (vector), and their sum in each dimension: one number for each."""
    sums = vectors.select(F.posexplode("vector").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("sum"), F.count("*").alias("n"))
    found = sums.orderBy("at").collect()
    return (found[0].n if found else 0), [r.sum for r in found]


def whiten(vectors: DataFrame, mean: list[float], components: int = 8) -> tuple[DataFrame, np.ndarray, float]:
    """Project ``vectors`` on their leading principal components, each divided by its standard deviation.

    ``vectors`` (vector and any other columns) must be usable and of equal
    length, with ``mean`` in each dimension.  Returns the other columns with the
    array ``whitened``, the share of the variance that each component explains,
    and by how much the covariance of ``whitened`` differs from the identity at
    most.  Components come in falling order of variance.  Where there is none left,
    ``whitened`` is 0, as for equal vectors or a single one.
    """
    spark, width = vectors.sparkSession, len(mean)
    ensure_checkpoint_dir(spark)
    rows = vectors.count()
    others = [c for c in vectors.columns if c != "vector"]
    if not rows:
        return vectors.select(*others, F.array().cast("array<double>").alias("whitened")), np.zeros(0), 0.0

    blocks = _in_blocks(vectors, others, mean, math.ceil(rows * width / BLOCK_VALUES))
    height, count = blocks.agg(F.max(F.size("rows")), F.count("*")).first()
    values, vectors_of = np.linalg.eigh(_scatter(blocks, height, width, count) / rows)
    values, vectors_of = np.maximum(values[::-1], 0), vectors_of[:, ::-1]
    kept = min(components, width)
    varies = values[:kept] > values[0] * width * np.finfo(float).eps
    scale = np.where(varies, 1 / np.sqrt(np.where(varies, values[:kept], 1)), 0)
    projected = _project(blocks, height, count, vectors_of[:, :kept] * scale)
    found = blocks.join(projected, "block").select(F.explode(F.arrays_zip("rows", "projected")).alias("row"))
    found = found.select("row.rows.other.*", F.col("row.projected").alias("whitened")).checkpoint()
    return found, values[:kept] / (values.sum() or 1), _identity_error(found, np.flatnonzero(varies).tolist())


def _in_blocks(vectors: DataFrame, others: list[str], mean: list[float], blocks: int) -> DataFrame:
    """(block, rows) with the centred vectors; blocks are numbered from 0 and about equally large."""
    centred = F.zip_with("vector", F.lit(np.array(mean, float)), lambda value, middle: value - middle)
    row = F.struct(F.struct(*others).alias("other"), centred.alias("centred"))
    dealt = vectors.select(F.floor(F.rand(1) * blocks).alias("block"), row.alias("row"))
    filled = dealt.groupBy("block").agg(F.collect_list("row").alias("rows")).checkpoint()
    # a few vectors may leave a block without any
    numbers = {r.block: at for at, r in enumerate(filled.select("block").orderBy("block").collect())}
    if len(numbers) == blocks:
        return filled
    return filled.withColumn("block", F.element_at(F.create_map(*[F.lit(x) for p in numbers.items() for x in p]), F.col("block")))


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The numbers of each block as bytes, row by row."""
    for batch in batches:
        values = [rows.values.flatten().to_numpy(zero_copy_only=False).tobytes() for rows in batch["rows"]]
        yield pa.RecordBatch.from_arrays([batch["block"], pa.array(values, pa.binary())], ["block", "values"])


def _matrix(blocks: DataFrame, height: int, width: int, columns: int) -> BlockMatrix:
    """The rows of all blocks as a matrix, with ``columns`` blocks side by side; blocks are filled up with zeros."""

    def as_block(row: Row) -> tuple:
        values = np.zeros(height * width)
        found = np.frombuffer(row.values)
        values[: len(found)] = found
        return divmod(row.block, columns), DenseMatrix(height, width, values, isTransposed=True)

    centred = blocks.select("block", F.transform("rows", lambda row: row["centred"]).alias("rows"))
    return BlockMatrix(centred.mapInArrow(_packed, "block long, values binary").rdd.map(as_block), height, width)


def _scatter(blocks: DataFrame, height: int, width: int, count: int) -> np.ndarray:
    """Sum over all vectors of the products of their dimensions."""
    matrix = _matrix(blocks, height, width, columns=1)
    # Python's multiply() would add up all products in one task; Scala's can split the sum
    splits = math.ceil(count / BLOCKS_PER_TASK)
    java = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(java, width, width).toLocalMatrix().toArray()


def _project(blocks: DataFrame, height: int, count: int, whitening: np.ndarray) -> DataFrame:
    """(block, projected): every vector times ``whitening``, in the order of the block's rows.

    The product is dealt to tasks by areas of the matrix, so its blocks are laid
    out in a square, and each column of blocks meets its own copy of ``whitening``.
    """
    spark, (width, kept) = blocks.sparkSession, whitening.shape
    side = math.ceil(math.sqrt(count))
    factor = DenseMatrix(width, kept, whitening.ravel(), isTransposed=True)
    copies = spark.sparkContext.parallelize(range(side)).map(lambda at: ((at, at), factor))
    product = _matrix(blocks, height, width, side).multiply(BlockMatrix(copies, width, kept))
    rows = product.blocks.map(lambda found: (found[0][0] * side + found[0][1], found[1].toArray().tolist()))
    found = spark.createDataFrame(rows, "block long, projected array<array<double>>")
    # without the zeros that blocks were filled up with
    sizes = blocks.select("block", F.size("rows").alias("size"))
    return found.join(sizes, "block").select("block", F.slice("projected", F.lit(1), F.col("size")).alias("projected"))


def _identity_error(rows: DataFrame, components: list[int]) -> float:
    """The largest difference of the covariance of ``components`` of ``whitened`` from the identity."""
    if not components:
        return 0.0
    entry = lambda i, j: F.covar_pop(F.get("whitened", F.lit(i)), F.get("whitened", F.lit(j)))
    errors = [F.abs(entry(i, j) - float(i == j)) for i in components for j in components if i <= j]
    return max(rows.agg(*errors).first())
