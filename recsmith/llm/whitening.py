"""Whitening of embeddings with distributed block matrices.

Distinct vectors form the fit list. Their centred rows are indexed into a block matrix whose
transpose-product is the scatter matrix, small enough for a local eigendecomposition. A second
product projects every row onto the leading components, each scaled to unit variance.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from recsmith.llm.links import stored

COMPONENTS = 4
# Vectors are rounded down to multiples of 1 / SCALE, so that sums over them are exact.
SCALE = 256
# Numbers in one matrix block (1 MB), and row blocks that one task multiplies.
BLOCK_VALUES = 1 << 17
BLOCKS_PER_TASK = 16

MATRIX = pa.struct(
    [
        pa.field("type", pa.int8(), False),
        pa.field("numRows", pa.int32(), False),
        pa.field("numCols", pa.int32(), False),
        pa.field("colPtrs", pa.list_(pa.int32())),
        pa.field("rowIndices", pa.list_(pa.int32())),
        pa.field("values", pa.list_(pa.float64())),
        pa.field("isTransposed", pa.bool_(), False),
    ]
)


class Whitening(NamedTuple):
    """Whitened rows with the figures of the fit.

    ``rows`` holds ``vec_id, deviation`` and ``whitened``, one number for each component. ``explained`` is
    each component's share of the variance. ``identity_error`` is the largest absolute entry of the
    covariance of the whitened fit list minus the identity.
    """

    rows: DataFrame
    n: int
    explained: list[float]
    identity_error: float


def whole_numbers(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """``vec_id, x``: vectors in whole multiples of ``1 / scale``, without those that are null or hold
    null or non-finite numbers."""
    usable = F.forall("embedding", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.where(F.coalesce(usable, F.lit(False))).select(
        "vec_id", F.transform("embedding", lambda c: F.floor(c.cast("double") * scale)).alias("x")
    )


def number_rows(df: DataFrame, block_rows: int) -> DataFrame:
    """Add ``index`` to a stored table, from one row count for each of its partitions.

    The rows of a partition are numbered on end from a multiple of ``block_rows``, so no matrix
    block spans two partitions.
    """
    counts = df.groupBy(F.spark_partition_id().alias("part")).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    before = F.sum("blocks").over(Window.orderBy("part")) - F.col("blocks")
    within = F.monotonically_increasing_id().bitwiseAND((1 << 33) - 1)
    numbered = df.withColumn("part", F.spark_partition_id()).withColumn("within", within)
    starts = F.broadcast(counts.select("part", (before * block_rows).alias("start")))
    return numbered.join(starts, "part").withColumn("index", F.col("start") + F.col("within")).drop("part", "start", "within")


def block_matrix(rows: DataFrame, values: Column, block_rows: int, n_columns: int) -> BlockMatrix:
    """The matrix whose row ``index`` is the array ``values``; rows that don't occur are zero.

    ``rows`` comes from :func:`number_rows`, so every task fills its own blocks and nothing is shuffled.
    """

    def as_batch(number: int, block: np.ndarray) -> pa.RecordBatch:
        cells = [[1], [block_rows], [n_columns], [None], [None], pa.array([block.ravel()], pa.list_(pa.float64())), [True]]
        matrix = pa.StructArray.from_arrays([pa.array(c, f.type) for c, f in zip(cells, MATRIX)], fields=list(MATRIX))
        place = pa.StructArray.from_arrays([pa.array([number]), pa.array([0])], names=["row", "column"])
        return pa.RecordBatch.from_arrays([place, matrix], names=["place", "matrix"])

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, block = None, np.zeros((block_rows, n_columns))
        for batch in batches:
            numbers, places = np.divmod(batch.column("index").to_numpy(), block_rows)
            found = batch.column("values").flatten().to_numpy().reshape(-1, n_columns)
            for number in np.unique(numbers).tolist():
                if current not in (None, number):
                    yield as_batch(current, block)
                    block[:] = 0
                current = number
                block[places[numbers == number]] = found[numbers == number]
        if current is not None:
            yield as_batch(current, block)

    place = StructType.fromDDL("row long, column long")
    schema = StructType([StructField("place", place), StructField("matrix", MatrixUDT())])
    blocks = rows.select("index", values.alias("values")).mapInArrow(fill, schema)
    n_blocks = rows.agg(F.max("index")).first()[0] // block_rows + 1
    # The Python class takes blocks from an RDD of Python objects only.
    built = callMLlibFunc("createBlockMatrix", blocks, block_rows, n_columns, n_blocks * block_rows, n_columns)
    return BlockMatrix(built, block_rows, n_columns)


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of ``matrix`` times ``matrix``.

    The sum over row blocks is cut into one part for every few blocks. Only the JVM class takes
    their number; without it one task would multiply all rows.
    """
    parts = -(-matrix.numRowBlocks // BLOCKS_PER_TASK)
    product = matrix.transpose()._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, matrix.colsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def project(spark: SparkSession, matrix: BlockMatrix, weights: np.ndarray) -> DataFrame:
    """``index, whitened``: each row of ``matrix`` times ``weights``."""
    block_rows, width = matrix.rowsPerBlock, weights.shape[1]
    right = Matrices.dense(*weights.shape, weights.T.ravel().tolist())
    product = matrix.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), right)], 1), len(weights), width))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, matrix in zip(batch.column(0).field(0).to_pylist(), batch.column(1)):
                values = matrix["values"].values.to_numpy()
                by_row = values.reshape(-1, width) if matrix["isTransposed"].as_py() else values.reshape(width, -1).T
                index = pa.array(np.arange(len(by_row)) + place * block_rows)
                yield pa.RecordBatch.from_arrays([index, pa.array(list(by_row), pa.list_(pa.float64()))], names=["index", "whitened"])

    blocks = callMLlibFunc("getMatrixBlocks", product._java_matrix_wrapper._java_model)
    return blocks.mapInArrow(rows, "index long, whitened array<double>")


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> Whitening:
    """Whiten ``vectors`` (``vec_id, embedding``) on their leading ``components``.

    Rows whose vector is null or empty, or holds null or non-finite numbers, are dropped, and so
    are vectors of another length than the most common one. Repeated vectors count once in the
    fit, and every row is projected. ``deviation`` is the sum over dimensions of the squares of
    ``n * x - sum``, exactly. Components without variance can't be scaled and are left out, so equal
    vectors and an empty table give none.
    """
    usable = stored(whole_numbers(vectors, scale))
    common = usable.where(F.size("x") > 0).groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    d = common.d if common else 0
    block_rows = max(1, BLOCK_VALUES // max(1, d))
    rows = stored(number_rows(usable, block_rows).where(F.size("x") == d))
    nothing = rows.select("vec_id", F.lit(0).cast("decimal(38,0)").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
    if not common:
        return Whitening(nothing.limit(0), 0, [], 0.0)
    # The first row of each distinct vector stands for it.
    fit = stored(rows.groupBy("x").agg(F.min("index").alias("first")))
    n = fit.count()
    totals = fit.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total")).orderBy("pos").collect()
    sums = F.array(*[F.lit(r.total).cast("long") for r in totals])
    centred = F.zip_with("x", sums, lambda x, total: x - total.cast("double") / n)

    variance = scatter(block_matrix(number_rows(fit, block_rows), centred, block_rows, d)) / n
    values, axes = np.linalg.eigh((variance + variance.T) / 2)
    leading = np.argsort(-values, kind="stable")[:components]
    leading = leading[values[leading] > np.trace(variance) * d * np.finfo(float).eps]
    if not len(leading):
        return Whitening(nothing, n, [], 0.0)
    weights = axes[:, leading] / np.sqrt(values[leading])
    whitened = stored(project(vectors.sparkSession, block_matrix(rows, centred, block_rows, d), weights))

    places = [F.col("whitened")[i] for i in range(len(leading))]
    covariance = [F.covar_pop(a, b) - float(i == j) for i, a in enumerate(places) for j, b in enumerate(places) if i <= j]
    fitted = whitened.join(fit.select(F.col("first").alias("index")), "index", "left_semi")
    error = max(map(abs, fitted.agg(*covariance).first()))

    exact = F.zip_with("x", sums, lambda x, total: (x * n - total).cast("decimal(19,0)"))
    deviation = F.aggregate(exact, F.lit(0).cast("decimal(38,0)"), lambda a, b: (a + b * b).cast("decimal(38,0)"))
    result = rows.select("index", "vec_id", deviation.alias("deviation")).join(whitened, "index").drop("index")
    return Whitening(result, n, (values[leading] / np.trace(variance)).tolist(), float(error))


def whitening_report(vectors: DataFrame) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: one row for each vector and
    component, numbered from 1 by falling variance."""
    found = whiten(vectors)
    explained = F.array(*map(F.lit, found.explained)).cast("array<double>")
    return found.rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id",
        (F.col("place") + 1).alias("component"),
        F.lit(found.n).cast("long").alias("n"),
        F.col("deviation").cast("long").alias("deviation"),
        "whitened",
        explained[F.col("place")].alias("explained"),
        F.lit(found.identity_error).alias("identity_error"),
    )
