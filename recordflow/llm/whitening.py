"""PCA whitening of embeddings with MLlib's distributed block matrices.

The centred rows are grouped into indexed blocks that form a matrix X. The scatter matrix X^T X is
small enough to decompose locally. Multiplying X by the whitening matrix then projects the rows.

MLlib partitions a multiplication by the blocks of its result. A tall matrix with one block column
would therefore use a single task for the scatter matrix, and only the square root of the task count
for the projection. To restore parallelism, each row block is assigned to one of several block
columns, called lanes. Using different lane assignments for the left and right operands yields the
scatter matrix as a square grid of partial sums, one per task. For the projection, the whitening
matrix is replicated into a block-diagonal matrix with one block per lane.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix, MatrixUDT
from pyspark.mllib.linalg.distributed import BlockMatrix
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

from recordflow.scratch import checkpointed, materialize_to_parquet

# Number of values per block, and per operand in each multiplication task.
BLOCK_VALUES, TASK_VALUES = 2**18, 2**22

_MODEL_SCHEMA = """
    count long, mean array<double>, axes array<double>, variances array<double>,
    total_variance double
"""


def is_valid_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    is_finite = F.forall(vector, lambda value: F.abs(value.cast("double")) < math.inf)
    return is_finite.eqNullSafe(True)


@dataclass(frozen=True, eq=False)
class Whitening:
    """A PCA whitening model fitted on `count` vectors.

    The columns of `axes` are unit eigenvectors of the population covariance (divisor `count`), and
    `variances` are the eigenvalues in descending order. The largest-magnitude entry of each axis is
    positive.
    """

    count: int
    mean: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        return self.variances / self.total_variance

    @property
    def matrix(self) -> np.ndarray:
        return self.axes / np.sqrt(self.variances)

    def apply(self, df: DataFrame, column: str = "embedding") -> DataFrame:
        """Whiten new rows, such as queries. Dimensions beyond the fitted ones are ignored."""
        vectors = _select_valid_vectors(df, column)
        return _CentredBlocks(vectors, vectors.count(), self.mean, BLOCK_VALUES).times(
            self.matrix
        )

    def as_rows(self, spark: SparkSession) -> DataFrame:
        arrays = (
            values.ravel().tolist() for values in (self.mean, self.axes, self.variances)
        )
        return spark.createDataFrame(
            [(self.count, *arrays, self.total_variance)], _MODEL_SCHEMA
        )

    @classmethod
    def from_rows(cls, stored: DataFrame) -> "Whitening":
        row = stored.first()
        mean = np.array(row["mean"])
        variances = np.array(row["variances"])
        axes = np.reshape(row["axes"], (len(mean), len(variances)))
        return cls(row["count"], mean, axes, variances, row["total_variance"])


def whiten(
    df: DataFrame,
    column: str = "embedding",
    components: int | None = None,
    block_values: int = BLOCK_VALUES,
) -> tuple[Whitening, DataFrame]:
    """Fit a whitening model on all vectors; return it and the rows with a `whitened` column.

    `whitened` holds the first `components` principal components (all by default), each scaled to
    unit variance. Zero-variance directions cannot be scaled and are dropped, so a single vector, or
    identical copies of one, yields empty vectors. Components with equal variance are returned as an
    arbitrary orthonormal basis of their eigenspace.

    Rows whose vector is null or contains a null or non-finite entry are dropped. Shorter vectors
    are zero-padded. All other rows, including duplicates, are used in the fit and returned with
    their columns; an existing `whitened` column is replaced. An empty input yields no rows and no
    components.
    """
    vectors = _select_valid_vectors(df, column)
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    mean = _compute_mean(vectors, count, width or 0)
    blocks = _CentredBlocks(vectors, count, mean, block_values)
    covariance = blocks.scatter() / max(count, 1)

    variances, axes = np.linalg.eigh(covariance)
    # Variances below the noise floor are rounding error from the decomposition and mean centring.
    precision = len(mean) * np.finfo(float).eps
    noise_floor = (
        precision * variances.max(initial=0)
        + (16 * precision * abs(mean).max(initial=0)) ** 2
    )
    component_idx = np.flatnonzero(variances > noise_floor)[::-1][:components]
    signs = [np.sign(axis[abs(axis).argmax()]) for axis in axes.T[component_idx]]
    total_variance = float(covariance.trace())
    model = Whitening(
        count,
        mean,
        axes[:, component_idx] * signs,
        variances[component_idx],
        total_variance,
    )
    return model, blocks.times(model.matrix)


def max_covariance_error(df: DataFrame, column: str = "whitened") -> float:
    """Return the largest absolute entry of the covariance minus the identity, or 0 if empty."""
    vectors = df.select(F.col(column).alias("vector"))
    count, width = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    if not width:
        return 0.0
    mean = _compute_mean(vectors, count, width)
    scatter = _sum_over_batches(
        vectors, width, lambda matrix: (matrix - mean).T @ (matrix - mean)
    )
    return float(abs(scatter.reshape(width, width) / count - np.eye(width)).max())


def _select_valid_vectors(df: DataFrame, column: str) -> DataFrame:
    valid_df = df.where(is_valid_vector(F.col(column)))
    passthrough_cols = (
        F.col(f"`{name}`") for name in valid_df.drop("whitened").columns
    )
    vector = F.col(column).cast("array<double>").alias("vector")
    return valid_df.select(vector, F.struct(*passthrough_cols).alias("row"))


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), max(width, lengths.max(initial=0))))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _compute_mean(vectors: DataFrame, count: int, width: int) -> np.ndarray:
    # NumPy uses pairwise summation, which limits rounding error, only along contiguous memory.
    return _sum_over_batches(
        vectors, width, lambda matrix: np.asfortranarray(matrix).sum(0)
    ) / max(count, 1)


def _sum_over_batches(
    vectors: DataFrame, width: int, batch_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the flattened sum of the fixed-size arrays that `batch_fn` computes for each batch."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = (batch_fn(_to_matrix(batch["vector"], width)) for batch in batches)
        total = sum(terms, batch_fn(np.zeros((0, width)))).ravel()
        yield pa.record_batch({"values": _to_list_array(total)})

    return _merge_partial_sums(
        vectors.select("vector").mapInArrow(sum_partition, "values array<double>")
    )


def _merge_partial_sums(partial_sums_df: DataFrame) -> np.ndarray:
    sums_df = (
        partial_sums_df.select(F.posexplode("values"))
        .groupBy("pos")
        .agg(F.sum("col").alias("sum"))
    )
    return sums_df.toArrow().sort_by("pos")["sum"].to_numpy()


def _to_list_array(values: np.ndarray | pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)


class _CentredBlocks:
    """Mean-centred vectors grouped into indexed blocks, stored alongside their source rows.

    The blocks are checkpointed, so their ids stay stable even if an executor is lost.
    """

    def __init__(
        self, vectors: DataFrame, count: int, mean: np.ndarray, block_values: int
    ):
        self.spark = vectors.sparkSession
        self.count = count
        self.width = len(mean)
        # With at least as many rows as columns, a block's scatter matrix is no larger than it is.
        self.height = height = max(block_values // max(self.width, 1), self.width)
        parallelism = min(
            self.spark.sparkContext.defaultParallelism, math.ceil(count / height)
        )
        self.tasks = num_tasks = max(
            parallelism, math.ceil(count * self.width / TASK_VALUES), 1
        )
        self.lanes = math.ceil(math.sqrt(num_tasks))

        def build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            chunks = (
                batch.slice(start, height)
                for batch in batches
                for start in range(0, len(batch), height)
            )
            for chunk_idx, chunk in enumerate(chunks):
                block_id = chunk_idx * num_tasks + TaskContext.get().partitionId()
                centred = _to_dense_matrix_struct(
                    _to_matrix(chunk["vector"], len(mean)) - mean
                )
                yield pa.record_batch(
                    [[block_id], centred, _to_list_array(chunk["row"])], schema.names
                )

        schema = StructType().add("block", "long").add("matrix", MatrixUDT())
        schema.add("rows", ArrayType(vectors.schema["row"].dataType))
        self.stored = checkpointed(
            vectors.repartition(num_tasks).mapInArrow(build_blocks, schema)
        )
        self.last = self.stored.agg(F.max("block")).first()[0]

    def scatter(self) -> np.ndarray:
        if not self.count or not self.width:
            return np.zeros((self.width, self.width))
        partial_sums = (
            self._in_lanes(1).transpose().multiply(self._in_lanes(self.lanes))
        )
        return _merge_partial_sums(_block_matrix_to_df(partial_sums)).reshape(
            self.width, self.width
        )

    def times(self, matrix: np.ndarray) -> DataFrame:
        """Return the source rows with `whitened` set to the centred vector times `matrix`."""
        if not self.count or not matrix.size:
            empty_array = F.array().cast("array<double>")
            return self.stored.select(F.inline("rows")).withColumn(
                "whitened", empty_array
            )
        width, num_components = matrix.shape
        matrix_df = self.spark.createDataFrame(
            [(DenseMatrix(width, num_components, matrix.ravel("F")),)]
        )
        lane = F.explode(F.sequence(F.lit(0), F.lit(self.lanes - 1))).alias("lane")
        diagonal_df = (
            matrix_df.select(lane, "*").repartition(self.lanes).select("lane", "*")
        )
        block_diagonal = _to_block_matrix(
            diagonal_df, (width, num_components), (self.lanes, self.lanes)
        )
        projected_df = _block_matrix_to_df(self._in_lanes(1).multiply(block_diagonal))

        def unpack_blocks(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for rows, values in zip(batch["rows"], batch["values"]):
                    row_major = (
                        values.values.to_numpy().reshape(num_components, -1).T.ravel()
                    )
                    whitened = pa.ListArray.from_arrays(
                        np.arange(0, len(row_major) + 1, num_components), row_major
                    )
                    yield pa.record_batch({"row": rows.values, "whitened": whitened})

        schema = StructType().add(
            "row", self.stored.schema["rows"].dataType.elementType
        )
        schema.add(StructType.fromDDL("whitened array<double>")[0])
        joined_df = self.stored.drop("matrix").hint("merge").join(projected_df, "block")
        return materialize_to_parquet(
            joined_df.mapInArrow(unpack_blocks, schema).select("row.*", "whitened")
        )

    def _in_lanes(self, stride: int) -> BlockMatrix:
        """Build a BlockMatrix, assigning blocks to lanes round-robin in groups of `stride`."""
        blocks_df = self.stored.selectExpr(
            "block", f"block div {stride} % {self.lanes}", "matrix"
        )
        return _to_block_matrix(
            blocks_df, (self.height, self.width), (self.last + 1, self.lanes)
        )


def _to_dense_matrix_struct(matrix: np.ndarray) -> pa.Array:
    """Encode a dense matrix as a one-row struct array with the SQL schema of `MatrixUDT`."""
    fields = to_arrow_type(MatrixUDT.sqlType())
    field_values = {"type": [1], "numRows": [len(matrix)], "numCols": [matrix.shape[1]]}
    field_values |= {
        "values": _to_list_array(matrix.ravel("F")),
        "isTransposed": [False],
    }
    columns = [
        pa.array(field_values.get(field.name, [None]), field.type) for field in fields
    ]
    return pa.StructArray.from_arrays(columns, type=fields)


# Internally, BlockMatrix passes its blocks to and from the JVM as a DataFrame, using the two calls
# below. Its public API only accepts and returns Python RDDs, and pickling those value by value
# costs many times more than the multiplications.
def _to_block_matrix(
    blocks_df: DataFrame, shape: tuple[int, int], grid: tuple[int, int]
) -> BlockMatrix:
    """Build a BlockMatrix from rows of (`grid` row, `grid` column, matrix of at most `shape`)."""
    indexed_df = blocks_df.toDF("i", "j", "matrix").selectExpr(
        "struct(bigint(i), bigint(j))", "matrix"
    )
    matrix_shape = (
        num_blocks * block_dim for num_blocks, block_dim in zip(grid, shape)
    )
    return BlockMatrix(
        callMLlibFunc("createBlockMatrix", indexed_df, *shape, *matrix_shape), *shape
    )


def _block_matrix_to_df(matrix: BlockMatrix) -> DataFrame:
    """Return each block's row index in the grid and its `values` in column-major order."""
    blocks_df = callMLlibFunc(
        "getMatrixBlocks", matrix._java_matrix_wrapper._java_model
    )
    values = F.unwrap_udt("_2")["values"].alias("values")
    return blocks_df.select(F.col("_1._1").cast("long").alias("block"), values)
