"""Helpers for the few steps that use NumPy and receive their rows from Spark through Arrow."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DoubleType, StructField, StructType


def to_matrix(arrays: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix, with NaN for null elements."""
    if isinstance(arrays, pa.ChunkedArray):
        arrays = arrays.combine_chunks()
    return arrays.flatten().to_numpy(zero_copy_only=False).reshape(len(arrays), -1)


def to_lists(matrix: np.ndarray, mask: np.ndarray) -> pa.ListArray:
    """Convert each matrix row to a list of the elements selected by `mask`."""
    offsets = np.concatenate([[0], np.cumsum(mask.sum(axis=1))]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.broadcast_to(matrix, mask.shape)[mask])


def score_rows(
    df: DataFrame, score_fn: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Replace the `sensors` array with a `score` column by applying `score_fn` to each batch's sensor matrix."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.drop_columns("sensors").append_column(
                "score", pa.array(score_fn(to_matrix(batch["sensors"])))
            )

    return df.mapInArrow(
        score_batches,
        StructType([*df.drop("sensors").schema, StructField("score", DoubleType())]),
    )


def squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances with one matrix product, after centring on a common origin."""
    origin = np.median(others, axis=0)
    points, others = points - origin, others - origin
    return np.maximum(
        (points**2).sum(axis=1)[:, None]
        - 2 * points @ others.T
        + (others**2).sum(axis=1),
        0.0,
    )


def create_local_df(spark: SparkSession, rows: Sequence[tuple], ddl: str) -> DataFrame:
    """Create a DataFrame of model parameters that the JVM can read without a Python worker."""
    schema = StructType.fromDDL(ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row)) for row in rows], to_arrow_schema(schema)
    )
    return spark.createDataFrame(table, schema).coalesce(1)
