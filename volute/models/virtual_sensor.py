"""Impute an unreliable sensor from neighboring sensors, using one least-squares fit per machine."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.arrow import to_lists, to_matrix
from volute.functions.sensors import is_finite, is_missing, sensor_array
from volute.functions.status import is_normal
from volute.operators.readings import select_distinct_readings
from volute.schema import READING_KEY

# Inputs are collinear, up to rounding error, if their correlation matrix has an eigenvalue below this tolerance.
_COLLINEARITY_TOLERANCE = 1e-11


def impute_sensor_outages(
    readings: DataFrame,
    target: str = "sensor_40",
    inputs: Sequence[str] = ("sensor_37", "sensor_38", "sensor_39", "sensor_41"),
    min_readings: int = 30,
) -> DataFrame:
    """Estimate `target` for NORMAL readings where it is missing but all `inputs` are present.

    Spark aggregates each machine's means and covariances, so each fit solves one small linear system regardless of
    data volume. Machines with fewer than `min_readings` training readings, or without a unique fit, produce no rows.
    """
    has_inputs = F.forall(sensor_array(inputs), is_finite)
    valid_df = readings.filter(is_normal() & has_inputs)
    columns = [*inputs, target]
    moments = (
        select_distinct_readings(valid_df.filter(is_finite(F.col(target))), *columns)
        .groupBy("machine_id")
        .agg(
            F.count("*").alias("training_count"),
            F.array_min(F.array(*(F.min(name) < F.max(name) for name in inputs))).alias(
                "inputs_vary"
            ),
            F.array(*map(F.avg, columns)).alias("means"),
            F.array(*(F.covar_pop(x, y) for x in inputs for y in columns)).alias(
                "covariances"
            ),
        )
    )
    slopes = F.arrow_udf(
        lambda cov: _solve_normal_equations(cov, len(inputs)), "array<double>"
    )("covariances")
    models = (
        moments.filter(F.col("training_count") >= min_readings)
        .filter("inputs_vary")
        .withColumn("slopes", slopes)
    )

    means = F.col("means")
    terms = (
        F.get("slopes", idx) * (F.col(name) - means[idx])
        for idx, name in enumerate(inputs)
    )
    outages = (
        valid_df.filter(is_missing(F.col(target)))
        .select(*READING_KEY, *inputs)
        .distinct()
    )
    imputed_df = outages.join(models, "machine_id").withColumn(
        "estimate", sum(terms, means[len(inputs)])
    )
    return imputed_df.filter(F.col("estimate").isNotNull()).select(
        *READING_KEY, "estimate", "training_count"
    )


def _solve_normal_equations(covariances: pa.Array, n_inputs: int) -> pa.Array:
    """Solve for the slopes given each row of input and target covariances. Singular systems yield no slopes."""
    matrices = np.nan_to_num(to_matrix(covariances), posinf=0.0, neginf=0.0).reshape(
        -1, n_inputs, n_inputs + 1
    )
    stddevs = np.sqrt(np.diagonal(matrices, axis1=1, axis2=2))
    scales = 1 / np.where(stddevs > 0, stddevs, np.inf)
    correlations = matrices[:, :, :n_inputs] * scales[:, :, None] * scales[:, None, :]
    is_full_rank = np.linalg.eigvalsh(correlations)[:, 0] > _COLLINEARITY_TOLERANCE
    correlations[~is_full_rank] = np.eye(n_inputs)
    slopes = (
        np.linalg.solve(correlations, (matrices[:, :, n_inputs] * scales)[:, :, None])[
            :, :, 0
        ]
        * scales
    )
    return to_lists(slopes, np.repeat(is_full_rank[:, None], n_inputs, axis=1))
