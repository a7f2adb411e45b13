"""Exact order statistics for groups of any size.

Spark's exact `percentile` keeps a group's distinct values in the memory of one task. Here values are counted first,
and high-cardinality groups are ranked in range blocks, so a single group can be distributed across the cluster.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.operators.sequences import Total, with_running_aggregates, split_if_long


def compute_value_counts(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Materialize each distinct `value` per group with its frequency as `weight`."""
    counts = values.groupBy(*keys, "value").agg(F.count("*").alias("weight"))
    return split_if_long(counts, keys, ["value"])


def with_cumulative_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add `below` and `above` to value counts: the number of smaller and larger values in the group."""
    total_weight = Total(F.col("weight"))
    return with_running_aggregates(
        counts,
        keys,
        ["value"],
        before={"below": total_weight},
        after={"above": total_weight},
        levels=1,
    )


def percentile(percent: int) -> Column:
    """Return an aggregate over cumulative counts that computes the nearest-rank percentile."""
    cumulative_count = F.col("below") + F.col("weight")
    return F.min(
        F.when(
            cumulative_count * 100 >= (cumulative_count + F.col("above")) * percent,
            F.col("value"),
        )
    )


def median() -> Column:
    """Return the `median_value` aggregate over cumulative counts, averaging the middle two values for even counts."""
    is_middle = F.abs(F.col("below") - F.col("above")) <= F.col("weight")
    return F.avg(F.when(is_middle, F.col("value"))).alias("median_value")


def describe_value_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute count, mean, sample standard deviation, min and max from value counts with their group's `median_value`.

    Values are centred on the median so that a large offset does not reduce the precision of the variance.
    """
    offset = F.col("value") - F.col("median_value")
    count = F.sum("weight")
    offset_sum = F.sum(F.col("weight") * offset)
    sum_squares = F.sum(F.col("weight") * offset * offset)
    spread = F.when(
        F.min("value") < F.max("value"),
        F.greatest(sum_squares - offset_sum * offset_sum / count, F.lit(0.0)),
    )
    return counts.groupBy(*keys, "median_value").agg(
        count.alias("value_count"),
        (F.col("median_value") + offset_sum / count).alias("mean_value"),
        F.sqrt(F.try_divide(spread.otherwise(0.0), count - 1)).alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
