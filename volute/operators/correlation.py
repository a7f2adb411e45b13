"""Pairwise sensor correlations under normal operation."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.sensors import sensor_name
from volute.functions.status import is_normal
from volute.operators.moments import compute_pair_moments
from volute.operators.readings import pack_sensors, deduplicate
from volute.schema import LIVE_SENSORS


def compute_normal_pair_moments(readings: DataFrame) -> DataFrame:
    """Apply `compute_pair_moments` to the deduplicated NORMAL readings."""
    return compute_pair_moments(deduplicate(pack_sensors(readings.filter(is_normal()))))


def compute_correlations(readings: DataFrame) -> DataFrame:
    """Compute the Pearson correlation of each sensor pair per machine; null if either sensor is constant."""
    pairs = compute_normal_pair_moments(readings).filter(
        (F.col("sensor_a") < F.col("sensor_b")) & (F.col("pair_count") >= 2)
    )
    return pairs.select(
        "machine_id",
        sensor_name("sensor_a"),
        sensor_name("sensor_b"),
        "pair_count",
        _pearson().alias("correlation"),
    )


def find_redundant_groups(
    readings: DataFrame, threshold: float = 0.9, min_readings: int = 30
) -> DataFrame:
    """Group each machine's sensors into connected components, linking pairs with absolute correlation >= `threshold`.

    A machine's graph has one node per sensor, so its edges fit in one row and a single fold finds the components.
    """
    is_edge = (F.col("pair_count") >= min_readings) & (F.abs(_pearson()) >= threshold)
    edges = F.collect_list(
        F.when(
            is_edge & (F.col("sensor_a") < F.col("sensor_b")),
            F.struct("sensor_a", "sensor_b"),
        )
    )

    def merge_components(roots: Column, edge: Column) -> Column:
        edge_roots = roots[edge["sensor_a"]], roots[edge["sensor_b"]]
        return F.transform(
            roots,
            lambda root: F.when(
                root == F.greatest(*edge_roots), F.least(*edge_roots)
            ).otherwise(root),
        )

    initial_roots = F.sequence(F.lit(0), F.lit(len(LIVE_SENSORS) - 1))
    graphs = (
        compute_normal_pair_moments(readings)
        .groupBy("machine_id")
        .agg(edges.alias("links"))
    )
    members = graphs.select(
        "machine_id",
        F.posexplode(F.aggregate("links", initial_roots, merge_components)).alias(
            "sensor", "leader"
        ),
    )
    group_size = (
        F.count("*").over(Window.partitionBy("machine_id", "leader")).cast("int")
    )
    return members.select(
        "machine_id",
        sensor_name(),
        sensor_name("leader").alias("group_sensor"),
        group_size.alias("group_size"),
    )


def _pearson() -> Column:
    both_have_variance = (F.col("spread_a") > 0) & (F.col("spread_b") > 0)
    coefficient = F.col("co_spread") / F.sqrt("spread_a") / F.sqrt("spread_b")
    return F.when(
        both_have_variance, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), coefficient))
    )
