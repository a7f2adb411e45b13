"""Daily status statistics and the breakdown metrics aggregated from them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.status import is_broken
from volute.schema import RECOVERING

STATS_COLUMNS = (
    "date",
    "machine_status",
    "count",
    "anomaly_count",
    "anomaly_rate",
    "broken_count",
)


def rate_sql(part: str, whole: str) -> str:
    """Return SQL for a percentage rounded half up to four decimals, or null if `whole` is 0."""
    return f"round({part} * 100D / nullif({whole}, 0), 4)"


# Aggregates over status statistics, written in SQL so the published view and the DataFrames share one definition.
BREAKDOWN_METRICS = (
    "sum(`count`) AS total_count",
    "sum(broken_count) AS total_broken",
    f"sum(if(machine_status <=> '{RECOVERING}', `count`, 0)) AS recovering_count",
    f"{rate_sql('sum(broken_count)', 'sum(`count`)')} AS broken_rate",
)


def status_metrics(weight: Column | int = 1) -> list[Column]:
    """Return the total, anomaly and broken aggregates, counting each cleaned row as `weight` readings."""
    reading_count = F.sum(F.lit(weight))
    anomaly_count = F.sum(F.col("is_anomaly") * weight)
    return [
        reading_count.alias("count"),
        anomaly_count.alias("anomaly_count"),
        (anomaly_count / reading_count * 100).alias("anomaly_rate"),
        F.sum(is_broken().cast("int") * weight).alias("broken_count"),
    ]


def compute_status_stats(
    cleaned: DataFrame, *keys: str, weight: Column | int = 1
) -> DataFrame:
    """Compute status metrics by date, status and any extra `keys`. Null dates and statuses form their own groups."""
    return cleaned.groupBy(*keys, "date", "machine_status").agg(*status_metrics(weight))


def breakdown_metrics() -> list[Column]:
    """Return `BREAKDOWN_METRICS` as column expressions."""
    return [F.expr(metric) for metric in BREAKDOWN_METRICS]


def summarize_breakdowns(stats: DataFrame, *keys: str) -> DataFrame:
    """Aggregate status statistics into breakdown metrics by date and any extra `keys`, excluding null dates."""
    return (
        stats.filter(F.col("date").isNotNull())
        .groupBy(*keys, "date")
        .agg(*breakdown_metrics())
    )
