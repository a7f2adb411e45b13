"""The warehouse's daily statistics table and the two views that are built on it."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.operators import daily
from volute.operators.cleaning import with_calendar_and_anomaly
from volute.schema import RECOVERING
from volute.sinks.warehouse import Warehouse
from volute.storage import materialize

logger = logging.getLogger(__name__)

STATS_TABLE = "daily_status_stats"
STAGING_VIEW = "dated_status_stats"
SUMMARY_VIEW = "daily_breakdown_summary"


def load_stats(warehouse: Warehouse, readings: DataFrame) -> None:
    """Overwrite the statistics table with the daily status statistics of typed readings, including null dates."""
    warehouse.replace_table(
        STATS_TABLE, daily.compute_status_stats(with_calendar_and_anomaly(readings))
    )


def publish_views(warehouse: Warehouse) -> None:
    """Publish the staging view, which filters out null dates, and the dashboard's daily summary view built on it.

    Neither view is materialized, so both stay current when the table is reloaded.
    """
    _define_views(warehouse)
    if not warehouse.has_lasting_catalog:
        logger.warning(
            "The catalog is in memory, so the views end with this application. "
            "Readers get them back from %s with volute.plans.marts.attach.",
            warehouse.location,
        )


def attach_marts(warehouse: Warehouse) -> DataFrame:
    """Register the stored table and both views in the catalog, and return the summary. No data is read or written.

    Safe to call repeatedly. Fails if the location has no fully written table.
    """
    warehouse.declare_table(STATS_TABLE)
    _define_views(warehouse)
    return warehouse.read(SUMMARY_VIEW)


def reconcile_layers(warehouse: Warehouse) -> DataFrame:
    """Return totals for the table, staging view and summary view. Fails if they differ for non-null dates."""
    stats_columns = (
        "count",
        "broken_count",
        F.when(F.col("machine_status") == RECOVERING, F.col("count")),
    )
    table = warehouse.read(STATS_TABLE)
    layers = {
        "table": (table, stats_columns),
        "dated rows of the table": (
            table.filter(F.col("date").isNotNull()),
            stats_columns,
        ),
        "staging": (warehouse.read(STAGING_VIEW), stats_columns),
        "summary": (
            warehouse.read(SUMMARY_VIEW),
            ("total_count", "total_broken", "recovering_count"),
        ),
    }
    metric_names = "reading_count", "broken_count", "recovering_count"
    layer_totals = [
        df.agg(
            F.lit(layer).alias("layer"),
            F.count("*").alias("row_count"),
            *(
                F.coalesce(F.sum(column), F.lit(0)).alias(name)
                for name, column in zip(metric_names, columns)
            ),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
        for layer, (df, columns) in layers.items()
    ]
    totals = materialize(reduce(DataFrame.union, layer_totals))
    dated_totals = [row for row in totals.collect() if row.layer != "table"]
    if len({row[2:] for row in dated_totals}) > 1:
        raise ValueError(f"The layers of the warehouse disagree: {dated_totals}")
    return totals.filter(F.col("layer").isin("table", "staging", "summary"))


def _define_views(warehouse: Warehouse) -> None:
    columns = ", ".join(f"`{name}`" for name in daily.STATS_COLUMNS)
    staging_sql = (
        f"SELECT {columns} FROM {warehouse.name_of(STATS_TABLE)} WHERE date IS NOT NULL"
    )
    warehouse.replace_view(STAGING_VIEW, staging_sql)

    metrics = ", ".join(daily.BREAKDOWN_METRICS)
    summary_sql = f"SELECT date, {metrics} FROM {warehouse.name_of(STAGING_VIEW)} GROUP BY date ORDER BY date"
    warehouse.replace_view(SUMMARY_VIEW, summary_sql)
