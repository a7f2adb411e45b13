"""Exploratory data analysis report on the readings, written as one Parquet folder per section."""

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.functions.status import is_broken
from volute.operators import context, profiling
from volute.sinks.folders import replace_folder

SECTIONS = {
    "preview": profiling.preview,
    "column_profile": profiling.column_profile,
    "status_distribution": profiling.status_distribution,
    "time_bounds": profiling.time_bounds,
    "status_timeline": profiling.status_timeline,
    "before_breakdown": context.before_breakdown,
    "around_breakdown": context.around_breakdown,
    "recovering_dates": profiling.recovering_dates,
}


def write_report(readings: DataFrame, folder: str) -> DataFrame:
    """Overwrite the report's sections and return its one-row `summary`, computed from the written output.

    The sections are submitted concurrently, so that one section's small final stages don't leave the cluster idle.
    """

    def write_section(name: str) -> DataFrame:
        return replace_folder(SECTIONS[name](readings), f"{folder}/{name}")

    with ThreadPoolExecutor(len(SECTIONS)) as pool:
        futures = {
            name: pool.submit(
                inheritable_thread_target(readings.sparkSession)(write_section), name
            )
            for name in SECTIONS
        }
    return replace_folder(
        _build_summary({name: future.result() for name, future in futures.items()}),
        f"{folder}/summary",
    )


def _build_summary(sections: dict[str, DataFrame]) -> DataFrame:
    broken = sections["status_distribution"].filter(is_broken())
    metrics = {
        "column_count": sections["column_profile"].agg(F.count("*").cast("int")),
        "broken_count": broken.agg(F.coalesce(F.sum("count"), F.lit(0))),
        "recovering_dates": sections["recovering_dates"].agg(F.count_distinct("date")),
        "before_rows": sections["before_breakdown"].agg(F.count("*")),
        "around_rows": sections["around_breakdown"].agg(F.count("*")),
    }
    overall_bounds = sections["time_bounds"].filter(F.col("machine_id").isNull())
    return overall_bounds.withColumns(
        {name: metric.scalar() for name, metric in metrics.items()}
    ).select(
        "row_count",
        "column_count",
        "first_ts",
        "last_ts",
        "span_seconds",
        "broken_count",
        "recovering_dates",
        "before_rows",
        "around_rows",
    )
