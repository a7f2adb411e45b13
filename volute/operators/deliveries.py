"""Late-arriving readings, delivered after the regular load as inserts or corrections."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.clock import date_of
from volute.functions.status import is_broken
from volute.schema import READING_KEY
from volute.storage import materialize


def get_latest_deliveries(deliveries: DataFrame) -> DataFrame:
    """Return the row with the highest `delivery_id` for each reading. Spark drops most others before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*READING_KEY).orderBy(F.desc("delivery_id"))
    )
    return (
        deliveries.withColumn("age", row_number).filter(F.col("age") == 1).drop("age")
    )


def preview_merge_impact(readings: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Summarize per machine what merging the deliveries would change, for review before they are applied."""
    version = F.struct(date_of(), "machine_status", is_broken().alias("broken"))
    incoming = materialize(
        get_latest_deliveries(deliveries).select(*READING_KEY, version.alias("new"))
    )
    existing = (
        readings.join(incoming, READING_KEY, "left_semi")
        .select(*READING_KEY, version.alias("old"))
        .distinct()
    )

    def count_changes(field: str) -> Column:
        return F.count_if(
            F.col("old").isNotNull()
            & ~F.col("old")[field].eqNullSafe(F.col("new")[field])
        )

    was_broken = F.col("old.broken").eqNullSafe(True)
    return (
        incoming.join(existing, READING_KEY, "left")
        .groupBy("machine_id")
        .agg(
            F.count_if(F.col("old").isNull()).alias("added"),
            F.count("old").alias("replaced"),
            count_changes("machine_status").alias("status_changes"),
            count_changes("date").alias("date_changes"),
            F.count_if(F.col("new.broken") & ~was_broken).alias("new_breakdowns"),
            F.count_if(was_broken & ~F.col("new.broken")).alias("withdrawn_breakdowns"),
        )
    )
