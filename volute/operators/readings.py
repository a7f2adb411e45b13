"""The shapes in which operators take readings: without copies, with the sensors packed, or one value per row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.functions.evaluation import without_whole_stage_codegen
from volute.functions.sensors import is_finite, sensor_array, expand_sensor_array
from volute.operators.sequences import in_label_blocks
from volute.schema import LIVE_SENSORS, READING_KEY, SENSORS

BLOCK_KEY = ["machine_id", "block"]
SERIES_KEY = ["machine_id", "sensor"]

_DISTINCT_MARK = "is_distinct"
_PROMISE = {"volute.distinct": True}


def mark_distinct(readings: DataFrame) -> DataFrame:
    """Promise that no reading is repeated, which spares statistics the shuffle that would remove copies."""
    return readings.withColumn(_DISTINCT_MARK, F.lit(True)).withMetadata(
        _DISTINCT_MARK, _PROMISE
    )


def is_distinct(rows: DataFrame) -> bool:
    """Whether rows carry the promise of `mark_distinct`. A column that merely has the mark's name is no promise."""
    return any(field.metadata == _PROMISE for field in rows.schema)


def deduplicate(rows: DataFrame) -> DataFrame:
    """One copy of each reading, with its label `block`, for work that doesn't need neighbours to lie together."""
    return in_label_blocks(rows) if is_distinct(rows) else deduplicate_in_blocks(rows)


def deduplicate_in_blocks(rows: DataFrame) -> DataFrame:
    """Keep one copy of each reading and leave the rows partitioned by machine and label `block`.

    One shuffle does both, so that windows and aggregates over neighbouring readings need no second one. Copies fall
    away before the shuffle, and a block cannot hold more distinct readings than it has labels, so neither a heavily
    repeated reading nor a very large machine makes a large group.
    """
    reading = F.struct(*rows.drop("machine_id").columns).alias("reading")
    # Stating that keys are filled gives every branch of a later self-join the same plan, and so one shared shuffle.
    keyed = in_label_blocks(rows).filter(
        "machine_id IS NOT NULL AND row_id IS NOT NULL AND block IS NOT NULL"
    )
    blocks = (
        keyed.select(*BLOCK_KEY, reading)
        .groupBy(*BLOCK_KEY)
        .agg(F.collect_set("reading").alias("readings"))
    )
    return blocks.select(*BLOCK_KEY, F.inline("readings"))


def select_distinct_readings(readings: DataFrame, *columns: str | Column) -> DataFrame:
    """The key and the given columns of each distinct reading, in label blocks."""
    return deduplicate_in_blocks(readings.select(*READING_KEY, *columns))


def pack_sensors(
    readings: DataFrame, *columns: str | Column, sensors: Sequence[str] = LIVE_SENSORS
) -> DataFrame:
    """The key, the given columns and the array `sensors` of every row."""
    rows = readings.select(*READING_KEY, *columns, sensor_array(sensors))
    return mark_distinct(rows) if is_distinct(readings) else rows


def compact_readings_table(readings: DataFrame) -> DataFrame:
    """The readings table with each reading once."""
    if is_distinct(readings):
        return readings.select(*READING_KEY, "ts", *SENSORS, "machine_status")
    rows = deduplicate_in_blocks(
        pack_sensors(readings, "ts", "machine_status", sensors=SENSORS)
    )
    table = rows.selectExpr(
        *READING_KEY, "ts", *expand_sensor_array(), "machine_status"
    )
    return table.withColumn("ts", without_whole_stage_codegen(F.col("ts")))


def explode_sensors(rows: DataFrame) -> DataFrame:
    """Replace `sensors` by one row per element: `sensor`, its place, and `value`."""
    return rows.select("*", F.posexplode("sensors").alias("sensor", "value")).drop(
        "sensors"
    )


def explode_sensors_finite_or_null(rows: DataFrame) -> DataFrame:
    """Like `sensor_cells`, with null for every value that isn't finite."""
    return explode_sensors(rows).withColumn(
        "value", F.when(is_finite(F.col("value")), F.col("value"))
    )


def get_finite_values(
    readings: DataFrame, *columns: str | Column, sensors: Sequence[str] = LIVE_SENSORS
) -> DataFrame:
    """One row per finite sensor value of each distinct reading."""
    rows = deduplicate(pack_sensors(readings, *columns, sensors=sensors))
    return explode_sensors(rows).filter(is_finite(F.col("value")))


def collect_sensor_arrays(
    cells: DataFrame, keys: Sequence[str], **arrays: Column
) -> DataFrame:
    """Fold groups that have exactly one row for each `sensor` into one row of arrays in sensor order."""
    cell = F.struct("sensor", *(column.alias(name) for name, column in arrays.items()))
    groups = cells.groupBy(*keys).agg(F.sort_array(F.collect_list(cell)).alias("cells"))
    return groups.select(*keys, *(F.col("cells")[name].alias(name) for name in arrays))
