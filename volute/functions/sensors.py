"""Column expressions for sensor values.

Operators store the sensors in a single array column, `sensors`, and identify them by index. This keeps the generated
code small enough to compile, which would not be the case with 52 copies of each expression.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.functions.evaluation import without_whole_stage_codegen
from volute.schema import LIVE_SENSORS, SENSORS

# SQL template for the element of `sensors` at index `{place}`, or null if it is not finite.
FINITE_VALUE = "if(abs(sensors[{place}]) < double('inf'), sensors[{place}], NULL)"


def is_finite(value: Column) -> Column:
    """Check whether a value is finite; null for null input. NaN fails because Spark orders it above infinity."""
    return F.abs(value) < float("inf")


def is_missing(value: Column) -> Column:
    """Check whether a value is null or NaN."""
    return value.isNull() | F.isnan(value)


def sensor_array(sensors: Sequence[str] = LIVE_SENSORS) -> Column:
    """Combine the sensor columns into one array, aliased as `sensors`."""
    return F.expr(f"array({', '.join(sensors)})").alias("sensors")


def expand_sensor_array(sensors: Sequence[str] = SENSORS) -> list[str]:
    """Return SQL expressions that expand the `sensors` array into named columns."""
    return [f"sensors[{index}] AS {name}" for index, name in enumerate(sensors)]


def sensor_name(
    index_col: str = "sensor", sensors: Sequence[str] = LIVE_SENSORS
) -> Column:
    """Map a column of sensor indices to sensor names, keeping the column name."""
    return string_array_literal(sensors)[F.col(index_col)].alias(index_col)


def string_array_literal(names: Iterable[str]) -> Column:
    """Build an array literal from short ASCII strings."""
    return F.expr(f"array({', '.join(repr(name) for name in names)})")


def build_sensor_expr(
    template: str, separator: str = ", ", function: str = ""
) -> Column:
    """Format a SQL template for each live sensor index (`{place}`) and join the terms, optionally inside `function`."""
    terms = (template.format(place=index) for index in range(len(LIVE_SENSORS)))
    return without_whole_stage_codegen(F.expr(f"{function}({separator.join(terms)})"))


def nonzero_stddev(value: Column) -> Column:
    """Compute the sample standard deviation as a safe divisor: null unless at least two values differ."""
    stddev = F.stddev_samp(value)
    return F.when(
        (F.min(value) < F.max(value)) & (stddev > 0) & is_finite(stddev), stddev
    )
