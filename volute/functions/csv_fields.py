"""CSV field parsing and validation. Exports have no quoting or padding, so lines split on every comma, untrimmed."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.functions.clock import parse_time
from volute.functions.sensors import is_finite
from volute.schema import SENSORS

FIELD_TYPES = ("empty", "integer", "decimal", "timestamp", "text")

_LABEL_PATTERN = r"\A[0-9]{1,18}\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A[+-]?+[0-9]++(?:\.[0-9]++)?+(?:[eE][+-]?+[0-9]++)?+\z"
# The loggers' number format: too short to overflow, and already valid JSON.
_PLAIN_NUMBER_PATTERN = r"-?+(?:0|[1-9]\d{0,98}+)(?:\.\d++)?+(?:e[+-]\d\d)?+"
_PLAIN_LINE_PATTERN = (
    rf"\A[^,]*+,[^,]*+(?:,(?:{_PLAIN_NUMBER_PATTERN})?+){{{len(SENSORS)}}}+,[^,]*+\z"
)


def split_fields(line_col: str = "line_text") -> Column:
    """Split a line into fields; an empty line has one empty field."""
    return F.split(line_col, ",")


def get_leading_field(index: int, line_col: str = "line_text") -> Column:
    """Extract the leading field at `index` without splitting the rest of the line. The field must exist."""
    return F.substring_index(F.substring_index(line_col, ",", index + 1), ",", -1)


def is_plain_line(line_col: str = "line_text") -> Column:
    """Check for the common case: the standard field count, with every sensor empty or in the loggers' format."""
    return F.col(line_col).rlike(_PLAIN_LINE_PATTERN)


def is_label(field: Column) -> Column:
    """Check whether a field is a row label of 1 to 18 digits."""
    return field.rlike(_LABEL_PATTERN)


def is_decimal(field: Column) -> Column:
    """Check whether a field is a finite decimal number, with or without an exponent."""
    return field.rlike(_DECIMAL_PATTERN) & is_finite(field.try_cast("double"))


def plain_spelling(field: Column) -> Column:
    """Normalise a decimal string to valid JSON, with no plus sign or leading zeros. Empty fields stay empty."""
    return F.when(field == "", field).otherwise(field.try_cast("double").cast("string"))


def infer_field_type(field: Column) -> Column:
    """Return the index of the first type in `FIELD_TYPES` that matches the field."""
    return (
        F.when(field == "", FIELD_TYPES.index("empty"))
        .when(field.rlike(_INTEGER_PATTERN), FIELD_TYPES.index("integer"))
        .when(is_decimal(field), FIELD_TYPES.index("decimal"))
        .when(parse_time(field).isNotNull(), FIELD_TYPES.index("timestamp"))
        .otherwise(FIELD_TYPES.index("text"))
    )
