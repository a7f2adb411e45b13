"""Predicates on `machine_status`. Statuses match exactly: case, padding and Unicode form all matter."""

from string import ascii_letters, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from volute.schema import BROKEN, NORMAL, RECOVERING, STATUSES

# Code point offset from ASCII letters to their Unicode full-width forms.
_FULL_WIDTH_OFFSET = 0xFEE0


def is_normal() -> Column:
    """Check whether the status is NORMAL; false for null."""
    return F.col("machine_status").eqNullSafe(NORMAL)


def is_broken() -> Column:
    """Check whether the status is BROKEN; false for null."""
    return F.col("machine_status").eqNullSafe(BROKEN)


def is_recovering() -> Column:
    """Check whether the status is RECOVERING; false for null."""
    return F.col("machine_status").eqNullSafe(RECOVERING)


def is_down() -> Column:
    """Check whether the status is BROKEN or RECOVERING; false for null."""
    return is_broken() | is_recovering()


def is_known() -> Column:
    """Check whether the status is NORMAL, BROKEN or RECOVERING; false for null."""
    return is_normal() | is_down()


def anomaly_flag() -> Column:
    """Return the `is_anomaly` flag: 0 for NORMAL and 1 for any other status, including null."""
    return (~is_normal()).cast("int").alias("is_anomaly")


def down_flag() -> Column:
    """Return the `is_down` flag as 1 or 0, or null if the status is unknown or missing."""
    return F.when(is_known(), is_down().cast("int")).alias("is_down")


def normalised_status() -> Column:
    """Normalise the status's case, padding and character width; return null unless the result is a known status."""
    full_width = "".join(
        chr(ord(letter) + _FULL_WIDTH_OFFSET) for letter in ascii_letters
    )
    status = F.translate(
        F.btrim("machine_status", F.lit(" \t\r\n")),
        ascii_letters + full_width,
        ascii_uppercase * 4,
    )
    return F.when(status.isin(*STATUSES), status).alias("intended_status")
