"""Range predicates that Spark can push down to Parquet scans to skip non-matching row groups."""

import datetime
from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_DAY = datetime.timedelta(days=1)
_MAX_KEY_RANGES = 32


def build_date_filter(dates: Collection[datetime.date | None]) -> Column:
    """Build a filter on `ts` with one range per run of consecutive dates. `None` matches null timestamps."""
    days = set(dates) - {None}
    starts = sorted(day for day in days if day - _DAY not in days)
    ends = sorted(day + _DAY for day in days if day + _DAY not in days)
    ranges = [
        f"ts >= TIMESTAMP_NTZ '{start}' AND ts < TIMESTAMP_NTZ '{end}'"
        for start, end in zip(starts, ends)
    ]
    return _any_of(ranges + ["ts IS NULL"] * (None in dates))


def build_key_range_filter(keys_df: DataFrame) -> Column:
    """Build a filter covering all given keys with a few `machine_id` and `row_id` ranges. Other keys may also match."""
    min_id, max_id = keys_df.agg(F.min("machine_id"), F.max("machine_id")).first()
    shift_bits = (
        ((max_id - min_id) // _MAX_KEY_RANGES).bit_length() if min_id is not None else 0
    )
    bounds_df = keys_df.groupBy(F.shiftright("machine_id", shift_bits)).agg(
        *(
            agg_fn(name)
            for name in ("machine_id", "row_id")
            for agg_fn in (F.min, F.max)
        )
    )
    predicate_template = "machine_id BETWEEN {} AND {} AND row_id BETWEEN {} AND {}"
    return _any_of(
        [predicate_template.format(*bounds) for _, *bounds in bounds_df.collect()]
    )


def _any_of(predicates: Sequence[str]) -> Column:
    """Combine predicates with OR as a balanced tree, since a long chain would overflow the optimiser's stack."""
    if len(predicates) < 2:
        return F.expr(predicates[0] if predicates else "false")
    return _any_of(predicates[: len(predicates) // 2]) | _any_of(
        predicates[len(predicates) // 2 :]
    )
