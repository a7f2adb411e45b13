"""Ordered computations on series that are too long for one task.

A window partitioned only by machine is prone to skew: a machine with a third of the data would run in a single task.
Instead, each series is split into blocks. Windows run within a block, and only a summary of each block is passed to
the next level, which processes the summaries in the same way.

There are two kinds of blocks. Label blocks are fixed ranges of row labels (`row_id`), which bounds their number of
distinct readings at no extra cost. Range blocks use sampled boundaries, for sort keys such as time or value whose
distribution is unknown.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from volute.settings import BLOCK_BITS, MAX_SERIES_ROWS
from volute.storage import materialize


@dataclass(frozen=True)
class Nearest:
    """The nearest non-null value in the preceding or following rows; null if there is none."""

    value: Column

    def running(self) -> Column:
        return F.last(self.value, ignorenulls=True)

    def summary(
        self, sort_key: Column, select_by: Callable[[Column, Column], Column]
    ) -> Column:
        return select_by(self.value, F.when(self.value.isNotNull(), sort_key))

    def merge(self, within_block: Column, across_blocks: Column) -> Column:
        return F.coalesce(within_block, across_blocks)


@dataclass(frozen=True)
class Total:
    """The running sum over the preceding or following rows; 0 if there are none."""

    value: Column

    def running(self) -> Column:
        return F.sum(self.value)

    def summary(
        self, sort_key: Column, select_by: Callable[[Column, Column], Column]
    ) -> Column:
        return self.running()

    def merge(self, within_block: Column, across_blocks: Column) -> Column:
        return F.coalesce(within_block, F.lit(0)) + F.coalesce(across_blocks, F.lit(0))


@dataclass(frozen=True)
class Greatest:
    """The running maximum over the preceding or following rows; null if there are none."""

    value: Column

    def running(self) -> Column:
        return F.max(self.value)

    def summary(
        self, sort_key: Column, select_by: Callable[[Column, Column], Column]
    ) -> Column:
        return self.running()

    def merge(self, within_block: Column, across_blocks: Column) -> Column:
        return F.greatest(within_block, across_blocks)


# Each aggregate defines a within-block window function, a per-block summary, and how to merge their results.
ScanAggregates = Mapping[str, Nearest | Total | Greatest]


def block_bits(rows: DataFrame) -> int:
    """Return the base-2 logarithm of the number of labels in a label block."""
    return BLOCK_BITS.get(rows.sparkSession)


def in_label_blocks(rows: DataFrame, label: str = "row_id") -> DataFrame:
    """Add `block`, the ID of the label range that contains each row."""
    return rows.withColumn("block", F.shiftright(label, block_bits(rows)))


def blocks_in_range(label: str, start: int, end: int, bits: int) -> Column:
    """Return an array of the IDs of the blocks of size `2 ** bits` that cover `label + start` to `label + end`."""
    block = F.shiftright(label, bits)
    offset = F.pmod(F.col(label), F.lit(1 << bits))
    return F.sequence(
        block + F.shiftright(offset + start, bits),
        block + F.shiftright(offset + end, bits),
    )


def assign_range_blocks(
    rows: DataFrame,
    *order_cols: str,
    keep: Callable[[DataFrame], DataFrame] = materialize,
) -> DataFrame:
    """Range-partition rows by `order_cols` and add the partition ID as `block`.

    The boundaries are sampled and would differ on recomputation, so `keep` must materialize or cache the result.
    """
    return keep(
        rows.repartitionByRange(*order_cols).withColumn("block", F.spark_partition_id())
    )


def split_if_long(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Materialize rows, and assign range blocks only if a series is too long for one task."""
    materialized = materialize(rows)
    if (
        materialized.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_SERIES_ROWS.get(rows.sparkSession))
        .isEmpty()
    ):
        return materialized
    return assign_range_blocks(materialized, *keys, *order_cols)


def with_running_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    before: ScanAggregates | None = None,
    after: ScanAggregates | None = None,
    levels: int = 2,
) -> DataFrame:
    """Add running aggregates over all rows strictly `before` or `after` each row in its series.

    `keys` identify a series, which is ordered by `block` and then, without ties, by `order_cols`; none of these may be
    null. Label blocks are numerous and need two levels of summaries; range blocks are few and need only one. Without a
    `block` column, series are assumed to be short enough to need no summaries.
    """
    before, after = before or {}, after or {}
    aggregates = {**before, **after}
    levels = levels if "block" in rows.columns else 0
    partition_cols = [*keys, "block"] if levels else list(keys)
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Reverse the sort for following rows: in Spark a growing frame takes linear time, a shrinking one quadratic.
    following_window = preceding_window.orderBy(*map(F.desc, order_cols))
    within_block = {
        name: agg.running().over(preceding_window) for name, agg in before.items()
    }
    within_block |= {
        name: agg.running().over(following_window) for name, agg in after.items()
    }
    if not levels:
        return rows.withColumns(
            {
                name: agg.merge(within_block[name], F.lit(None))
                for name, agg in aggregates.items()
            }
        )

    sort_key = F.struct(*order_cols) if len(order_cols) > 1 else F.col(order_cols[0])
    summaries = rows.groupBy(*keys, F.col("block").alias("member")).agg(
        *(
            agg.summary(sort_key, F.max_by).alias(f"own_{name}")
            for name, agg in before.items()
        ),
        *(
            agg.summary(sort_key, F.min_by).alias(f"own_{name}")
            for name, agg in after.items()
        ),
    )
    across_blocks = with_running_aggregates(
        in_label_blocks(summaries, "member"),
        keys,
        ["member"],
        {
            name: replace(agg, value=F.col(f"own_{name}"))
            for name, agg in before.items()
        },
        {name: replace(agg, value=F.col(f"own_{name}")) for name, agg in after.items()},
        levels - 1,
    ).select(
        *keys, F.col("member").alias("block"), F.struct(*aggregates).alias("outside")
    )
    merged = {
        name: agg.merge(F.col(name), F.col("outside")[name])
        for name, agg in aggregates.items()
    }
    return (
        rows.withColumns(within_block)
        .join(across_blocks, partition_cols, "left")
        .withColumns(merged)
        .drop("outside")
    )


def merge_runs(
    segments: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Merge adjacent segments of a series that have the same `value_col` into maximal runs.

    A segment spans `first_row_id` to `last_row_id` within one label `block`. `open_start` and `open_end` indicate
    whether it can merge with the adjacent segment on that side; in the result they mark the first and last run of the
    series. `extra_aggregates` maps additional columns to the functions that combine them.
    """
    for block in (
        F.col("block"),
        F.shiftright("block", block_bits(segments)),
        F.lit(0),
    ):
        segments = _merge_within_blocks(
            segments.withColumn("block", block), keys, value_col, extra_aggregates
        )
    return segments.drop("block")


def _merge_within_blocks(
    segments: DataFrame,
    keys: Sequence[str],
    value_col: str,
    extra_aggregates: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    # Give each closed run its own window partition, so a parent block receives only its children's boundary segments.
    closed_run_id = F.when(
        ~F.col("open_start") & ~F.col("open_end"), F.col("first_row_id")
    )
    partition_cols = [*keys, "block", "finished"]
    window = Window.partitionBy(*partition_cols).orderBy("first_row_id")
    is_first = F.lag("first_row_id").over(window).isNull()
    is_last = F.lead("first_row_id").over(window).isNull()
    continues_run = (
        F.col("open_start")
        & ~is_first
        & F.lag(value_col).over(window).eqNullSafe(F.col(value_col))
    )
    aggregates = {
        "first_row_id": F.min,
        "last_row_id": F.max,
        "open_start": F.bool_or,
        "open_end": F.bool_or,
        **extra_aggregates,
    }
    return (
        segments.withColumn("finished", closed_run_id)
        .withColumns(
            {
                "starts_run": ~continues_run,
                "open_start": F.col("open_start") & is_first,
                "open_end": F.col("open_end") & is_last,
            }
        )
        .withColumn(
            "run",
            F.count_if("starts_run").over(
                window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .groupBy(*partition_cols, "run", value_col)
        .agg(*(aggregate(name).alias(name) for name, aggregate in aggregates.items()))
        .drop("finished", "run")
    )
