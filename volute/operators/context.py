"""Range joins on `row_id` that select the readings around each breakdown.

A plain range join would compare every reading of a machine with each of its breakdowns. Instead, each breakdown is
replicated to the row ID blocks that its window overlaps and joined on the block key. A reading is then compared only
with nearby breakdowns, and readings already partitioned by block are not shuffled again.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.status import is_broken, is_normal
from volute.operators.readings import BLOCK_KEY
from volute.operators.sequences import block_bits, blocks_in_range, in_label_blocks
from volute.storage import materialize

# Window sizes before and after a breakdown, in row IDs.
RUN_UP_ROWS = 30
AFTERMATH_ROWS = 5


def get_breakdown_anchors(readings: DataFrame) -> DataFrame:
    """Return each BROKEN reading's `machine_id` and `anchor_row_id`, materialized so join planning uses actual size."""
    anchors = readings.filter(is_broken()).select(
        "machine_id", F.col("row_id").alias("anchor_row_id")
    )
    return materialize(anchors.distinct())


def before_breakdown(readings: DataFrame, before: int = 5) -> DataFrame:
    """Return each BROKEN reading and the readings up to `before` row IDs earlier."""
    return _get_status_context(readings, get_breakdown_anchors(readings), -before, 0)


def around_breakdown(
    readings: DataFrame, before: int = RUN_UP_ROWS, after: int = AFTERMATH_ROWS
) -> DataFrame:
    """Return non-NORMAL readings around each BROKEN reading, from `before` row IDs earlier to `after` row IDs later."""
    return _get_status_context(
        readings.filter(~is_normal()), get_breakdown_anchors(readings), -before, after
    )


def join_nearby_anchors(
    df: DataFrame, anchors: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    """Join rows to each anchor where `row_offset` is in [`min_offset`, `max_offset`]. Requires a `block` column."""
    offset = (F.col("row_id") - F.col("anchor_row_id")).cast("int")
    joined_df = df.join(
        _explode_anchor_blocks(anchors, min_offset, max_offset), BLOCK_KEY
    ).withColumn("row_offset", offset)
    return joined_df.filter(F.col("row_offset").between(min_offset, max_offset))


def join_upcoming_breakdowns(
    df: DataFrame, anchors: DataFrame, horizon: int = RUN_UP_ROWS
) -> DataFrame:
    """Left join rows to each anchor 1 to `horizon` row IDs later. Requires a `block` column.

    `is_next` is true exactly once per input row: for the nearest anchor, or for the null anchor if there is no match.
    """
    prev_anchor = F.lag("anchor_row_id").over(
        Window.partitionBy(*BLOCK_KEY).orderBy("anchor_row_id")
    )
    key_aliases = {name: f"anchor_{name}" for name in BLOCK_KEY}
    block_anchors = (
        _explode_anchor_blocks(anchors, -horizon, -1)
        .withColumn("earlier", prev_anchor)
        .withColumnsRenamed(key_aliases)
    )
    same_block = [
        F.col(key) == F.col(anchor_key) for key, anchor_key in key_aliases.items()
    ]
    joined_df = df.join(
        block_anchors,
        [*same_block, (F.col("anchor_row_id") - F.col("row_id")).between(1, horizon)],
        "left",
    )
    is_next = F.col("earlier").isNull() | (F.col("earlier") <= F.col("row_id"))
    return joined_df.withColumn("is_next", is_next).drop(
        "earlier", *key_aliases.values()
    )


def with_rows_left(
    df: DataFrame, anchors: DataFrame, horizon: int = RUN_UP_ROWS
) -> DataFrame:
    """Add `rows_left` until the next anchor, or null if there is none within `horizon`. Requires a `block` column."""
    nearest_df = join_upcoming_breakdowns(df, anchors, horizon).filter("is_next")
    return nearest_df.select(
        *df.columns, (F.col("anchor_row_id") - F.col("row_id")).alias("rows_left")
    )


def _get_status_context(
    readings: DataFrame, anchors: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    joined_df = join_nearby_anchors(
        in_label_blocks(readings), anchors, min_offset, max_offset
    )
    return joined_df.select(
        "machine_id", "anchor_row_id", "row_id", "ts", "machine_status"
    ).distinct()


def _explode_anchor_blocks(
    anchors: DataFrame, min_offset: int, max_offset: int
) -> DataFrame:
    return anchors.withColumn(
        "block",
        F.explode(
            blocks_in_range(
                "anchor_row_id", min_offset, max_offset, block_bits(anchors)
            )
        ),
    )
