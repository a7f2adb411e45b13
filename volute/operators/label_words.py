"""Sets of row labels as bitmaps: one row per 64-bit `word`, with a `labels` bitmask marking the labels present.

Duplicate readings set the same bit, and the bitmaps are built before the shuffle. Queries that need only labels,
such as distinct counts or adjacency checks, therefore shuffle one small row per 64 readings.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORD_KEY = ["machine_id", "word"]


def bitmap_word_index() -> Column:
    """Return the index of the bitmap `word` that contains a row's label."""
    return F.shiftright("row_id", 6).alias("word")


def build_label_bitmaps(
    df: DataFrame, *group_keys: str, **extra_aggregates: Column
) -> DataFrame:
    """Build bitmap words per machine and group, with their distinct `readings` count and any extra aggregates."""
    aggregates = {
        "labels": F.expr("bit_or(shiftleft(1L, int(row_id & 63)))"),
        **extra_aggregates,
    }
    return (
        df.groupBy("machine_id", *group_keys, bitmap_word_index())
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        # Filter explicitly rather than let a later join infer it, so both sides of a self-join share one scan.
        .filter("machine_id IS NOT NULL AND word IS NOT NULL")
        .withColumn("readings", F.bit_count("labels"))
    )


def increment_labels(bitmaps: DataFrame) -> DataFrame:
    """Increment every label by one. Each word's highest bit carries into the next word as a separate row."""
    shift_expr = "stack(2, word, shiftleft(labels, 1), word + 1, shiftrightunsigned(labels, 63)) AS (word, labels)"
    return bitmaps.selectExpr(
        *bitmaps.drop("word", "labels", "readings").columns, shift_expr
    )


def find_run_starts(bitmaps: DataFrame) -> DataFrame:
    """Keep only the first label of each run of consecutive labels within a word."""
    return bitmaps.withColumn("labels", F.expr("labels & ~shiftleft(labels, 1)")).drop(
        "readings"
    )


def explode_bitmaps(bitmaps: DataFrame) -> DataFrame:
    """Explode bitmaps into one row per label, as `row_id`."""
    set_bits = bitmaps.withColumn(
        "bit", F.explode(F.sequence(F.lit(0), F.lit(63)))
    ).filter(F.bit_get("labels", "bit") == 1)
    return set_bits.withColumn("row_id", F.shiftleft("word", 6) + F.col("bit")).drop(
        "word", "labels", "readings", "bit"
    )
