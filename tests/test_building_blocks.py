"""Tests for shared operator and streaming primitives: prefix scans, run merging, keyed tables and scratch storage."""

import random
from itertools import groupby
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from volute import storage
from volute.functions.arrow import create_local_df
from volute.operators.sequences import (
    Greatest,
    Nearest,
    Total,
    in_label_blocks,
    assign_range_blocks,
    merge_runs,
    with_running_aggregates,
)
from volute.sinks.batches import KeyedTable

SERIES_SCHEMA = "key int, row_id bigint, value int"


def series(key: int) -> list[tuple]:
    """Generate a series with both dense and sparse row IDs and long runs of equal or null values."""
    rng, value, rows = random.Random(key), None, []
    for row_id in sorted({*range(-70, 70), *rng.sample(range(5000), 60)}):
        value = rng.choice((None, 1, 2)) if rng.random() < 0.08 else value
        rows.append((key, row_id, value))
    return rows


@pytest.mark.parametrize(
    ("cut", "levels"),
    [
        (in_label_blocks, 2),
        (lambda df: assign_range_blocks(df, "key", "row_id"), 1),
        (lambda df: df, 1),
    ],
    ids=["label blocks", "range blocks", "no blocks"],
)
def test_running_aggregates_match_sequential_scan(strained, cut, levels):
    expected = []
    for rows in map(series, (1, 2)):
        for i, row in enumerate(rows):
            before, after = (
                [value for *_, value in frame if value]
                for frame in (rows[:i], rows[i + 1 :])
            )
            expected.append(
                (
                    *row,
                    [None, *before][-1],
                    max(before, default=None),
                    [*after, None][0],
                    sum(after),
                )
            )

    rows, value = create_local_df(
        strained, series(1) + series(2), SERIES_SCHEMA
    ), F.col("value")
    result_df = with_running_aggregates(
        cut(rows),
        ["key"],
        ["row_id"],
        before={"previous": Nearest(value), "record": Greatest(value)},
        after={"next": Nearest(value), "rest": Total(value)},
        levels=levels,
    )
    assert_same_rows(result_df.drop("block"), expected)


def test_runs_are_merged_across_blocks(strained):
    expected = []
    for rows in map(series, (1, 2)):
        runs = [list(run) for _, run in groupby(rows, lambda row: row[2])]
        expected += [(*run[0], run[-1][1], len(run), run is runs[-1]) for run in runs]

    partial_runs_df = in_label_blocks(
        create_local_df(strained, series(1) + series(2), SERIES_SCHEMA)
    ).selectExpr(
        "*",
        "row_id AS first_row_id",
        "row_id AS last_row_id",
        "true AS open_start",
        "true AS open_end",
        "1 AS size",
    )
    merged_df = merge_runs(partial_runs_df, ["key"], "value", {"size": F.sum})
    assert_same_rows(
        merged_df.select(
            "key", "first_row_id", "value", "last_row_id", "size", "open_end"
        ),
        expected,
    )


def test_keyed_table_keeps_latest_rows_across_compactions_deletes_and_replays(
    spark, tmp_path
):
    table, expected = (
        KeyedTable(spark, str(tmp_path), "key int, value int", ["key"], fold_every=2),
        {},
    )
    for batch_id in range(7):
        changes = [(batch_id, batch_id, False), (-1, batch_id, batch_id % 3 == 0)]
        table.upsert(
            create_local_df(spark, changes, "key int, value int, removed boolean"),
            batch_id,
        )
        assert_same_rows(table.read(before=batch_id), expected.items())
        expected = {key: value for key, value in expected.items() if key >= 0}
        expected |= {key: value for key, value, removed in changes if not removed}
    table.upsert(create_local_df(spark, [(0, 99)], table.schema), 6)
    assert_same_rows(table.read(), expected.items())


def test_keyed_table_aggregates_each_batch_exactly_once_across_compactions(
    spark, tmp_path
):
    table = KeyedTable(
        spark,
        str(tmp_path),
        "key int, value bigint",
        ["key"],
        {"value": F.sum},
        fold_every=2,
    )
    for batch_id in (0, 1, 1, 2, 3, 4):
        table.upsert(
            create_local_df(spark, [(0, 10**batch_id)], table.schema), batch_id
        )
    assert_same_rows(table.read(), [(0, 11111)])


def test_keyed_table_read_amplification_stays_low_as_batches_accumulate(spark):
    table = KeyedTable(spark, "unused", "key int", ["key"])
    assert (
        max(len(table.live_batches(num_batches)) for num_batches in range(100_000)) < 40
    )


def test_materialize_writes_to_checkpoint_dir(spark):
    files = storage.materialize(spark.range(3)).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in file for file in files
    )


def test_scratch_path_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
