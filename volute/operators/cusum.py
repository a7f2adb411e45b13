"""A two-sided cumulative sum (CUSUM) control chart that resets after each alarm.

CUSUM is sequential, but wherever both sums are 0 the state is independent of earlier values. Sums that start at the
limit and never reset are an upper bound on the true sums, so each label block can independently find the first point
at which the state is guaranteed to be zero and compute the chart from there to its end. Only the few pending values
before that point depend on the previous block's sums; a second pass processes them in short, independent chains. The
result is identical to a single pass over the whole series.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from volute.functions.arrow import to_lists, to_matrix
from volute.functions.sensors import sensor_name
from volute.operators.baselines import compute_normal_z_scores
from volute.operators.readings import BLOCK_KEY, SERIES_KEY
from volute.operators.sequences import Nearest, in_label_blocks, with_running_aggregates
from volute.storage import materialize

# One row per sensor and block: pending values, subsequent alarms, and the final sums if a zero state was guaranteed.
_SEGMENTS_SCHEMA = (
    "machine_id bigint, block bigint, sensor bigint, labels array<bigint>, scores array<double>, "
    "alarm_labels array<bigint>, alarm_sums array<double>, end_sums array<double>"
)
# `signed_sum` is negative for alarms triggered by the lower sum.
_ALARMS_SCHEMA = pa.schema(
    {
        "machine_id": pa.int64(),
        "sensor": pa.int64(),
        "row_id": pa.int64(),
        "signed_sum": pa.float64(),
    }
)

# Prevents rounding error in the bounds from falsely indicating a zero state.
_MARGIN = 1e-6
# Initial window size when searching for the next alarm.
_LOOKAHEAD = 64


def detect_cusum_alarms(
    readings: DataFrame, slack: float = 1.0, limit: float = 10.0
) -> DataFrame:
    """Return NORMAL readings where a sensor's cumulative excess over `slack` standard deviations exceeds `limit`."""
    if slack < 0:
        raise ValueError("The slack must not be negative.")
    blocks = compute_normal_z_scores(readings).groupBy(*BLOCK_KEY)
    segments = materialize(
        blocks.applyInArrow(
            lambda block: _run_cusum_on_block(block, slack, limit), _SEGMENTS_SCHEMA
        )
    )
    block_alarms = segments.select(
        *SERIES_KEY, F.inline(F.arrays_zip("alarm_labels", "alarm_sums"))
    )

    blocked_segments = in_label_blocks(
        segments.drop("alarm_labels", "alarm_sums").withColumnRenamed("block", "piece"),
        "piece",
    )
    last_known_state = Nearest(
        F.when(F.size("end_sums") > 0, F.struct("piece", "end_sums"))
    )
    chains = (
        with_running_aggregates(
            blocked_segments,
            SERIES_KEY,
            ["piece"],
            before={"start": last_known_state},
            levels=1,
        )
        .where(F.size("labels") > 0)
        .select(
            *SERIES_KEY,
            F.col("start.piece").alias("chain"),
            "piece",
            "start.end_sums",
            "labels",
            "scores"
        )
        .repartition(*SERIES_KEY, "chain")
        .sortWithinPartitions(*SERIES_KEY, "chain", "piece")
    )
    chain_alarms = chains.mapInArrow(
        lambda batches: _run_cusum_on_chains(batches, slack, limit),
        from_arrow_schema(_ALARMS_SCHEMA),
    )
    direction = (
        F.when(F.col("signed_sum") > 0, "up").otherwise("down").alias("direction")
    )
    alarms = chain_alarms.union(block_alarms)
    return alarms.select(
        "machine_id",
        sensor_name(),
        "row_id",
        direction,
        F.abs("signed_sum").alias("cusum"),
    )


def _run_cusum_on_block(block: pa.Table, slack: float, limit: float) -> pa.Table:
    """Run CUSUM on all sensors of a block at once, keeping the results that are independent of its initial state."""
    block = block.sort_by("row_id")
    labels = block["row_id"].to_numpy()
    scores = to_matrix(block["sensors"])
    # Axes: (reading, chart side, sensor). Missing values leave the sums unchanged.
    increments = np.stack([scores, -scores], axis=1) - slack
    increments[np.isnan(increments)] = 0.0
    prefix_sums = np.cumsum(increments, axis=0)
    is_bound_zero = prefix_sums + _MARGIN < np.minimum(
        np.minimum.accumulate(prefix_sums - increments, axis=0), -limit
    )
    is_resolved = np.logical_or.accumulate(is_bound_zero[:, 0] & is_bound_zero[:, 1]).T

    # When one sum exceeds the limit the other is 0, so they can be reset independently.
    sums, state = increments, 0.0
    for row_sums in sums:
        row_sums += state
        state = np.maximum(row_sums, 0.0)
        state[row_sums > limit] = 0.0
    signed_sums = np.where(
        sums[:, 0] > limit, sums[:, 0], -np.maximum(sums[:, 1], 0.0)
    ).T
    is_pending = ~is_resolved & np.isfinite(scores.T)
    is_alarm = is_resolved & (np.abs(signed_sums) > limit)
    return pa.table(
        {
            **{
                name: np.full(len(is_pending), block[name][0].as_py())
                for name in BLOCK_KEY
            },
            "sensor": np.arange(len(is_pending)),
            "labels": to_lists(labels, is_pending),
            "scores": to_lists(scores.T, is_pending),
            "alarm_labels": to_lists(labels, is_alarm),
            "alarm_sums": to_lists(signed_sums, is_alarm),
            "end_sums": to_lists(state.T, is_resolved[:, [-1, -1]]),
        }
    )


def _run_cusum_on_chains(
    batches: Iterator[pa.RecordBatch], slack: float, limit: float
) -> Iterator[pa.RecordBatch]:
    """Run CUSUM on the sorted pending values. The state is only two sums, so chains of any length can be streamed."""
    current_key, sums = None, None
    for batch in batches:
        keys = zip(*(batch[name].to_pylist() for name in (*SERIES_KEY, "chain")))
        arrays = (
            batch[name].to_numpy(zero_copy_only=False)
            for name in ("end_sums", "labels", "scores")
        )
        alarm_labels, alarm_sums = [], []
        for key, initial_sums, labels, scores in zip(keys, *arrays):
            if key != current_key:
                current_key = key
                sums = np.zeros(2) if initial_sums is None else initial_sums
            alarm_indices, signed_sums, sums = _run_cusum_on_segment(
                scores, sums, slack, limit
            )
            alarm_labels.append(labels[alarm_indices])
            alarm_sums += signed_sums
        series = batch.select(SERIES_KEY).take(
            np.repeat(np.arange(len(batch)), [len(row_ids) for row_ids in alarm_labels])
        )
        yield pa.record_batch(
            [*series.columns, np.concatenate(alarm_labels), np.array(alarm_sums)],
            schema=_ALARMS_SCHEMA,
        )


def _run_cusum_on_segment(
    scores: np.ndarray, sums: np.ndarray, slack: float, limit: float
) -> tuple[list, list, np.ndarray]:
    """Return the indices and signed sums of a segment's alarms, and the final upper and lower sums.

    Between alarms, each sum equals the prefix sum of the increments minus its running minimum.
    """
    prefix_sums = np.cumsum(
        np.vstack([np.zeros(2), sums, np.column_stack([scores, -scores]) - slack]),
        axis=0,
    )
    alarm_indices = []
    signed_sums = []
    start = 0
    lookahead = _LOOKAHEAD
    while True:
        window = prefix_sums[start : start + lookahead]
        cusums = window - np.minimum.accumulate(window)
        offset, side = divmod(int((cusums > limit).argmax()), 2)
        if offset:
            start, lookahead = start + offset, _LOOKAHEAD
            alarm_indices.append(start - 2)
            signed_sums.append(-cusums[offset, side] if side else cusums[offset, side])
        elif start + lookahead >= len(prefix_sums):
            return alarm_indices, signed_sums, cusums[-1]
        else:
            lookahead *= 4
