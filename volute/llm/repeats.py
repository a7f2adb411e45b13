"""Duplicate detection for large collections of 64-bit keys, where few keys are shared by multiple nodes."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import (
    SLICE_BYTES,
    binary_array,
    flatten_bytes,
    mix64,
    slice_batches,
)
from volute.llm.hot_keys import salted_join
from volute.llm.steps import materialise

_KEYS_PER_SHARD = 2**20

# Returns the keys extracted from an array of values, and the index of each key's source value.
KeyExtractor = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def find_duplicate_keys(
    df: DataFrame, column: str, extract_keys: KeyExtractor, about: int
) -> DataFrame:
    """Return a row for each duplicate key of each `node`, with the key's `frequency` and minimum node (`pivot`).

    Keys are packed into binary arrays and shuffled to shards; the shard count scales with `about`, the estimated number
    of keys. To avoid skew from hot keys, a key duplicated within a batch sends one occurrence to its own shard and all
    occurrences to a shard chosen per batch. That one occurrence may therefore be emitted, and counted, twice.
    """
    n_shards = max(
        1 + about // _KEYS_PER_SHARD,
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def extract_key_node_pairs(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        keys, row_indices = extract_keys(batch[column])
        return keys, batch["node"].to_numpy()[row_indices]

    def shard_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, column, 4 * SLICE_BYTES):
            keys_and_nodes = map(
                np.concatenate,
                zip(*map(extract_key_node_pairs, slice_batches([batch], column))),
            )
            keys, nodes, is_first, is_duplicate = sort_and_flag_duplicates(
                *keys_and_nodes
            )
            key_shards = (keys[is_first] >> np.uint64(32)) * np.uint64(
                n_shards
            ) >> np.uint64(32)
            yield _pack_shards(key_shards, keys[is_first], nodes[is_first])
            batch_shard = mix64(batch["node"].to_numpy()[:1]) % np.uint64(n_shards)
            yield _pack_shards(
                batch_shard.repeat(is_duplicate.sum()),
                keys[is_duplicate],
                nodes[is_duplicate],
            )

    def select_duplicates(shard: pa.Table) -> pa.Table:
        columns = (
            flatten_bytes(shard[name].combine_chunks())[0].view(np.int64)
            for name in ("keys", "nodes")
        )
        keys, nodes, _, is_duplicate = sort_and_flag_duplicates(*columns)
        return pa.table({"key": keys[is_duplicate], "node": nodes[is_duplicate]})

    sharded = df.select("node", column).mapInArrow(
        shard_keys, "shard long, keys binary, nodes binary"
    )
    duplicates = materialise(
        sharded.groupBy("shard").applyInArrow(select_duplicates, "key long, node long")
    )
    key_stats = duplicates.groupBy("key").agg(
        F.count("*").alias("frequency"), F.min("node").alias("pivot")
    )
    return salted_join(duplicates, materialise(key_stats), ["key"], "frequency")


def sort_and_flag_duplicates(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return both arrays sorted by key, plus masks for each key's first occurrence and for all duplicated keys."""
    order = np.argsort(keys)
    keys, is_boundary = keys[order], np.ones(len(keys) + 1, bool)
    is_boundary[1:-1] = keys[1:] != keys[:-1]
    return keys, values[order], is_boundary[:-1], ~(is_boundary[:-1] & is_boundary[1:])


def _pack_shards(
    shard_ids: np.ndarray, keys: np.ndarray, nodes: np.ndarray
) -> pa.RecordBatch:
    unique_ids, starts = np.unique(shard_ids.astype(np.int64), return_index=True)
    offsets = np.append(starts, len(shard_ids))
    return pa.record_batch(
        {
            "shard": unique_ids,
            "keys": binary_array(keys, offsets),
            "nodes": binary_array(nodes, offsets),
        }
    )
