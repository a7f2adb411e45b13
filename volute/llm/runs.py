"""Scalable counting of token n-grams (runs), and joins between texts and an n-gram table.

A text is tokenised into its words followed by an end token. N-grams are stored in reverse order, so their suffixes are
their leading columns, and are compared by 64-bit hash. Shuffling one row per token would be too expensive, so n-grams
are hash-partitioned into buckets and packed into one row per text slice and bucket. Each packed lookup request produces
a single response row.
"""

import math
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, groupby

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from volute.llm.arrays import (
    binary_array,
    flatten_bytes,
    mix64,
    sizes_to_offsets,
    parent_indices_and_positions,
    slice_batches,
)
from volute.llm.steps import select_id_and_text, materialise
from volute.llm.words import word_hashes
from volute.settings import Setting

# How many of the most frequent words, and of the most frequent n-grams, to broadcast. The rest are shuffled.
BROADCAST_RUNS = Setting("spark.volute.broadcastRuns", 500_000)
# Approximate number of n-grams a task holds in memory at a time.
BUCKET_RUNS = Setting("spark.volute.bucketRuns", 2**20)
# Number of passes (waves) used to join texts to a table. Only one wave's shuffle files are on disk at a time.
TEXT_WAVES = Setting("spark.volute.textWaves", 2)

_END_TOKEN = 0
# Word ids below `_SHORT` are encoded in two bytes and the rest in three. A word with no id is `_RARE` plus its hash.
_SHORT, _RARE = 0xF000, 0xFFFF
_MAX_WORD_IDS = (_RARE - _SHORT) << 8
_PACKED_SCHEMA = "bucket int, codes binary, low_bytes binary, rare binary"
_ENTRIES, _QUESTIONS, _TEXTS = range(3)
# A text is identified in the shuffle by its two-byte index within its slice.
_TEXTS_PER_SLICE = 2**16


def hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened token hashes of all texts, and each text's offset into them."""
    hashes, offsets = word_hashes(texts)
    return np.insert(
        hashes.view(np.int64), offsets[1:], _END_TOKEN
    ), offsets + np.arange(len(offsets))


def token_columns(length: int) -> list[str]:
    """Return the column names of an n-gram, numbered by distance from its last token."""
    return [f"back{distance}" for distance in range(length)]


def compute_broadcast_threshold(counts: DataFrame) -> int:
    """Return the `count` threshold above which the rows fit within the broadcast limit."""
    max_rows = min(BROADCAST_RUNS.get(counts.sparkSession), _MAX_WORD_IDS - 1)
    histogram = (
        counts.groupBy("count")
        .agg(F.count("*").alias("rows"))
        .toArrow()
        .sort_by([("count", "descending")])
    )
    return int(
        histogram["count"]
        .to_numpy()[np.cumsum(histogram["rows"].to_numpy()) > max_rows]
        .max(initial=0)
    )


def broadcast_vocabulary(vocabulary: DataFrame) -> Broadcast:
    """Broadcast the end token followed by the most frequent words. Their indices replace their hashes in shuffles."""
    frequent = vocabulary.where(
        (F.col("count") > compute_broadcast_threshold(vocabulary))
        & (F.col("back0") != _END_TOKEN)
    )
    words = (
        frequent.toArrow()
        .sort_by([("count", "descending"), ("back0", "ascending")])["back0"]
        .to_numpy()
    )
    return vocabulary.sparkSession.sparkContext.broadcast(
        np.insert(words, 0, _END_TOKEN)
    )


def count_ngrams(
    texts: DataFrame, vocab_bc: Broadcast, length: int, min_count: int, n_tokens: int
) -> DataFrame:
    """Return every n-gram of `length` tokens that occurs at least `min_count` times, with its `count`.

    Each text is preceded by an end token, and n-grams with an interior end token are excluded. `n_tokens` is only used
    to size the buckets.
    """
    n_buckets = _bucket_count(texts.sparkSession, n_tokens)
    columns = [*token_columns(length), "count"]

    def count_and_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocab_bc.value)
        for batch in slice_batches(batches, "text"):
            ngrams, word_ids, _ = _extract_ngrams(batch["text"], vocab_index, length)
            valid = np.flatnonzero((ngrams[:, 1:-1] != _END_TOKEN).all(axis=1))
            keys = _hash_suffixes(ngrams)[-1][valid]
            order, offsets = _group_by_hash(keys)
            indices = order[offsets[:-1]]
            counts = np.diff(offsets).astype(np.uint32)
            yield pa.record_batch(
                _pack_ngrams(
                    ngrams,
                    word_ids,
                    valid[indices],
                    _assign_buckets(keys[indices], n_buckets),
                    counts=counts,
                )
            )

    def merge_counts(
        buffer: list[tuple[np.ndarray, np.ndarray]], min_total: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        ngrams, counts = map(np.concatenate, zip(*buffer))
        buffer.clear()
        order, offsets = _group_by_hash(_hash_suffixes(ngrams)[-1])
        counts = np.diff(sizes_to_offsets(counts[order])[offsets])
        frequent = np.flatnonzero(counts >= min_total)
        return ngrams.take(order[offsets[frequent]], axis=0), counts[frequent]

    def aggregate_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunks in _groups(batches, "codes", "bucket"):
            buffer = []
            for chunk in chunks:
                buffer.append(
                    (
                        _unpack_ngrams(chunk, vocab_bc.value, length),
                        _binary_to_numpy(chunk["counts"], np.uint32),
                    )
                )
                # A frequent n-gram arrives once per text slice, so merge periodically to bound memory use.
                if sum(len(counts) for _, counts in buffer) > 2 * max(
                    n_tokens / n_buckets, len(buffer[0][1])
                ):
                    buffer = [merge_counts(buffer)]
            ngrams, counts = merge_counts(buffer, min_count)
            yield pa.record_batch([*ngrams.T, counts], columns)

    partial_counts = _repartition_by_bucket(
        texts.mapInArrow(count_and_partition, f"{_PACKED_SCHEMA}, counts binary"),
        "bucket",
    )
    return partial_counts.mapInArrow(
        aggregate_counts, ", ".join(f"{name} long" for name in columns)
    )


def sum_weights(
    docs: DataFrame,
    table: DataFrame,
    weight_cols: Sequence[str],
    vocab_bc: Broadcast,
    length: int,
    threshold: int,
) -> DataFrame:
    """Return each document's `doc_id`, `n_tokens` and sums of `weight_cols` over its n-grams of up to `length` tokens.

    The materialised `table` holds an n-gram array (`run`), its `count` and the weights; rows for the same n-gram are
    summed. The head of the table (n-grams with a count above `threshold`) is broadcast. For the tail, each token is
    routed to the bucket of its shortest suffix not in the head. All longer n-grams with that suffix are co-located
    there, and a frequent n-gram is never the shuffle key. Partial sums are shuffled back in packed form to the text
    slice that requested them (`origin`), and only then expanded to one row per document.
    """
    spark = docs.sparkSession
    n_buckets = _bucket_count(spark, table.count())
    is_frequent = F.col("count") > threshold
    _, keys, values = _extract_weight_entries(
        table.where(is_frequent).toArrow(), weight_cols, length
    )
    head_bc = spark.sparkContext.broadcast(_sum_by_key(keys, values))
    response_ddl = "origin long, owners binary, weights binary, doc_ids array<long>, sizes array<long>"
    shuffle_ddl = f"kind int, {_PACKED_SCHEMA}, keys binary, {response_ddl}"
    output_ddl = ", ".join(
        ["doc_id long, n_tokens long", *(f"{name} double" for name in weight_cols)]
    )
    response_schema, shuffle_schema = (
        to_arrow_schema(StructType.fromDDL(ddl)) for ddl in (response_ddl, shuffle_ddl)
    )

    def pack_sums(
        doc_indices: np.ndarray, sums: np.ndarray, offsets: np.ndarray
    ) -> dict:
        return {
            "owners": binary_array(doc_indices, offsets),
            "weights": binary_array(sums.ravel(), offsets * len(weight_cols)),
        }

    def partition_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        head_index = pd.Index(head_bc.value[0])
        for batch in batches:
            suffixes, keys, values = _extract_weight_entries(
                pa.table(batch), weight_cols, length
            )
            _, indices, bucket_ids = _route_ngrams(suffixes, head_index, n_buckets)
            offsets = _group_offsets(bucket_ids)
            packed = {
                "bucket": bucket_ids[offsets[:-1]],
                "keys": binary_array(keys[indices], offsets),
                "weights": binary_array(
                    values[indices].ravel(), offsets * len(weight_cols)
                ),
            }
            yield _build_null_padded_batch(shuffle_schema, packed, _ENTRIES)

    def partition_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocab_index = pd.Index(vocab_bc.value)
        head_index = pd.Index(head_bc.value[0])
        values = head_bc.value[1]
        slices = (
            batch.slice(start, _TEXTS_PER_SLICE)
            for batch in batches
            for start in range(0, len(batch), _TEXTS_PER_SLICE)
        )
        for batch in slice_batches(slices, "text"):
            ngrams, word_ids, sizes = _extract_ngrams(
                batch["text"], vocab_index, length
            )
            head_matches, indices, bucket_ids = _route_ngrams(
                _hash_suffixes(ngrams), head_index, n_buckets
            )
            origin = batch["serial"].to_numpy()[:1]
            doc_range = np.arange(len(sizes))
            doc_indices = np.repeat(doc_range, sizes)
            requests = _pack_ngrams(
                ngrams,
                word_ids,
                indices,
                bucket_ids,
                owners=doc_indices[indices].astype(np.uint16),
            )
            yield _build_null_padded_batch(
                shuffle_schema,
                {**requests, "origin": origin.repeat(len(requests["bucket"]))},
                _QUESTIONS,
            )
            sums = sum(
                _sum_rows_by_group(
                    doc_indices[hits], values.take(rows, axis=0), len(sizes)
                )
                for hits, rows in head_matches
            )
            head_response = {
                "bucket": _assign_buckets(mix64(origin), n_buckets),
                "origin": origin,
                "doc_ids": pa.ListArray.from_arrays([0, len(sizes)], batch["doc_id"]),
                "sizes": pa.array([sizes]),
                **pack_sums(
                    doc_range.astype(np.uint16), sums, np.array([0, len(sizes)])
                ),
            }
            yield _build_null_padded_batch(shuffle_schema, head_response, _TEXTS)

    def look_up_weights(
        requests: pa.RecordBatch, key_index: pd.Index, values: np.ndarray
    ) -> pa.RecordBatch:
        doc_indices, request_offsets = flatten_bytes(requests["owners"])
        doc_indices = doc_indices.view(np.uint16)
        request_offsets = request_offsets // 2
        offsets = _group_offsets(doc_indices, request_offsets)
        group_ids = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        sums = 0
        for keys in _hash_suffixes(_unpack_ngrams(requests, vocab_bc.value, length)):
            rows = key_index.get_indexer(keys)
            hits = np.flatnonzero(rows >= 0)
            sums += _sum_rows_by_group(
                group_ids[hits], values.take(rows[hits], axis=0), len(offsets) - 1
            )
        nonzero = np.flatnonzero(sums.any(axis=1))
        packed = pack_sums(
            doc_indices[offsets[nonzero]],
            sums[nonzero],
            np.searchsorted(offsets[nonzero], request_offsets),
        )
        return _build_null_padded_batch(
            response_schema, {"origin": requests["origin"], **packed}
        )

    def join_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for bucket in _groups(batches, "codes", "bucket", "kind"):
            key_index = None
            for kind, chunks in groupby(bucket, lambda chunk: chunk["kind"][0].as_py()):
                if kind == _ENTRIES:
                    buffer = [
                        (
                            _binary_to_numpy(chunk["keys"], np.uint64),
                            _binary_to_numpy(chunk["weights"], np.float64),
                        )
                        for chunk in chunks
                    ]
                    keys, values = map(np.concatenate, zip(*buffer))
                    keys, values = _sum_by_key(
                        keys, values.reshape(-1, len(weight_cols))
                    )
                    key_index = pd.Index(keys)
                elif kind == _TEXTS:
                    yield from (chunk.select(response_schema.names) for chunk in chunks)
                elif key_index is not None:
                    yield from (
                        look_up_weights(chunk, key_index, values) for chunk in chunks
                    )

    def aggregate_responses(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunks in _groups(batches, "weights", "origin"):
            first = next(chunks)
            doc_ids = first["doc_ids"][0].values
            sizes = first["sizes"][0].values
            sums = 0
            for chunk in chain([first], chunks):
                values = _binary_to_numpy(chunk["weights"], np.float64).reshape(
                    -1, len(weight_cols)
                )
                sums += _sum_rows_by_group(
                    _binary_to_numpy(chunk["owners"], np.uint16), values, len(sizes)
                )
            yield pa.record_batch(
                [doc_ids, sizes, *sums.T], ["doc_id", "n_tokens", *weight_cols]
            )

    entries = materialise(
        table.where(~is_frequent).mapInArrow(partition_entries, shuffle_ddl)
    )
    n_waves = TEXT_WAVES.get(spark)

    def process_wave(wave: int) -> DataFrame:
        texts = select_id_and_text(docs).where(
            F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_waves)) == wave
        )
        # Sort so that each row gets the same origin and index when a task is retried.
        texts = texts.sortWithinPartitions("doc_id", "text").withColumn(
            "serial", F.monotonically_increasing_id()
        )
        combined = texts.mapInArrow(partition_texts, shuffle_ddl).unionByName(entries)
        responses = _repartition_by_bucket(combined, "bucket", "kind").mapInArrow(
            join_buckets, response_ddl
        )
        sorted_responses = responses.repartition("origin").sortWithinPartitions(
            "origin", F.col("doc_ids").isNull()
        )
        return materialise(sorted_responses.mapInArrow(aggregate_responses, output_ddl))

    return reduce(DataFrame.unionByName, map(process_wave, range(n_waves)))


def _extract_ngrams(
    texts: pa.Array, vocab_index: pd.Index, length: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the n-gram ending at each token, as hashes and as word ids, and the token count of each text.

    N-grams that extend past the start of a text are padded with end tokens.
    """
    hashes, offsets = hash_tokens(texts)

    def build_lag_columns(tokens: np.ndarray) -> np.ndarray:
        columns = np.empty((length, len(tokens)), tokens.dtype)
        columns[0] = tokens
        for current, lagged in zip(columns, columns[1:]):
            lagged[1:] = current[:-1]
            lagged[offsets[:-1]] = _END_TOKEN
        return columns

    word_ids = np.column_stack(
        list(build_lag_columns(vocab_index.get_indexer(hashes).astype(np.int32)))
    )
    return build_lag_columns(hashes).T, word_ids, np.diff(offsets)


def _hash_suffixes(ngrams: np.ndarray) -> list[np.ndarray]:
    """Hash every suffix of the n-grams, shortest first."""
    keys = []
    for tokens in ngrams.view(np.uint64).T:
        keys.append(mix64(keys[-1]) + tokens if keys else tokens.copy())
    return keys


def _extract_weight_entries(
    table: pa.Table, weight_cols: Sequence[str], length: int
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return the suffix hashes, full hashes and weights of the n-grams in `table`."""
    ngram_lists = table["run"].combine_chunks()
    sizes = ngram_lists.value_lengths().to_numpy()
    ngrams = np.zeros((len(sizes), length), np.int64)
    ngrams[parent_indices_and_positions(sizes)] = ngram_lists.flatten().to_numpy()
    suffixes = _hash_suffixes(ngrams)
    values = np.column_stack([table[name].to_numpy() for name in weight_cols])
    return suffixes, np.stack(suffixes)[sizes - 1, np.arange(len(sizes))], values


def _route_ngrams(
    suffixes: list[np.ndarray], head_index: pd.Index, n_buckets: int
) -> tuple[list[tuple], np.ndarray, np.ndarray]:
    """Look up suffixes in the broadcast head and bucket each n-gram by its shortest unmatched suffix.

    The head contains every suffix of its n-grams, since a suffix is at least as frequent as the full n-gram.

    Returns the matched n-gram indices and their head rows for each suffix length, then the indices and bucket ids of
    the unmatched n-grams, sorted by bucket.
    """
    matched = np.arange(len(suffixes[0]))
    head_matches = []
    bucket_ids = np.full(len(suffixes[0]), n_buckets, np.int32)
    for keys in suffixes:
        rows = head_index.get_indexer(keys[matched])
        unmatched = matched[rows < 0]
        matched = matched[rows >= 0]
        bucket_ids[unmatched] = _assign_buckets(keys[unmatched], n_buckets)
        head_matches.append((matched, rows[rows >= 0]))
    indices = np.argsort(
        bucket_ids.astype(np.min_scalar_type(n_buckets)), kind="stable"
    )[: len(bucket_ids) - len(matched)]
    return head_matches, indices, bucket_ids[indices]


def _pack_ngrams(
    ngrams: np.ndarray,
    word_ids: np.ndarray,
    indices: np.ndarray,
    bucket_ids: np.ndarray,
    **extra_cols: np.ndarray,
) -> dict:
    """Pack the n-grams at `indices` and their `extra_cols` into one row per bucket. `bucket_ids` must be sorted."""
    length = ngrams.shape[1]
    offsets = _group_offsets(bucket_ids)
    word_ids = word_ids.take(indices, axis=0).ravel()
    three_byte = np.flatnonzero(word_ids >= _SHORT)
    rare = np.flatnonzero(word_ids < 0)
    codes = word_ids.astype(np.uint16)
    codes[three_byte], codes[rare] = _SHORT + (word_ids[three_byte] >> 8), _RARE
    return {
        "bucket": bucket_ids[offsets[:-1]],
        "codes": binary_array(codes, offsets * length),
        "low_bytes": binary_array(
            word_ids[three_byte].astype(np.uint8),
            np.searchsorted(three_byte, offsets * length),
        ),
        "rare": binary_array(
            ngrams[indices[rare // length], rare % length],
            np.searchsorted(rare, offsets * length),
        ),
        **{name: binary_array(values, offsets) for name, values in extra_cols.items()},
    }


def _unpack_ngrams(
    packed: pa.RecordBatch, vocab: np.ndarray, length: int
) -> np.ndarray:
    word_ids = _binary_to_numpy(packed["codes"], np.uint16).astype(np.int32)
    escaped = np.flatnonzero(word_ids >= _SHORT)
    three_byte = escaped[word_ids[escaped] != _RARE]
    rare = escaped[word_ids[escaped] == _RARE]
    word_ids[three_byte], word_ids[rare] = (
        word_ids[three_byte] - _SHORT
    ) << 8 | _binary_to_numpy(packed["low_bytes"], np.uint8), 0
    tokens = vocab.take(word_ids)
    tokens[rare] = _binary_to_numpy(packed["rare"], np.int64)
    return tokens.reshape(-1, length)


def _binary_to_numpy(values: pa.Array, dtype: type) -> np.ndarray:
    return flatten_bytes(values)[0].view(dtype)


def _build_null_padded_batch(
    schema: pa.Schema, columns: dict, kind: int | None = None
) -> pa.RecordBatch:
    """Build a record batch of the given `kind`, filling missing schema columns with nulls."""
    n_rows = len(next(iter(columns.values())))
    columns = {**columns, "kind": pa.repeat(pa.scalar(kind, pa.int32()), n_rows)}
    return pa.record_batch(
        [columns.get(field.name, pa.nulls(n_rows, field.type)) for field in schema],
        schema=schema,
    )


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _bucket_count(spark: SparkSession, n_ngrams: int) -> int:
    """Return the number of buckets needed for `n_ngrams`, rounded up to a multiple of the shuffle partition count."""
    return _get_shuffle_partitions(spark) * math.ceil(
        max(n_ngrams, 1) / BUCKET_RUNS.get(spark) / _get_shuffle_partitions(spark)
    )


def _assign_buckets(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Assign keys to buckets by their high bits, so that sorted keys produce sorted bucket ids."""
    return ((keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)).astype(
        np.int32
    )


def _repartition_by_bucket(df: DataFrame, *sort_cols: str) -> DataFrame:
    return df.repartitionById(
        _get_shuffle_partitions(df.sparkSession), "bucket"
    ).sortWithinPartitions(*sort_cols)


def _groups(
    batches: Iterator[pa.RecordBatch], binary_col: str, *sort_cols: str
) -> Iterator[Iterator[pa.RecordBatch]]:
    """Group sorted rows by the first of `sort_cols`, returning an iterator of chunks for each group.

    Each chunk is limited by the byte size of `binary_col` and has a single value in every sort column.
    """

    def iter_chunks() -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, binary_col):
            offsets = np.unique(
                np.concatenate(
                    [_group_offsets(batch[name].to_numpy()) for name in sort_cols]
                )
            )
            yield from (
                batch.slice(start, end - start)
                for start, end in zip(offsets, offsets[1:])
            )

    return (
        group
        for _, group in groupby(
            iter_chunks(), lambda chunk: chunk[sort_cols[0]][0].as_py()
        )
    )


def _group_offsets(
    values: np.ndarray, split_points: np.ndarray | int = 0
) -> np.ndarray:
    """Return the offsets of groups of consecutive equal values, with additional boundaries at `split_points`."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    is_boundary[split_points] = True
    return np.flatnonzero(is_boundary)


def _group_by_hash(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the offsets of each group of equal hashes in sorted order.

    A plain sort is several times faster than argsort, so each key's low bits are replaced with its index. This leaves
    very few keys out of order, which a stable sort fixes in about one pass.
    """
    index_mask = np.uint64(2 ** len(keys).bit_length() - 1)
    tagged = keys & ~index_mask | np.arange(len(keys), dtype=np.uint64)
    tagged.sort()
    order = (tagged & index_mask).view(np.int64)
    keys = keys[order]
    if (keys[1:] < keys[:-1]).any():
        fixup_order = np.argsort(keys, kind="stable")
        order = order[fixup_order]
        keys = keys[fixup_order]
    return order, _group_offsets(keys)


def _sum_by_key(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    group_ids, unique_keys = pd.factorize(keys)
    return unique_keys, _sum_rows_by_group(group_ids, rows, len(unique_keys))


def _sum_rows_by_group(
    group_ids: np.ndarray, rows: np.ndarray, n_groups: int
) -> np.ndarray:
    return np.column_stack(
        [np.bincount(group_ids, column, n_groups) for column in rows.T]
    ).astype(np.float64, copy=False)
