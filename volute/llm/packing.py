"""Sequence packing by shortest-pack-first histogram packing (Krell et al., 2021).

Documents are tokenised and split into pieces no longer than one sequence. Packing runs on the histogram of piece
lengths, so its cost is independent of corpus size. The result is a sequence count for each pattern of lengths, and each
piece is assigned to a slot by its rank among pieces of the same length.
"""

import heapq
import math
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.arrow import create_local_df
from volute.llm.arrays import binary_array, parent_indices_and_positions, slice_batches
from volute.llm.steps import select_id_and_text, materialise
from volute.llm.tokenizing import TextEncoder, WordEncoder


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    capacity: int,
    eos_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenise each full text, append `eos_id`, and split the token ids into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `start`, `length`, `doc_tokens` and `ids` (little-endian uint32). A null or
    empty text yields only the EOS id. Each input row is a separate document, even if it is a duplicate or has a null
    id. Other columns are ignored, and empty input produces no pieces.

    `by_word` selects the much faster `WordEncoder`, for tokenizers that support it.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text(encoding="utf-8")
    )

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in slice_batches(batches, "text"):
            encoder = encoder or (WordEncoder if by_word else TextEncoder)(
                tokenizer_bc.value, eos_id
            )
            ids, offsets = encoder(batch["text"])
            doc_lengths = np.diff(offsets)
            doc_indices, piece_indices = parent_indices_and_positions(
                -(-doc_lengths // capacity)
            )
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * capacity, len(ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": piece_indices * capacity,
                    "length": np.diff(piece_offsets),
                    "doc_tokens": doc_lengths[doc_indices],
                    "ids": binary_array(ids.astype("<u4"), piece_offsets),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, start long, length long, doc_tokens long, ids binary",
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add `sequence_id` and `offset` to pieces with a `length` column, replacing any existing columns of those names.

    Sequences are numbered from 0, hold at most `capacity` tokens, and are filled contiguously from offset 0. The
    assignment is independent of partitioning because ties in length are broken by row hash. Duplicate pieces each get
    their own slot. Empty input produces no sequences.
    """
    pieces = materialise(pieces.drop("sequence_id", "offset"))
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if not all(length and 0 < length <= capacity for length in histogram):
        raise ValueError(f"Every piece must have a length from 1 to {capacity}.")

    slots = create_local_df(
        pieces.sparkSession,
        list(_iter_pattern_slots(compute_packing_patterns(histogram, capacity))),
        "length long, first_rank long, end_rank long, first_sequence long, offset long",
    )
    ranked = _rank_within_length(pieces, histogram)
    sequence_id = F.col("first_sequence") + F.col("rank") - F.col("first_rank")
    # Each length adds at most three patterns, so the slot count is bounded by capacity rather than corpus size.
    return (
        ranked.join(F.broadcast(slots), "length")
        .filter(
            (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
        )
        .select("piece.*", sequence_id.alias("sequence_id"), "offset")
    )


def assemble_sequences(packed: DataFrame, capacity: int, pad_id: int = 0) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id`, with `ids` padded to `capacity` and the piece `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    ids = F.aggregate(
        pieces["ids"], F.lit(b""), lambda acc, piece: F.concat(acc, piece)
    )
    return packed.groupBy("sequence_id").agg(
        F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little"))).alias("ids"),
        pieces["offset"].alias("offsets"),
        F.sum("length").alias("n_tokens"),
    )


def compute_packing_patterns(
    histogram: Mapping[int, int], capacity: int
) -> list[tuple[tuple[int, ...], int]]:
    """Pack a length histogram and return each pattern of lengths with the number of sequences that use it.

    Lengths are processed in descending order and added to the shortest packs. New packs are opened when none has room.
    """
    packs: list[tuple[int, tuple[int, ...], int]] = []

    def push_pattern(pattern: tuple[int, ...], count: int) -> None:
        if pattern and count:
            heapq.heappush(packs, (sum(pattern), pattern, count))

    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and packs and packs[0][0] + length <= capacity:
            _, pattern, count = heapq.heappop(packs)
            assigned = min(remaining, count)
            push_pattern((*pattern, length), assigned)
            push_pattern(pattern, count - assigned)
            remaining -= assigned
        per_pack = capacity // length
        push_pattern((length,) * per_pack, remaining // per_pack)
        push_pattern((length,) * (remaining % per_pack), 1)
    return sorted(((pattern, count) for _, pattern, count in packs), reverse=True)


def _iter_pattern_slots(
    patterns: list[tuple[tuple[int, ...], int]],
) -> Iterator[tuple[int, int, int, int, int]]:
    """Yield the length, piece rank range, first sequence id and token offset of every slot in every pattern."""
    next_rank_by_length, first_sequence = {}, 0
    for pattern, count in patterns:
        offset = 0
        for length in pattern:
            first_rank = next_rank_by_length.get(length, 0)
            next_rank_by_length[length] = first_rank + count
            yield length, first_rank, first_rank + count, first_sequence, offset
            offset += length
        first_sequence += count


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Rank the pieces of each length from 0. Hash bucketing limits each window partition to about sqrt(count) rows."""
    bucket_counts = [(length, math.isqrt(count)) for length, count in histogram.items()]
    bucketed = (
        pieces.select(
            "length", F.struct("*").alias("piece"), F.xxhash64("*").alias("lot")
        )
        .join(
            F.broadcast(
                create_local_df(
                    pieces.sparkSession, bucket_counts, "length long, buckets long"
                )
            ),
            "length",
        )
        .withColumn("bucket", F.pmod("lot", "buckets"))
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", "bucket").orderBy("lot")) - 1
    )
    rank_offset = F.sum("count").over(
        Window.partitionBy("length").orderBy("bucket")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy("length", "bucket")
        .count()
        .select("length", "bucket", rank_offset.alias("before"))
    )
    return bucketed.join(offsets, ["length", "bucket"]).select(
        "length", "piece", (F.col("before") + local_rank).alias("rank")
    )
