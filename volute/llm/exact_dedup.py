"""Exact deduplication by deterministic block naming (Karp, Miller and Rosenberg, 1972).

Texts are split into fixed-size blocks, which are sorted to give equal blocks the same integer id (the `name` column).
Adjacent ids are paired to form the next level's blocks, until each text has a single id. Ids are based on full block
comparisons, so different texts cannot collide. The text is shuffled once; each later level has about half as many rows,
each holding only a few numbers.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import (
    binary_array,
    flatten_bytes,
    sizes_to_offsets,
    parent_indices_and_positions,
    slice_batches,
)
from volute.llm.hot_keys import salted_join
from volute.llm.steps import (
    select_id_and_text,
    filter_documents_by_key,
    nulls_last,
    materialise,
)
from volute.llm.words import WHITE_SPACE

# Composite document key. The hash only disambiguates rows with a duplicate or null id.
_DOCUMENT_KEY = ("doc_id", "text_hash")
# A block id packs the level, the sort partition id and the rank within that partition.
_PARTITION_BITS, _RANK_BITS = 24, 33


def assign_text_identities(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Assign an `identity` that rows share if and only if their texts are equal, ignoring ASCII whitespace.

    Also returns `doc_id`, a unique `serial`, the `n_chars` and `text_hash` of the original text, and the `text_sha256`
    of the text without whitespace. Null is treated as empty. Identities are only comparable within one result.
    """
    split_docs = select_id_and_text(docs).select(
        "doc_id",
        F.xxhash64("text").alias("text_hash"),
        F.length("text").alias("n_chars"),
        _split_into_blocks(F.col("text"), block_bytes).alias("blocks"),
    )
    metadata = F.struct(
        "n_chars", F.sha2(F.col("blocks.whole"), 256).alias("text_sha256")
    )
    blocks = split_docs.select(
        *_DOCUMENT_KEY,
        metadata.alias("facts"),
        F.size("blocks.parts").alias("n_blocks"),
        F.col("blocks.parts"),
    ).select(
        *_DOCUMENT_KEY,
        "facts",
        "n_blocks",
        F.posexplode("parts").alias("place", "block"),
    )
    levels = [
        _assign_block_ids(
            blocks.withColumn("facts", F.when(F.col("place") == 0, F.col("facts"))), 0
        )
    ]

    max_blocks = levels[0].agg(F.max("n_blocks")).first()[0] or 1
    for level in range(1, (max_blocks - 1).bit_length() + 1):
        levels.append(
            _assign_block_ids(
                _pair_adjacent_blocks(levels[-1].filter(F.col("n_blocks") > 1)), level
            )
        )

    doc_key = F.struct(*_DOCUMENT_KEY).alias("document")
    rows = (
        levels[0]
        .filter(F.col("place") == 0)
        .select(doc_key, "serial", "facts.*", F.col("name").alias("identity"))
    )
    if roots := [
        level_df.filter(F.col("n_blocks") == 1).select(doc_key, "name")
        for level_df in levels[1:]
    ]:
        rows = rows.join(reduce(DataFrame.union, roots), "document", "left")
        rows = rows.withColumn("identity", F.coalesce("name", "identity"))
    return rows.select("document.*", "serial", "n_chars", "text_sha256", "identity")


def exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Flag duplicates, returning `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` per row.

    Among texts that are equal ignoring ASCII whitespace, the longest is kept, with ties broken by smallest id (nulls
    last). Null, empty and blank texts form one group. Duplicate rows are counted separately, and exactly one row per
    group is kept. Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    sort_key = F.struct(
        (-F.col("n_chars")).alias("shortness"),
        *nulls_last("doc_id"),
        "text_hash",
        "serial",
    )
    rows = assign_text_identities(docs, block_bytes)
    groups = rows.groupBy("identity").agg(
        F.min(sort_key).alias("best"), F.count("*").alias("group_size")
    )
    duplicate_groups = materialise(groups.filter(F.col("group_size") > 1))
    is_unique = F.col("best").isNull()
    return salted_join(
        rows, duplicate_groups, ["identity"], "group_size", "left"
    ).select(
        "doc_id",
        F.when(is_unique, F.col("doc_id"))
        .otherwise(F.col("best.doc_id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (is_unique | (F.col("serial") == F.col("best.serial"))).alias("kept"),
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame, block_bytes: int = 2048) -> DataFrame:
    """Return the rows that `exact_duplicates` keeps, with all their columns."""
    return filter_documents_by_key(
        docs, exact_duplicates(docs, block_bytes).filter("kept")
    )


def _split_into_blocks(text: Column, block_bytes: int) -> Column:
    @F.arrow_udf("whole binary, parts array<binary>")
    def split_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in slice_batches(batches):
            stripped = pa.array(
                [
                    raw.translate(None, WHITE_SPACE)
                    for raw in texts.cast(pa.binary()).to_pylist()
                ]
            )
            data, offsets = flatten_bytes(stripped)
            block_counts = np.maximum(-(-np.diff(offsets) // block_bytes), 1)
            text_indices, positions = parent_indices_and_positions(block_counts)
            blocks = binary_array(
                data,
                np.append(offsets[text_indices] + positions * block_bytes, len(data)),
            )
            block_lists = pa.ListArray.from_arrays(
                sizes_to_offsets(block_counts), blocks
            )
            yield pa.StructArray.from_arrays(
                [stripped, block_lists], ["whole", "parts"]
            )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it in a second worker to filter out empty arrays.
    return split_texts.asNondeterministic()(text)


def _pair_adjacent_blocks(block_ids: DataFrame) -> DataFrame:
    """Combine each pair of adjacent ids into a block, padding an unpaired last id with -1."""
    left, right = (
        F.max(F.when(F.col("place") % 2 == parity, F.col("name")).otherwise(-1))
        for parity in (0, 1)
    )
    return block_ids.groupBy(
        *_DOCUMENT_KEY,
        F.shiftright(F.col("n_blocks") + 1, 1).alias("n_blocks"),
        F.shiftright("place", 1).alias("place"),
    ).agg(F.concat_ws(" ", F.hex(left), F.hex(right)).cast("binary").alias("block"))


def _assign_block_ids(blocks: DataFrame, level: int) -> DataFrame:
    """Replace each `block` with an id (`name`), one per distinct block, and give each row a unique `serial`.

    Rows are range-partitioned by block hash and then row hash, which spreads copies of a frequent block across tasks
    to avoid skew. Only blocks with a partition's minimum or maximum hash can also appear in another partition, so
    these boundary blocks are retained and compared again to merge their ids.
    """
    sorted_blocks = (
        blocks.withColumn("hash", F.xxhash64("block"))
        .repartitionByRange("hash", F.xxhash64(*_DOCUMENT_KEY, "place"))
        .sortWithinPartitions("hash", "block")
    )

    def rank_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _rank_sorted(
            batches,
            (level << _PARTITION_BITS | TaskContext.get().partitionId()) << _RANK_BITS,
        )

    schema = (
        blocks.drop("block")
        .schema.toNullable()
        .add("name", "long")
        .add("block", "binary")
    )
    ranked = materialise(
        sorted_blocks.mapInArrow(rank_partition, schema).withColumn(
            "serial", F.monotonically_increasing_id()
        )
    )
    boundaries = ranked.filter(F.col("block").isNotNull())
    # Small enough to broadcast: only a few rows per sort partition.
    id_mapping = boundaries.groupBy("block").agg(
        F.min("name").alias("merged"), F.explode(F.collect_set("name")).alias("name")
    )
    return (
        ranked.filter(F.col("block").isNull())
        .join(F.broadcast(id_mapping.drop("block")), "name", "left")
        .withColumn("name", F.coalesce("merged", "name"))
        .drop("block", "merged")
    )


def _rank_sorted(
    batches: Iterator[pa.RecordBatch], id_offset: int
) -> Iterator[pa.RecordBatch]:
    """Dense-rank sorted rows and null out `block`, then emit one extra row per boundary block with `block` set."""
    previous_block, boundaries = None, []
    for batch in batches:
        blocks = batch["block"]
        differs = pc.not_equal(blocks[1:], blocks[:-1]).to_numpy(zero_copy_only=False)
        is_new = np.append(blocks[0].as_py() != previous_block, differs)
        block_ids = id_offset + np.cumsum(is_new)
        id_offset = block_ids[-1]
        previous_block = blocks[-1].as_py()
        ranked = batch.drop_columns("block").append_column("name", pa.array(block_ids))
        yield ranked.append_column(
            "block", pa.nulls(len(batch), blocks.type)
        ).drop_columns("hash")

        distinct_blocks = pa.concat_batches(
            [*boundaries, ranked.append_column("block", blocks).filter(is_new)]
        )
        hashes = distinct_blocks["hash"].to_numpy()
        boundaries = [
            distinct_blocks.filter((hashes == hashes[0]) | (hashes == hashes[-1]))
        ]
    yield from (boundary.drop_columns("hash") for boundary in boundaries)
