"""Exact Jaccard comparison of candidate texts in tiles of bounded size.

Each candidate row holds a `node` and its text size in `bytes`. Candidates are grouped by `pivot`.
"""

from collections.abc import Callable, Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from volute.llm.arrays import parent_indices_and_positions
from volute.llm.repeats import sort_and_flag_duplicates
from volute.llm.steps import materialise
from volute.llm.words import shingle_sets
from volute.settings import Setting

# Approximate tile capacity in texts and in bytes; whichever limit is reached first applies.
TILE_TEXTS = Setting("spark.volute.tileTexts", 256)
_TILE_BYTES = 2**20
_MAX_MATRIX_CELLS = 2**22
# Maximum size of the candidate node bitmap, in 64-bit words.
BITMAP_WORDS = Setting("spark.volute.bitmapWords", 2**20)


def tile_fraction(candidates: DataFrame) -> Column:
    """Return the fraction of a tile's capacity that each candidate uses."""
    min_fraction = F.lit(1 / TILE_TEXTS.get(candidates.sparkSession))
    return F.greatest(min_fraction, F.least(F.col("bytes") / _TILE_BYTES, F.lit(0.5)))


def assign_tile(n_tiles: Column) -> Column:
    """Hash each candidate into one of its group's `n_tiles` tiles."""
    return F.pmod(F.xxhash64("pivot", "node"), n_tiles)


def lookup_candidate_texts(candidates: DataFrame, texts: DataFrame) -> DataFrame:
    """Materialise the `node` and `text` of each distinct candidate.

    A bounded-size bitmap filters out other texts map-side to avoid shuffling them. With enough nodes, bit collisions
    cause false positives, which the subsequent semi join removes.
    """
    word_index = F.pmod(
        F.xxhash64(F.shiftright("node", 6)), F.lit(BITMAP_WORDS.get(texts.sparkSession))
    )
    bit_mask = F.expr("shiftleft(1L, int(node & 63))")
    bitmap = materialise(
        candidates.groupBy(word_index.alias("word")).agg(
            F.bit_or(bit_mask).alias("bits")
        )
    )
    in_bitmap = (word_index == F.col("word")) & (
        F.col("bits").bitwiseAND(bit_mask) != 0
    )
    prefiltered = texts.select("node", "text").join(
        F.broadcast(bitmap), in_bitmap, "left_semi"
    )
    return materialise(prefiltered.join(candidates, "node", "left_semi"))


def build_tiles(candidates: DataFrame, texts: DataFrame, *extra_keys: str) -> DataFrame:
    """Group candidates by `pivot`, `tile` and `extra_keys`, collecting their nodes and texts into `members`."""
    tiles = (
        candidates.select("pivot", "tile", "node", *extra_keys)
        .join(texts, "node")
        .groupBy("pivot", "tile", *extra_keys)
    )
    return tiles.agg(F.collect_list(F.struct("node", "text")).alias("members"))


def pair_tiles(queries: DataFrame, targets: DataFrame, texts: DataFrame) -> DataFrame:
    """Pair every query tile with every target tile in its group, returning one row of combined `members` per pair."""
    queries, targets = (
        side.select("pivot", "node", "bytes") for side in (queries, targets)
    )
    candidates = materialise(
        queries.withColumn("seeks", F.lit(True)).union(
            targets.withColumn("seeks", F.lit(False))
        )
    )
    tile_counts = candidates.groupBy("pivot").agg(
        F.ceil(F.sum(F.when(F.col("seeks"), tile_fraction(candidates)))).alias(
            "seeker_tiles"
        ),
        F.ceil(F.sum(F.when(~F.col("seeks"), tile_fraction(candidates)))).alias(
            "host_tiles"
        ),
    )

    def select_by_side(query_column: str, target_column: str) -> Column:
        return F.when(F.col("seeks"), F.col(query_column)).otherwise(
            F.col(target_column)
        )

    tiled_candidates = candidates.join(
        materialise(tile_counts.dropna()), "pivot"
    ).withColumns(
        {
            "tile": assign_tile(select_by_side("seeker_tiles", "host_tiles")),
            "others": select_by_side("host_tiles", "seeker_tiles"),
        }
    )
    return (
        build_tiles(tiled_candidates, texts, "seeks", "others")
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("others") - 1)))
        .groupBy(
            "pivot", select_by_side("tile", "other"), select_by_side("other", "tile")
        )
        .agg(F.flatten(F.collect_list("members")).alias("members"))
    )


def verify_candidate_pairs(
    tiles: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    select_edges: Callable[[np.ndarray], tuple],
) -> DataFrame:
    """Compare each row's `members` pairwise and return `node`, `partner` and `jaccard` for the selected pairs.

    `select_edges` chooses the output pairs, given the adjacency matrix of members whose similarity meets `threshold`.
    """

    def compute_edges(members: pa.StructArray) -> np.ndarray:
        nodes, first_indices = np.unique(
            members.field("node").to_numpy(), return_index=True
        )
        shingles, offsets = shingle_sets(
            members.field("text").take(first_indices), shingle_size
        )
        sizes = np.diff(offsets)
        intersection = _count_shared_shingles(shingles, sizes)
        union = sizes[:, None] + sizes - intersection
        src, dst = select_edges(
            intersection * threshold.denominator >= union * threshold.numerator
        )
        return np.array(
            [nodes[src], nodes[dst], intersection[src, dst], union[src, dst]]
        )

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            node, partner, intersection, union = np.hstack(
                [compute_edges(row.values) for row in batch["members"]]
            )
            yield pa.record_batch(
                {"node": node, "partner": partner, "jaccard": intersection / union}
            )

    return materialise(
        tiles.select("members").mapInArrow(
            verify_batches, "node long, partner long, jaccard double"
        )
    )


def all_links(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the endpoints of every undirected edge in the adjacency matrix `linked`."""
    return np.nonzero(np.triu(linked, 1))


def stars(linked: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an edge from each non-root node to its root, the lowest-indexed node in its connected component."""
    roots = np.arange(len(linked))
    unvisited = linked.any(axis=0)
    while unvisited.any():
        frontier = [root := unvisited.argmax()]
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(linked[frontier].any(axis=0) & unvisited)
    non_roots = np.flatnonzero(roots != np.arange(len(linked)))
    return non_roots, roots[non_roots]


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets, using blockwise products of their incidence matrix."""
    _, rows, is_first, is_duplicate = sort_and_flag_duplicates(
        shingles, parent_indices_and_positions(sizes)[0]
    )
    rows = rows[is_duplicate]
    columns = np.cumsum(is_first[is_duplicate]) - 1
    intersection = np.zeros((len(sizes), len(sizes)), np.int64)
    block_width = _MAX_MATRIX_CELLS // len(sizes)
    for start in range(0, columns.max(initial=-1) + 1, block_width):
        block_slice = slice(*np.searchsorted(columns, [start, start + block_width]))
        block = np.zeros((len(sizes), columns[block_slice][-1] + 1 - start), np.float32)
        block[rows[block_slice], columns[block_slice] - start] = 1
        intersection += (block @ block.T).astype(np.int64)
    np.fill_diagonal(intersection, 0)
    return intersection
