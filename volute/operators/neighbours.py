"""Nearest-neighbour search over readings with a `point` column, without an all-pairs comparison.

Sampled pivots partition the points into cells, and oversized cells are split recursively. Duplicate points, which no
pivot can separate, are hashed into tiles of bounded size. Each point first searches its own tile to get an upper bound
on the distance to its neighbours. It then searches the tiles of every cell whose boundary is within its search
radius, with no limit on the number of cells.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from volute.functions.arrow import squared_distances, to_matrix
from volute.schema import READING_KEY
from volute.storage import materialize

_TILE_KEY = ["cell", "tile"]
_ROUTED = (
    "machine_id bigint, row_id bigint, point array<double>, radius double, cell bigint"
)
_MATCHES = "machine_id bigint, row_id bigint, other_machine_id bigint, other_row_id bigint, distance double"

# Minimum and maximum target number of subcells per split.
_FEWEST_PARTS, _MOST_PARTS = 4, 1024
# Tile size as a multiple of the average cell size, and queries per salted group as a multiple of the tile size.
_CELLS_PER_TILE = 4
_TILES_PER_WAVE = 8
# Limits the size of the distance matrices a task holds in memory.
_CHUNK_ROWS = 512


def find_nearest_neighbours(
    points: DataFrame, count: int = 5, reach: float = 0.5, cell_size: int = 1024
) -> DataFrame:
    """Return each point's `count` nearest neighbours, excluding itself, with exact distances and rank (`position`).

    A cell is searched if its boundary is within `reach` times the distance to the farthest neighbour found in the
    point's own tile. With `reach=1` the result is exact. Lower values lose little recall, because in high dimensions
    only a small component of the offset to a neighbour is perpendicular to a boundary.
    """
    tile_size = _CELLS_PER_TILE * cell_size
    queries_per_group = _TILES_PER_WAVE * tile_size
    root_cell = F.lit(0).cast("bigint")
    points = materialize(
        points.select(
            *READING_KEY, "point", F.lit(0.0).alias("radius"), root_cell.alias("cell")
        )
    )

    assigned_points, pivot_levels = points, []
    while not (
        pivots := _select_pivots(
            assigned_points, cell_size, tile_size if pivot_levels else 0
        )
    ).isEmpty():
        pivot_levels.append(pivots)
        assigned_points = _split_cells(assigned_points, pivots, queries_per_group)
    tile_counts = materialize(
        assigned_points.groupBy("cell").agg(
            F.ceil(F.count("*") / tile_size).alias("tiles")
        )
    )
    tiled_points = assigned_points.join(tile_counts, "cell").withColumn(
        "tile", F.pmod(F.hash(*READING_KEY), F.col("tiles"))
    )

    def search_tiles(queries: DataFrame) -> DataFrame:
        return _compare_in_salted_groups(
            queries,
            tiled_points,
            _TILE_KEY,
            queries_per_group,
            lambda *args: _find_local_neighbours(*args, count),
            _MATCHES,
        )

    same_tile_matches = search_tiles(tiled_points)
    radius = F.when(F.count("*") == count, F.max("distance") * reach).alias("radius")
    queries = points.drop("radius").join(
        same_tile_matches.groupBy(*READING_KEY).agg(radius), READING_KEY, "left"
    )
    for pivots in pivot_levels:
        queries = _split_cells(queries, pivots, queries_per_group)
    tile_queries = queries.join(tile_counts, "cell").withColumn(
        "tile", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1))
    )
    cross_tile_matches = search_tiles(
        tile_queries.join(tiled_points, [*READING_KEY, *_TILE_KEY], "left_anti")
    )

    rank_window = Window.partitionBy(*READING_KEY).orderBy(
        "distance", "other_machine_id", "other_row_id"
    )
    return (
        same_tile_matches.unionByName(cross_tile_matches)
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= count)
        .select(
            *READING_KEY, "position", "other_machine_id", "other_row_id", "distance"
        )
    )


def _select_pivots(
    points: DataFrame, cell_size: int, split_threshold: int
) -> DataFrame:
    """Sample pivots from each `cell` with more than `split_threshold` distinct points. `part` is the subcell ID."""
    points = points.withColumn("part", F.xxhash64("cell", "point"))
    oversized_cells = (
        points.groupBy("cell")
        .agg(F.count_distinct("part").alias("size"))
        .filter(F.col("size") > split_threshold)
    )
    num_subcells = F.least(
        F.greatest(F.ceil(F.col("size") / cell_size), F.lit(_FEWEST_PARTS)),
        F.lit(_MOST_PARTS),
    )
    return materialize(
        points.join(oversized_cells, "cell")
        .groupBy("cell", F.pmod("part", num_subcells))
        .agg(F.min("part").alias("part"), F.min_by("point", "part").alias("point"))
        .withColumn("parts", F.count("*").over(Window.partitionBy("cell")))
        .filter(F.col("parts") > 1)
        .select("cell", "part", "point")
    )


def _split_cells(
    points: DataFrame, pivots: DataFrame, queries_per_group: int
) -> DataFrame:
    """Route points to subcells where their cell has pivots, leaving other points unchanged."""
    routed = _compare_in_salted_groups(
        points.join(pivots, "cell", "left_semi"),
        pivots,
        ["cell"],
        queries_per_group,
        _route_to_subcells,
        _ROUTED,
    )
    return routed.unionByName(points.join(pivots, "cell", "left_anti"))


def _compare_in_salted_groups(
    queries: DataFrame,
    candidates: DataFrame,
    keys: list[str],
    queries_per_group: int,
    compare: Callable[[Iterator[pa.RecordBatch], pa.Table], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Compare queries with their key's small candidate set, salting hot keys and replicating candidates per salt."""
    salt_counts = queries.groupBy(*keys).agg(
        F.ceil(F.count("*") / queries_per_group).alias("waves")
    )
    queries = queries.join(salt_counts, keys).withColumn(
        "wave", F.pmod(F.xxhash64(*READING_KEY), F.col("waves"))
    )
    candidates = candidates.join(salt_counts, keys).withColumn(
        "wave", F.explode(F.sequence(F.lit(0), F.col("waves") - 1))
    )
    combined = queries.unionByName(
        candidates.withColumn("is_host", F.lit(True)), allowMissingColumns=True
    )

    def compare_group(group: pa.Table) -> pa.Table:
        is_candidate = group["is_host"].is_valid().to_numpy()
        chunks = group.filter(~is_candidate).combine_chunks().to_batches(_CHUNK_ROWS)
        return pa.Table.from_batches(compare(iter(chunks), group.filter(is_candidate)))

    return materialize(
        combined.groupBy(*keys, "wave").applyInArrow(compare_group, schema)
    )


def _route_to_subcells(
    chunks: Iterator[pa.RecordBatch], pivots: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Route each point to its nearest pivot's subcell and to every subcell whose boundary is within its radius."""
    pivots = pivots.sort_by("part")
    centres = to_matrix(pivots["point"])
    subcell_ids = pivots["part"].to_numpy()
    pivot_distances = np.sqrt(squared_distances(centres, centres))
    for chunk in chunks:
        sq_distances = squared_distances(to_matrix(chunk["point"]), centres)
        nearest = sq_distances.argmin(axis=1)
        # A subcell's boundary is the hyperplane halfway between its pivot and the point's nearest pivot.
        separation = pivot_distances[nearest]
        boundary_distances = (
            sq_distances - sq_distances.min(axis=1, keepdims=True)
        ) / np.where(separation > 0, 2 * separation, np.inf)
        within_radius = (
            boundary_distances < chunk["radius"].fill_null(np.inf).to_numpy()[:, None]
        )
        within_radius[np.arange(len(chunk)), nearest] = True
        row_idx, subcell_idx = np.nonzero(within_radius)
        yield chunk.select([*READING_KEY, "point", "radius"]).take(
            row_idx
        ).append_column("cell", pa.array(subcell_ids[subcell_idx]))


def _find_local_neighbours(
    chunks: Iterator[pa.RecordBatch], candidates: pa.Table, count: int
) -> Iterator[pa.RecordBatch]:
    candidate_points = to_matrix(candidates["point"])
    candidate_keys = [candidates[name].to_numpy() for name in READING_KEY]
    for chunk in chunks:
        points, keys = to_matrix(chunk["point"]), [
            chunk[name].to_numpy() for name in READING_KEY
        ]
        is_self = (keys[0][:, None] == candidate_keys[0]) & (
            keys[1][:, None] == candidate_keys[1]
        )
        sq_distances = np.where(
            is_self, np.inf, squared_distances(points, candidate_points)
        )
        top_k = np.argpartition(sq_distances, min(count, len(candidates)) - 1, axis=1)[
            :, :count
        ]
        query_idx, top_k_idx = np.nonzero(~np.take_along_axis(is_self, top_k, axis=1))
        candidate_idx = top_k[query_idx, top_k_idx]
        columns = {name: key[query_idx] for name, key in zip(READING_KEY, keys)}
        columns |= {
            f"other_{name}": key[candidate_idx]
            for name, key in zip(READING_KEY, candidate_keys)
        }
        yield pa.record_batch(
            columns
            | {
                "distance": np.linalg.norm(
                    points[query_idx] - candidate_points[candidate_idx], axis=1
                )
            }
        )
