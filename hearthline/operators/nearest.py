"""K-nearest-neighbour search over vectors without an all-pairs comparison.

The vector space is partitioned by a k-means tree, in which oversized cells are split
recursively. Each vector first searches its own cell, which gives an upper bound on the distance
to its neighbours. It then probes the other cells whose boundary lies within that distance, or
within a fraction of it, trading some recall for speed. Candidate lists are never truncated.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from hearthline.operators.joins import join_salted, salt_mask_agg
from hearthline.operators.ranks import top_n_per_group
from hearthline.operators.vectors import (
    as_matrix,
    find_k_nearest,
    k_means,
    squared_distances,
)
from hearthline.operators.workers import register_pickle_by_value
from hearthline.sources.scratch import materialize

register_pickle_by_value(__name__)

CELL_SIZE = 256
BLOCK_SIZE = 8192

# Size limits for the broadcast tree. Cells that remain oversized are searched in blocks.
_MAX_CELLS = 500_000
_MAX_DEPTH = 16
_FAN_OUT = 32
_SAMPLE_SIZE = 1000
_UNBOUNDED = 1e100

# Maps each non-leaf cell to the ID of its first child and the centroids of its children.
Tree = dict[int, tuple[int, np.ndarray]]


def _find_cells_in_radius(
    tree: Tree, vectors: np.ndarray, radii: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf cell with the indices of the vectors in it or within their radius of it."""
    stack = [(0, np.arange(len(vectors)))]
    while stack:
        cell, indices = stack.pop()
        if cell not in tree:
            yield cell, indices
            continue
        first_child, centroids = tree[cell]
        distances = squared_distances(vectors[indices], centroids)
        nearest = distances.argmin(axis=1)
        spacing = np.sqrt(squared_distances(centroids, centroids))[nearest]
        in_range = (
            distances - distances.min(axis=1)[:, None]
            < 2 * spacing * radii[indices, None]
        )
        in_range[np.arange(len(indices)), nearest] = True
        for child in np.flatnonzero(in_range.any(axis=0)):
            stack.append((first_child + int(child), indices[in_range[:, child]]))


def _assign_to_cells(df: DataFrame, tree: Broadcast) -> DataFrame:
    """Replicate each row to every ``cell`` within ``radius`` of its ``vector``."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = as_matrix(batch["vector"])
            radii = batch["radius"].to_numpy()
            cells, row_indices = zip(*_find_cells_in_radius(tree.value, vectors, radii))
            cell_ids = pa.array(
                np.repeat(cells, [len(idx) for idx in row_indices]), pa.int64()
            )
            yield batch.take(np.concatenate(row_indices)).append_column(
                "cell", cell_ids
            )

    return df.mapInArrow(assign_batches, f"{df.schema.toDDL()}, cell bigint")


def _fit_child_centroids(
    assigned: DataFrame, child_counts: dict[int, int]
) -> dict[int, np.ndarray]:
    """Fit the requested number of child centroids for each cell on a sample of its vectors."""

    def fit(sample: pa.Table) -> pa.Table:
        cell = sample["cell"][0].as_py()
        vectors = as_matrix(sample.sort_by("draw")["vector"])
        centroids, _ = k_means(
            vectors, np.ones(len(vectors)), child_counts[cell], cell, max_steps=10
        )
        return pa.table({"cell": [cell], "centres": [centroids.tolist()]})

    oversized = assigned.where(f"cell IN ({', '.join(map(str, child_counts))})")
    sample = top_n_per_group(
        oversized, ["cell"], [F.xxhash64("key")], _SAMPLE_SIZE, "draw"
    )
    fitted = sample.groupBy("cell").applyInArrow(
        fit, "cell bigint, centres array<array<double>>"
    )
    return {cell: np.array(centroids) for cell, centroids in sorted(fitted.collect())}


def _build_index(points: DataFrame, cell_size: int) -> tuple[DataFrame, Broadcast]:
    """Build the k-means tree; return the points with their leaf ``cell`` and the broadcast tree."""
    zero_radius_points = points.withColumn("radius", F.lit(0.0))
    tree = {}
    num_cells = 1
    for depth in itertools.count():
        broadcast_tree = points.sparkSession.sparkContext.broadcast(tree)
        assigned = materialize(
            _assign_to_cells(zero_radius_points, broadcast_tree).drop("radius")
        )
        oversized = (
            assigned.groupBy("cell").count().where(F.col("count") > cell_size).collect()
        )
        child_counts = {
            cell: min(_FAN_OUT, math.ceil(2 * size / cell_size))
            for cell, size in oversized
        }
        if (
            not child_counts
            or depth == _MAX_DEPTH
            or num_cells + sum(child_counts.values()) > _MAX_CELLS
        ):
            return assigned, broadcast_tree
        for cell, centroids in _fit_child_centroids(assigned, child_counts).items():
            tree[cell], num_cells = (num_cells, centroids), num_cells + len(centroids)


def _replicate_across_blocks(
    df: DataFrame, block_counts: DataFrame, block_col: str, other_block_col: str
) -> DataFrame:
    """Hash each row to one block of its cell and replicate it to every block of the other side."""
    # The broadcast side has one row per cell of the tree.
    joined = df.join(F.broadcast(block_counts), "cell")
    assigned = joined.withColumn(
        block_col, F.pmod(F.xxhash64("vector"), F.col(f"{block_col}s"))
    )
    return assigned.withColumn(
        other_block_col, F.expr(f"explode(sequence(0L, {other_block_col}s - 1))")
    )


def _search_cells(
    queries: DataFrame, candidates: DataFrame, k: int, block_size: int
) -> DataFrame:
    """Return each query's ``k`` nearest candidates in every block of its ``cell``, as ``found``."""

    def search_block(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        found_type = pa.list_(
            pa.struct({"distance": pa.float64(), "key": candidate_table["key"].type})
        )
        if not query_table.num_rows or not candidate_table.num_rows:
            return pa.table(
                {"vector": query_table["vector"][:0], "found": pa.array([], found_type)}
            )
        indices, distances = find_k_nearest(
            as_matrix(query_table["vector"]), as_matrix(candidate_table["vector"]), k
        )
        keys = candidate_table["key"].combine_chunks().take(indices.ravel())
        hits = pa.StructArray.from_arrays(
            [distances.ravel(), keys], ["distance", "key"]
        )
        found = pa.FixedSizeListArray.from_arrays(hits, indices.shape[1]).cast(
            found_type
        )
        return pa.table({"vector": query_table["vector"], "found": found})

    key_type = candidates.schema["key"].dataType.simpleString()
    schema = (
        f"vector array<double>, found array<struct<distance: double, key: {key_type}>>"
    )
    query_blocks, candidate_blocks = (
        df.groupBy("cell").agg(F.ceil(F.count("*") / block_size).alias(name))
        for df, name in ((queries, "query_blocks"), (candidates, "member_blocks"))
    )
    block_counts = materialize(query_blocks.join(candidate_blocks, "cell"))

    def group_by_block(
        df: DataFrame, block_col: str, other_block_col: str, *columns: str
    ) -> GroupedData:
        keys = ("cell", "query_block", "member_block")
        # Both sides derive from one table. Re-alias the columns so Spark prunes them separately.
        aliased = (F.col(name).alias(name) for name in (*keys, *columns))
        return (
            _replicate_across_blocks(df, block_counts, block_col, other_block_col)
            .select(*aliased)
            .groupBy(*keys)
        )

    query_groups = group_by_block(queries, "query_block", "member_block", "vector")
    candidate_groups = group_by_block(
        candidates, "member_block", "query_block", "vector", "key"
    )
    return query_groups.cogroup(candidate_groups).applyInArrow(search_block, schema)


def _merge_nearest_results(results: DataFrame, k: int) -> DataFrame:
    nearest = F.slice(F.sort_array(F.flatten(F.collect_list("found"))), 1, k)
    return results.groupBy("vector").agg(nearest.alias("found"))


def find_nearest_neighbours(
    points: DataFrame,
    k: int,
    radius_factor: float = 1.0,
    cell_size: int = CELL_SIZE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Find each point's ``k`` nearest neighbours by Euclidean distance, excluding itself.

    ``points`` has a unique ``key`` and a ``vector`` of doubles, and is read several times. The
    result has ``key``, ``neighbour_rank``, ``neighbour`` and the exact ``distance``. A
    ``radius_factor`` of 1 gives an exact search; lower values skip cells near the edge of the
    search radius. Each task compares about ``block_size`` queries with as many candidates,
    regardless of cell size.
    """
    # Search for k + 1 neighbours because each point matches itself. At most that many duplicates
    # of a vector are needed as candidates, and only one of them is needed as a query.
    search_k = k + 1
    capped_points = materialize(
        top_n_per_group(points, ["vector"], ["key"], search_k, "copy_no")
    )
    candidates, tree = _build_index(capped_points, cell_size)
    queries = candidates.where("copy_no = 1")
    own_cell_hits = _merge_nearest_results(
        _search_cells(queries, candidates, search_k, block_size), search_k
    )
    own_cell_hits = materialize(
        own_cell_hits.join(queries.selectExpr("vector", "cell AS own"), "vector")
    )

    radius = F.coalesce(
        F.get("found", k)["distance"] * radius_factor, F.lit(_UNBOUNDED)
    )
    probes = _assign_to_cells(
        own_cell_hits.select("vector", "own", radius.alias("radius")), tree
    )
    other_cell_hits = _search_cells(
        materialize(probes.where("cell != own")), candidates, search_k, block_size
    )
    results = _merge_nearest_results(
        own_cell_hits.drop("own").union(other_cell_hits), search_k
    )

    lookup = results.join(points.groupBy("vector").agg(salt_mask_agg("key")), "vector")
    neighbours = F.slice(
        F.filter("found", lambda hit: hit["key"] != F.col("key")), 1, k
    )
    return (
        join_salted(points, lookup, ["vector"], "key")
        .select("key", F.posexplode(neighbours).alias("place", "hit"))
        .selectExpr(
            "key",
            "place + 1L AS neighbour_rank",
            "hit.key AS neighbour",
            "hit.distance",
        )
    )
