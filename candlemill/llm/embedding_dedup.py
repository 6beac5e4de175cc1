"""Near-duplicate vector detection using an exact metric range join.

On the unit sphere, a minimum cosine similarity is equivalent to a maximum distance. Pivots partition each label's
vectors into Voronoi cells. A vector's primary cell is that of its nearest pivot, and it is replicated to other cells
whose boundary the triangle inequality cannot prove to be out of range. Every matching pair then shares a cell, so
cells are joined independently.

Pruning effectiveness depends on the data: clustered vectors need few replicas, while uniformly distributed
high-dimensional vectors are close to every boundary. Either way, the result is exact and task sizes stay bounded.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candlemill.llm.components import connected_components, smallest_reachable
from candlemill.llm.runtime import lookup_table, prepare_workers
from candlemill.llm.tiles import assign_blocks, find_linked_rows, group_by_tile
from candlemill.session import materialize

# Added to the radius when selecting replicas, to allow for floating-point error in distances.
_TOLERANCE = 1e-6
_CANDIDATES_PER_PIVOT = 4


def near_duplicate_vectors(
    vectors: DataFrame, min_cosine: float, max_pivots: int = 256, block_rows: int = 1024
) -> DataFrame:
    """Match (vec_id, embedding, label) rows that share a label and have cosine similarity of at least ``min_cosine``.

    Similarity is computed in double precision. For each row, returns vec_id, n_links (the number of other rows it
    matches directly), component_id (the minimum id in its connected component) and kept (whether that id is its own).
    A label with n distinct vectors gets about sqrt(n) / 8 pivots, capped at ``max_pivots``, and large cells are split
    into blocks of ``block_rows``. Neither parameter affects the result.

    Vectors with different dimensions never match. A row has no matches, and is kept, if its id, label or vector is
    null, or if the vector is empty, all zeros or has a null or non-finite element. Identical vectors are deduplicated
    before comparison and always match; duplicate rows are counted individually. Other columns are ignored, and empty
    input produces empty output.
    """
    if not -1 <= min_cosine <= 1:
        raise ValueError("min_cosine must lie between -1 and 1")
    prepare_workers(vectors.sparkSession)
    vector = F.col("embedding").cast("array<double>")
    rows = vectors.select(
        F.col("vec_id").cast("long"),
        F.struct("label", F.size(vector).alias("dimensions")).alias("space"),
        vector.alias("vector"),
        F.when(_is_valid_vector(vector), _hash_vector(vector)).alias("digest"),
    )
    points = materialize(
        rows.filter("digest IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            F.first("space").alias("space"),
            F.first("vector").alias("vector"),
        )
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return _join_tile(tile.sort_by("id"), min_cosine)

    cells = _replicate_to_cells(points, math.sqrt(2 - 2 * min_cosine), max_pivots)
    blocks = assign_blocks(cells, F.lit(1 / block_rows))
    edges = materialize(
        group_by_tile(blocks, "vector", "copies").applyInArrow(
            join_tile, "id long, other long, links long"
        )
    )
    point_results = materialize(
        points.select("digest", "id", "copies")
        .join(edges.groupBy("id").agg(F.sum("links").alias("links")), "id", "left")
        .join(connected_components(edges), "id", "left")
    )
    valid_rows = (
        rows.filter("digest IS NOT NULL")
        .select("vec_id", "digest")
        .join(point_results, "digest")
    )
    component_id = F.coalesce("component_id", "id", "vec_id")
    return valid_rows.unionByName(
        rows.filter("digest IS NULL").select("vec_id"), allowMissingColumns=True
    ).select(
        "vec_id",
        (F.zeroifnull("links") + F.zeroifnull(F.col("copies") - 1)).alias("n_links"),
        component_id.alias("component_id"),
        F.col("vec_id").eqNullSafe(component_id).alias("kept"),
    )


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's primary cell and a boolean matrix of the cells it must be replicated to.

    If x is within ``radius`` of some y whose nearest pivot is p, then x is at most twice the radius farther from p
    than from its own pivot. In Euclidean space, x is also within the radius of the hyperplane bisecting the two
    pivots. Both vectors of a matching pair pass these tests, so each pair of cells replicates in only one direction.
    """
    radius += _TOLERANCE
    distances = _distances(unit_vectors, pivots)
    primary_cells = distances.argmin(axis=1)
    min_dist = distances.min(axis=1, keepdims=True)
    triangle_mask = distances - min_dist <= 2 * radius
    hyperplane_mask = (
        distances**2 - min_dist**2
        <= 2 * radius * _distances(pivots, pivots)[primary_cells] + _TOLERANCE
    )
    src_cell = primary_cells[:, None]
    dst_cell = np.arange(len(pivots))
    direction_mask = (src_cell != dst_cell) & (
        (src_cell < dst_cell) == ((src_cell + dst_cell) % 2 == 1)
    )
    return primary_cells, triangle_mask & hyperplane_mask & direction_mask


def _is_valid_vector(vector: Column) -> Column:
    is_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return (
        F.isnotnull("vec_id")
        & F.isnotnull("label")
        & is_finite
        & F.exists(vector, lambda value: value != 0)
    )


def _hash_vector(vector: Column) -> Column:
    """Compute a 128-bit hash of the label and vector for exact deduplication."""
    return F.struct(
        *(
            F.xxhash64(F.lit(half), "label", vector).alias(half)
            for half in ("low", "high")
        )
    )


def _to_scaled_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Stack equal-length vectors as rows, each scaled by a power of two to avoid overflow or underflow when squared."""
    matrix = pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _to_unit_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = _to_scaled_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _resize_pivots(pivots: np.ndarray, dimensions: int) -> np.ndarray:
    """Truncate or zero-pad pivots to ``dimensions``. This is safe because any point is a valid pivot."""
    return np.pad(
        pivots[:, :dimensions], ((0, 0), (0, max(0, dimensions - pivots.shape[1])))
    )


def _distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    squared_distances = (
        (left**2).sum(axis=1)[:, None] + (right**2).sum(axis=1) - 2 * left @ right.T
    )
    return np.sqrt(np.maximum(squared_distances, 0))


def _choose_pivots(points: DataFrame, n_pivots: int) -> np.ndarray:
    """Select pivots from a small sample by farthest-first traversal, so any prefix of the result is well spread."""
    sample = (
        points.orderBy("digest")
        .limit(n_pivots * _CANDIDATES_PER_PIVOT)
        .select("vector")
        .collect()
    )
    if not sample:
        return np.zeros((1, 1))
    dimensions = max(len(row.vector) for row in sample)
    candidates = np.vstack(
        [
            _resize_pivots(_to_unit_vectors(pa.array([row.vector])), dimensions)
            for row in sample
        ]
    )
    distances = _distances(candidates, candidates)
    selected = [0]
    while len(selected) < min(n_pivots, len(candidates)):
        selected.append(int(distances[selected].min(axis=0).argmax()))
    return candidates[selected]


def _replicate_to_cells(points: DataFrame, radius: float, max_pivots: int) -> DataFrame:
    """Emit each point once for its primary cell (``host`` is true) and once for each cell it is replicated to."""
    pivot_count = F.least(F.floor(F.sqrt(F.count("*")) / 8) + 2, F.lit(max_pivots))
    spaces = lookup_table(points.groupBy("space").agg(pivot_count.alias("n_pivots")))
    largest_pivot_count = spaces.agg(F.max("n_pivots")).first()[0] or 1
    pivots = points.sparkSession.sparkContext.broadcast(
        _choose_pivots(points, largest_pivot_count)
    )

    def assign_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shapes = np.column_stack(
                [pc.list_value_length(batch["vector"]), batch["n_pivots"]]
            )
            for shape in np.unique(shapes, axis=0):
                sub_batch, (dimensions, n_pivots) = (
                    batch.filter((shapes == shape).all(axis=1)),
                    shape,
                )
                resized_pivots = _resize_pivots(pivots.value[:n_pivots], dimensions)
                primary_cells, cell_mask = assign_cells(
                    _to_unit_vectors(sub_batch["vector"]), resized_pivots, radius
                )
                cell_mask[np.arange(len(primary_cells)), primary_cells] = True
                row_indices, cells = np.nonzero(cell_mask)
                digests = sub_batch["digest"].take(row_indices)
                yield pa.record_batch(
                    {
                        "digest": digests,
                        "cell": cells,
                        "host": cells == primary_cells[row_indices],
                    }
                )

    assigned = points.join(spaces, "space").select("digest", "vector", "n_pivots")
    assigned = assigned.mapInArrow(
        assign_partition,
        "digest struct<low: long, high: long>, cell long, host boolean",
    )
    return (
        materialize(assigned)
        .join(points, "digest")
        .withColumn("group", F.struct("space", "cell"))
    )


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """For each matched point in the tile, return the minimum id in its local component and its matching row count."""
    ids = tile["id"].to_numpy()
    copies = tile["copies"].to_numpy()
    matrix = _to_scaled_matrix(tile["vector"])
    sq_norms = (matrix**2).sum(axis=1)

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (
            matrix[left]
            @ matrix[right].T
            / np.sqrt(np.outer(sq_norms[left], sq_norms[right]))
            >= min_cosine
        )

    src, dst = find_linked_rows(tile, is_similar)
    n_matches = np.bincount(src, copies[dst], len(ids)) + np.bincount(
        dst, copies[src], len(ids)
    )
    component_ids = ids[smallest_reachable(len(ids), src, dst)]
    return pa.table(
        {"id": ids, "other": component_ids, "links": n_matches.astype(np.int64)}
    ).filter(n_matches > 0)
