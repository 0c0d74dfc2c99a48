"""Find near-duplicate embeddings with an epsilon grid order join (Böhm, Braunmüller, Krebs and Kriegel, 2001).

Unit vectors with cosine similarity of at least ``t`` are within ``epsilon = sqrt(2 - 2 t)`` of each other, and
projection never increases that distance. Vectors are sorted by their cell in an epsilon-wide grid over the leading
principal axes, then self-joined by recursively splitting the sorted sequence into intervals. Interval pairs whose
bounding boxes are more than epsilon apart are pruned. Spark runs the recursion down to block pairs, and a task
continues it within each pair. At the leaves, an upper bound from the leading axes filters out nearly all candidate
pairs before cosine similarity is computed. The result is exact.

Pruning effectiveness depends on the data. If the vectors are spread uniformly over many dimensions, few pairs are
pruned and the cost is quadratic, although the work is still balanced across tasks of bounded size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    coalesce,
    col,
    explode,
    expr,
    first,
    floor,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from ticketlens.llm.support.tables import materialize
from ticketlens.operators.components import connected_components
from ticketlens.operators.forest import union_pairs
from ticketlens.operators.joins import lookup_join
from ticketlens.operators.ranking import with_position
from ticketlens.operators.rows import union_all

_FAN_OUT = 32
_LEAF_ROWS = 256
# Margin added to bounds so that rounding errors never prune a pair before the exact check.
_TOLERANCE = 1e-6
# Pairs are prefiltered on the leading axes whose cumulative variance reaches this multiple of epsilon squared.
_SCREENED_VARIANCE = 4
_TILES_PER_CORE = 2
_JOIN_RESULT_SCHEMA = "node long, root long, links long"


def near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.95,
    grid_dimensions: int = 12,
    block_bytes: int = 32 << 20,
    sample_rows: int = 4096,
) -> DataFrame:
    """Cluster near-duplicates in ``(vec_id, embedding)``, returning ``vec_id, n_links, component_id, kept`` per row.

    Two rows are linked if their double-precision cosine similarity is at least ``threshold``. ``n_links`` is the
    number of other directly linked rows, ``component_id`` is the minimum id in the connected component, and ``kept``
    is true if the row has that id. Null, empty and zero vectors have no links, nor do vectors with null or
    non-finite elements. Vectors of different lengths are never linked. Repeated rows are linked like any other
    duplicates. A row with a null id is linked as usual, but kept only if every id in its component is null.

    Identical vectors are deduplicated before comparison. Each task holds two blocks of at most ``block_bytes``. The
    axes are fitted on at most ``sample_rows`` vectors of each length. The axes, ``grid_dimensions`` and the block
    size affect only performance.
    """
    is_valid = expr(
        "forall(embedding, x -> abs(x) < double('inf')) AND exists(embedding, x -> x != 0)"
    )
    rows = vectors.select(
        "vec_id",
        "embedding",
        when(is_valid, expr("md5(string(embedding))")).alias("digest"),
    )
    by_digest = rows.filter("digest IS NOT NULL").groupBy("digest")
    aggs = (
        first("embedding").alias("embedding"),
        F.count("*").alias("copies"),
        F.min("vec_id").alias("first_id"),
    )
    distinct = materialize(
        by_digest.agg(*aggs).withColumn("node", monotonically_increasing_id())
    )

    matches = [distinct.selectExpr("node", "node AS root", "copies - 1 AS links")]
    for length, count in (
        distinct.groupBy(size("embedding")).count().filter("count > 1").collect()
    ):
        subset = distinct.filter(size("embedding") == length)
        sample = (
            subset.filter(pmod(xxhash64("digest"), count) < 2 * sample_rows)
            .orderBy("digest")
            .limit(sample_rows)
        )
        grid = _Grid.fitted(
            sample.select("embedding").toArrow()[0], length, threshold, grid_dimensions
        )
        matches.append(
            _self_join(
                subset.select("node", "copies", "embedding"), count, grid, block_bytes
            )
        )
    groups = _find_duplicate_groups(distinct, materialize(union_all(matches)))

    component_id = coalesce("component_id", col("vec_id").cast("long"))
    return lookup_join(rows.drop("embedding"), groups, "digest", "left").select(
        "vec_id",
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
    )


@dataclass(frozen=True)
class _Grid:
    """An epsilon grid. ``axes`` (for cells) and ``screening_axes`` (for prefiltering) each have orthonormal columns."""

    axes: np.ndarray
    screening_axes: np.ndarray
    threshold: float

    @staticmethod
    def fitted(
        sample: pa.Array | pa.ChunkedArray,
        length: int,
        threshold: float,
        dimensions: int,
    ) -> _Grid:
        if len(sample) < 2:
            return _Grid(np.eye(length, 1), np.eye(length, 1), threshold)
        matrix, norms = _to_scaled_matrix(sample, length)
        unit_vectors = matrix / norms[:, None]
        _, singular_values, axes = np.linalg.svd(
            unit_vectors - unit_vectors.mean(axis=0), full_matrices=False
        )
        n_screening_axes = 1 + np.searchsorted(
            np.cumsum(singular_values**2) / len(unit_vectors),
            _SCREENED_VARIANCE * (2 - 2 * threshold),
        )
        return _Grid(axes[:dimensions].T, axes[:n_screening_axes].T, threshold)

    @property
    def epsilon(self) -> float:
        return math.sqrt(max(2 - 2 * self.threshold, 0)) + _TOLERANCE

    @property
    def least_bound(self) -> float:
        """The prefilter cutoff: the threshold minus the possible rounding error in a dot product of ``outlines``."""
        return self.threshold - _TOLERANCE * (1 + self.screening_axes.shape[1])

    def coordinates(self, embeddings: pa.Array) -> pa.Array:
        matrix, norms = _to_scaled_matrix(embeddings, len(self.axes))
        projected = (matrix @ self.axes / norms[:, None]).ravel()
        return pa.FixedSizeListArray.from_arrays(projected, self.axes.shape[1]).cast(
            pa.list_(pa.float64())
        )

    def close_intervals(
        self, points: np.ndarray, left: slice, right: slice
    ) -> Iterator[tuple[slice, slice]]:
        """Yield the leaf interval pairs that may contain links. ``left`` and ``right`` must be equal or disjoint."""

        @cache
        def get_bounding_box(interval: slice) -> tuple[np.ndarray, np.ndarray]:
            return points[interval].min(axis=0), points[interval].max(axis=0)

        def find_leaf_pairs(left: slice, right: slice) -> Iterator[tuple[slice, slice]]:
            (left_min, left_max), (right_min, right_max) = get_bounding_box(
                left
            ), get_bounding_box(right)
            gaps = np.maximum(np.maximum(left_min - right_max, right_min - left_max), 0)
            if gaps @ gaps > self.epsilon**2:
                return
            if max(left.stop - left.start, right.stop - right.start) <= _LEAF_ROWS:
                yield left, right
                return
            for left_child in _split_interval(left):
                for right_child in _split_interval(right):
                    if left_child.start <= right_child.start:
                        yield from find_leaf_pairs(left_child, right_child)

        return find_leaf_pairs(left, right)

    def outlines(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return low-dimensional float32 vectors whose dot products are upper bounds on cosine similarity.

        Each holds the projection onto the screening axes and the residual norm, treating all residuals as parallel.
        """
        projected = unit_vectors @ self.screening_axes
        residual_norms = np.linalg.norm(
            unit_vectors - projected @ self.screening_axes.T, axis=1
        )
        return np.column_stack([projected, residual_norms]).astype(np.float32)

    def join_blocks(
        self, block_pair: tuple[pa.Scalar, ...], rows: pa.Table
    ) -> pa.Table:
        """Join two blocks, or self-join one, returning each linked vector's local link count and component root."""
        rows = rows.sort_by("position")
        nodes = rows["node"].to_numpy()
        copies = rows["copies"].to_numpy()
        matrix, norms = _to_scaled_matrix(rows["embedding"], len(self.axes))
        unit_vectors = matrix / norms[:, None]
        right_start = int(
            np.searchsorted(rows["block"].to_numpy(), block_pair[1].as_py())
        )
        link_counts = np.zeros(len(rows), np.int64)
        roots = np.arange(len(rows))
        block_slices = slice(0, right_start or len(rows)), slice(right_start, len(rows))
        reduced_vectors = self.outlines(unit_vectors)
        for left, right in self.close_intervals(
            np.asfortranarray(unit_vectors @ self.axes), *block_slices
        ):
            upper_bounds = reduced_vectors[left] @ reduced_vectors[right].T
            if upper_bounds.max() >= self.least_bound:
                left_idx, right_idx = np.divmod(
                    np.flatnonzero(upper_bounds >= self.least_bound),
                    upper_bounds.shape[1],
                )
                products = (matrix[left] @ matrix[right].T)[left_idx, right_idx]
                left_idx = left_idx + left.start
                right_idx = right_idx + right.start
                is_match = (left_idx < right_idx) & (
                    products / (norms[left_idx] * norms[right_idx]) >= self.threshold
                )
                left_idx = left_idx[is_match]
                right_idx = right_idx[is_match]
                np.add.at(link_counts, left_idx, copies[right_idx])
                np.add.at(link_counts, right_idx, copies[left_idx])
                union_pairs(roots, left_idx, right_idx)
        return pa.table(
            {"node": nodes, "root": nodes[roots], "links": link_counts}
        ).filter(link_counts > 0)


def _to_scaled_matrix(
    embeddings: pa.Array | pa.ChunkedArray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return scaled vectors and their norms. Power-of-two scaling is exact and avoids overflow and underflow."""
    matrix = (
        pc.list_flatten(embeddings)
        .cast(pa.float64(), safe=False)
        .to_numpy()
        .reshape(-1, length)
    )
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)


def _split_interval(interval: slice) -> list[slice]:
    if interval.stop - interval.start <= _LEAF_ROWS:
        return [interval]
    middle = (interval.start + interval.stop) // 2
    return [slice(interval.start, middle), slice(middle, interval.stop)]


def _compute_rows_per_block(
    count: int, length: int, block_bytes: int, cores: int
) -> int:
    """Choose the largest block size that keeps every core busy, since a block is shuffled once per pair it is in."""
    min_blocks = math.sqrt(2 * _TILES_PER_CORE * cores)
    return max(1, min(block_bytes // (8 * length), math.ceil(count / min_blocks)))


def _self_join(
    vectors: DataFrame, count: int, grid: _Grid, block_bytes: int
) -> DataFrame:
    def project_embeddings(embeddings: pa.Array) -> pa.Array:
        return grid.coordinates(embeddings)

    block_rows = _compute_rows_per_block(
        count,
        len(grid.axes),
        block_bytes,
        vectors.sparkSession.sparkContext.defaultParallelism,
    )
    projected = vectors.withColumn(
        "point", arrow_udf(project_embeddings, "array<double>")("embedding")
    )
    projected = projected.withColumn(
        "cell", transform("point", lambda x: floor(x / grid.epsilon))
    )
    ordered = with_position(projected, [], ["cell", "point", "node"]).drop("cell")
    ordered = ordered.withColumn("block", expr(f"position DIV {block_rows}"))
    pairs = _find_candidate_block_pairs(ordered, math.ceil(count / block_rows), grid)
    exploded_pairs = pairs.withColumn(
        "block", explode(array_distinct(array("left", "right")))
    )
    tiles = lookup_join(ordered.drop("point"), exploded_pairs, "block").groupBy(
        "left", "right"
    )
    return tiles.applyInArrow(
        lambda block_pair, rows: grid.join_blocks(block_pair, rows), _JOIN_RESULT_SCHEMA
    )


def _find_candidate_block_pairs(
    ordered: DataFrame, n_blocks: int, grid: _Grid
) -> DataFrame:
    """Return the block pairs ``left <= right`` that may contain links, pruning top-down by bounding box distance."""

    def merge_boxes(boxes: DataFrame, width: int) -> DataFrame:
        axes = range(grid.axes.shape[1])
        return boxes.groupBy(expr(f"block DIV {width} AS block")).agg(
            array(*(F.min(col("low")[axis]) for axis in axes)).alias("low"),
            array(*(F.max(col("high")[axis]) for axis in axes)).alias("high"),
        )

    boxes = materialize(
        merge_boxes(ordered.selectExpr("block", "point AS low", "point AS high"), 1)
    )
    gaps = "transform(low, (x, i) -> greatest(0, x - other_high[i], other_low[i] - high[i]))"
    within_epsilon = (
        expr(f"aggregate({gaps}, 0D, (total, gap) -> total + gap * gap)")
        <= grid.epsilon**2
    )
    width = 1
    while width < n_blocks:
        width *= _FAN_OUT
    pairs = merge_boxes(boxes, width).selectExpr("block AS left", "block AS right")
    while width := width // _FAN_OUT:
        for side in ("left", "right"):
            first_child = col(side) * _FAN_OUT
            pairs = pairs.withColumn(
                side, explode(sequence(first_child, first_child + _FAN_OUT - 1))
            )
        intervals = merge_boxes(boxes, width)
        pairs = lookup_join(
            pairs.filter("left <= right"), intervals.toDF("left", "low", "high"), "left"
        )
        pairs = lookup_join(
            pairs, intervals.toDF("right", "other_low", "other_high"), "right"
        )
        pairs = materialize(pairs.filter(within_epsilon).select("left", "right"))
    return pairs


def _find_duplicate_groups(distinct: DataFrame, matches: DataFrame) -> DataFrame:
    """Return ``digest, n_links, component_id`` for each vector with at least one link."""
    link_counts = (
        matches.filter("links > 0").groupBy("node").agg(F.sum("links").alias("n_links"))
    )
    linked = distinct.select("digest", "node", "first_id").join(link_counts, "node")
    linked = linked.join(connected_components(matches, "node", "root"), "node", "left")
    linked = materialize(linked.withColumn("component", coalesce("component", "node")))
    component_ids = linked.groupBy("component").agg(
        F.min("first_id").cast("long").alias("component_id")
    )
    return materialize(
        lookup_join(linked, component_ids, "component").select(
            "digest", "n_links", "component_id"
        )
    )
