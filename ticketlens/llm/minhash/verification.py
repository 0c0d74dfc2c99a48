"""Connect exactly the texts that share an LSH bucket and meet the similarity threshold, without listing all pairs.

The first pass compares every text with the *hub* of each of its buckets, the member with the lowest mean IDF. This
connects a near-duplicate cluster in linear time. In buckets that still span multiple components, a second pass
compares the members outside the hub's component with all the others. Only already connected pairs are skipped.

Comparisons run in tiles of bounded size, and each tile emits at most one edge per text.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    explode,
    expr,
    inline,
    pmod,
    struct,
    when,
    xxhash64,
)

from ticketlens.llm.support.arrays import lengths_to_offsets, concat_ranges
from ticketlens.llm.support.tables import materialize
from ticketlens.operators.components import connected_components
from ticketlens.operators.forest import union_pairs
from ticketlens.operators.joins import lookup_join

TILE_SHINGLES = 200_000
# Fixed per-text cost added to the shingle count when sizing tiles.
_TEXT_OVERHEAD = 200


def find_similar_components(
    profiles: DataFrame, threshold: float, tile_shingles: int = TILE_SHINGLES
) -> DataFrame:
    """Return ``(node, component)`` for the materialized ``profiles (node, keys, weights, buckets, rarity)``."""
    find_edges = partial(_find_similarity_edges, profiles, threshold, tile_shingles)
    size = (F.size("keys") + _TEXT_OVERHEAD).alias("size")
    members = profiles.select(
        "node", "rarity", size, explode("buckets").alias("bucket")
    )
    hubs = members.groupBy("bucket").agg(
        F.min(struct("rarity", "node", "size")).alias("hub")
    )
    spokes = lookup_join(members.drop("rarity"), hubs, "bucket").filter(
        "node != hub.node"
    )
    spokes = materialize(
        spokes.selectExpr(
            "bucket", "node", "size", "hub.node AS hub", "hub.size AS hub_size"
        )
    )

    hub_probes = spokes.selectExpr(
        "hub AS group", "hub AS node", "hub_size AS size", "true AS probe"
    )
    hub_groups = hub_probes.union(spokes.selectExpr("hub", "node", "size", "false"))
    first_pass = _merge_components(
        profiles.selectExpr("node", "node AS component"), find_edges(hub_groups)
    )

    labelled = lookup_join(
        lookup_join(spokes, first_pass, "node"), first_pass.toDF("hub", "group"), "hub"
    )
    split_buckets = (
        labelled.groupBy("bucket")
        .agg(expr("min(component) < max(component) AS divided"))
        .filter("divided")
    )
    remaining = lookup_join(labelled, split_buckets, "bucket").selectExpr(
        "group", "node", "size", "component != group AS probe"
    )
    edges = lookup_join(
        lookup_join(find_edges(remaining), first_pass, "node"),
        first_pass.toDF("root", "other"),
        "root",
    )
    return _merge_components(first_pass, edges.select("component", "other"))


def _merge_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Merge the components in ``(node, component)`` that are connected by ``edges`` between component ids."""
    merged = connected_components(edges, *edges.columns).toDF("component", "merged")
    relabelled = lookup_join(nodes, merged, "component", "left")
    return materialize(
        relabelled.selectExpr("node", "coalesce(merged, component) AS component")
    )


def _find_similarity_edges(
    profiles: DataFrame, threshold: float, tile_shingles: int, places: DataFrame
) -> DataFrame:
    """Compare each group's probes with all of its texts and return ``(node, root)`` edges.

    A group's comparisons form a grid of tiles, with probes hash-partitioned into rows and all texts into columns.
    """
    places = materialize(places.distinct())
    grids = places.groupBy("group").agg(
        ceil(F.sum(when(col("probe"), col("size"))) / tile_shingles).alias("rows"),
        ceil(F.sum("size") / tile_shingles).alias("columns"),
    )
    coords = {
        "own_row": pmod(xxhash64("node"), "rows"),
        "own_column": pmod(xxhash64("node"), "columns"),
    }
    column_tiles = "transform(sequence(0, rows - 1), row -> named_struct('row', row, 'column', own_column))"
    row_tiles = "transform(sequence(0, columns - 1), column -> named_struct('row', own_row, 'column', column))"
    tiles = inline(
        expr(f"IF(probe, array_union({column_tiles}, {row_tiles}), {column_tiles})")
    )
    tiled = lookup_join(places, grids, "group").withColumns(coords).select("*", tiles)
    role_exprs = (
        "probe",
        "probe AND row = own_row AS asks",
        "column = own_column AS answers",
    )
    tiled = tiled.selectExpr("group", "row", "column", "node", *role_exprs)
    by_tile = lookup_join(tiled, profiles.drop("rarity"), "node").groupBy(
        "group", "row", "column"
    )
    return by_tile.applyInArrow(
        lambda tile: _verify_tile(tile, threshold), "node long, root long"
    )


def _verify_tile(tile: pa.Table, threshold: float) -> pa.Table:
    nodes, is_probe, is_query, is_target = (
        tile[name].to_numpy() for name in ("node", "probe", "asks", "answers")
    )
    buckets = pc.list_flatten(tile["buckets"]).to_numpy().reshape(len(tile), -1)
    weights = pc.list_flatten(tile["weights"]).to_numpy()
    encoded_keys = pc.list_flatten(tile["keys"]).combine_chunks().dictionary_encode()
    shingles = encoded_keys.indices.to_numpy()
    lengths = pc.list_value_length(tile["keys"]).to_numpy()
    starts = lengths_to_offsets(lengths)
    totals = np.add.reduceat(weights, starts[:-1], dtype=np.float64)
    roots = np.arange(len(tile))
    query_weights = np.zeros(len(encoded_keys.dictionary), weights.dtype)
    for row in np.flatnonzero(is_query).tolist():
        # Each pair of probes appears twice in the grid; compare it only when the lower node id is the query.
        is_eligible = (
            is_target & (roots != roots[row]) & ~(is_probe & (nodes < nodes[row]))
        )
        targets = np.flatnonzero(is_eligible & (buckets == buckets[row]).any(axis=1))
        query_slice = slice(starts[row], starts[row + 1])
        target_idx = concat_ranges(starts[targets], lengths[targets])
        query_weights[shingles[query_slice]] = weights[query_slice]
        min_weights = np.minimum(
            query_weights.take(shingles.take(target_idx)), weights.take(target_idx)
        )
        query_weights[shingles[query_slice]] = 0
        intersection = np.add.reduceat(
            min_weights, lengths_to_offsets(lengths[targets])[:-1], dtype=np.float64
        )
        matches = targets[
            intersection >= threshold * (totals[row] + totals[targets] - intersection)
        ]
        union_pairs(roots, np.full_like(matches, row), matches)
    return pa.table({"node": nodes, "root": nodes[roots]}).filter(nodes != nodes[roots])
