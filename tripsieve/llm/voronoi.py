"""Per-task steps of the Jaccard join: compute pivot distances, and join a tile by recursive pivot partitioning.

The windows follow from the triangle inequality. Let p be the pivot nearest to x, and let y be within distance e
of x. Then for every pivot q, d(y, p) <= d(y, q) + 2e, and d(y, q) differs from d(x, q) by at most e.
"""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from tripsieve.llm.arrays import RaggedArray, bounded_slices, find_sorted
from tripsieve.operators.components import find_component_roots

# Safety margin for floating-point error in distance bounds. The match test itself uses exact integer arithmetic.
ROUNDING_TOLERANCE = 1e-9

_PIVOTS_PER_STEP = 64
_MAX_CELLS_PER_BLOCK = 2**20


def overlaps(sets: RaggedArray, pivots: RaggedArray) -> np.ndarray:
    """Return the intersection size of each set (rows) with each of at most 64 pivots (columns).

    Elements that belong to the same pivots are counted together, reducing the work to a small matrix product.
    """
    elements, element_idx = np.unique(pivots.values, return_inverse=True)
    pivot_masks = np.zeros(len(elements) + 1, np.uint64)
    np.bitwise_or.at(
        pivot_masks, element_idx, np.uint64(1) << pivots.owners().astype(np.uint64)
    )
    patterns, pattern_idx = np.unique(pivot_masks, return_inverse=True)
    membership = (
        patterns[:, None] >> np.arange(len(pivots.lengths), dtype=np.uint64)
        & np.uint64(1)
    ).astype(float)

    intersections = np.zeros((len(sets.lengths), len(pivots.lengths)), np.int64)
    for rows in bounded_slices(sets.lengths + len(patterns), _MAX_CELLS_PER_BLOCK):
        block = sets.take(rows)
        cells = (
            block.owners() * len(patterns)
            + pattern_idx[find_sorted(elements, block.values)]
        )
        counts = np.bincount(cells, minlength=len(block.lengths) * len(patterns))
        intersections[rows] = counts.reshape(-1, len(patterns)) @ membership
    return intersections


def locate(members: pa.Table, samples: pa.Table) -> pa.Table:
    """Add pivot ``distances``, and replace ``shingles`` with its symmetric difference from the first pivot.

    The first pivot is the majority vote of the samples, which approximates the original of a near-duplicate cluster.
    Taking symmetric differences from a common set preserves all pairwise differences between the members.
    """
    sampled = RaggedArray.of_lists(samples.sort_by("rank")["shingles"])
    elements, counts = np.unique(sampled.values, return_counts=True)
    consensus = elements[2 * counts > samples.num_rows]
    pivots = RaggedArray.of_rows(
        [consensus, *sampled.rows()][: samples["chunks"][0].as_py()], np.int64
    )

    sets = RaggedArray.of_lists(members["shingles"])
    intersections = overlaps(sets, pivots)
    distances = RaggedArray.of_rows(
        list(
            1 - intersections / (sets.lengths[:, None] + pivots.lengths - intersections)
        ),
        float,
    )
    differences = RaggedArray.of_rows(
        [np.setxor1d(row, consensus, assume_unique=True) for row in sets.rows()],
        np.int64,
    )
    delta_encoded = members.drop_columns("shingles").append_column(
        "shingles", differences.to_lists()
    )
    return delta_encoded.append_column("distances", distances.to_lists())


def join_tile(
    tile: pa.Table, threshold: Fraction, pivots_per_step: int = _PIVOTS_PER_STEP
) -> pa.Table:
    """Join a tile's build (``is_home``) and probe (``is_guest``) rows; return each linked row's root and ``links``.

    Each step takes some build rows as pivots, resolves their links, and partitions the other build rows into Voronoi
    regions, each paired with the probe rows in its window. ``links`` sums ``copies`` over the probe rows that match
    a build row, including a self-match. Pairs that share an ``earlier`` neighbourhood are counted there instead.
    """
    tile = tile.sort_by("doc_id")
    shingles = RaggedArray.of_lists(tile["shingles"])
    earlier_anchors = RaggedArray.of_lists(tile["earlier"])
    sizes, copies, keys, is_build, is_probe = (
        tile[name].to_numpy()
        for name in ("size", "copies", "key", "is_home", "is_guest")
    )
    max_distance = float(1 - threshold) + ROUNDING_TOLERANCE
    roots = np.arange(len(keys))
    links = np.zeros(len(keys), np.int64)
    is_linked = np.zeros(len(keys), bool)

    hash_order = np.argsort(keys)
    regions = [(hash_order[is_build[hash_order]], np.flatnonzero(is_probe))]
    while regions:
        build_rows, probe_rows = regions.pop()
        if not len(build_rows) or not len(probe_rows):
            continue
        pivots = build_rows[:pivots_per_step]
        build_rows = build_rows[pivots_per_step:]
        rows = np.union1d(build_rows, probe_rows)
        diff_sizes = shingles.lengths[rows, None] + shingles.lengths[pivots]
        diff_sizes -= 2 * overlaps(shingles.take(rows), shingles.take(pivots))
        union_sizes = (sizes[rows, None] + sizes[pivots] + diff_sizes) // 2
        build_idx = np.searchsorted(rows, build_rows)
        probe_idx = np.searchsorted(rows, probe_rows)

        matches = (
            (union_sizes - diff_sizes) * threshold.denominator
            >= union_sizes * threshold.numerator
        )[probe_idx]
        if len(earlier_anchors.values):
            matches &= (
                overlaps(earlier_anchors.take(probe_rows), earlier_anchors.take(pivots))
                == 0
            )
        links[pivots] = copies[probe_rows] @ matches
        probe_hits, pivot_hits = np.nonzero(matches)
        is_linked[probe_rows[probe_hits]] = is_linked[pivots[pivot_hits]] = True
        roots = find_component_roots(
            roots[probe_rows[probe_hits]], roots[pivots[pivot_hits]], len(roots)
        )[roots]

        if len(build_rows):
            distances = diff_sizes / union_sizes
            for in_region, in_window in _iter_region_masks(
                distances[build_idx],
                distances[probe_idx],
                max_distance,
                pivots_per_step,
            ):
                regions.append((build_rows[in_region], probe_rows[in_window]))

    nodes = tile.select(["doc_id", "key"]).to_struct_array()
    return pa.table({"node": nodes, "root": nodes.take(roots), "links": links}).filter(
        is_linked
    )


def _iter_region_masks(
    build_dists: np.ndarray,
    probe_dists: np.ndarray,
    max_distance: float,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, ...]]:
    """Given pivot distances, yield masks for each region's build rows and for the probe rows in its window.

    Small regions are batched in order of their first probe row, which tends to group overlapping windows.
    """
    pivots, cell_ids, sizes = np.unique(
        build_dists.argmin(axis=1), return_inverse=True, return_counts=True
    )
    windows = (
        probe_dists[:, pivots]
        <= probe_dists.min(axis=1, keepdims=True) + 2 * max_distance
    )
    for cell, window in enumerate(windows.T):
        cell_dists = build_dists[cell_ids == cell]
        candidates = np.flatnonzero(window)
        in_bounds = (
            probe_dists[candidates] >= cell_dists.min(axis=0) - max_distance
        ) & (probe_dists[candidates] <= cell_dists.max(axis=0) + max_distance)
        window[candidates] = in_bounds.all(axis=1)
    order = np.argsort(windows.argmax(axis=0))
    for cells in bounded_slices(sizes[order], batch_size):
        yield np.isin(cell_ids, order[cells]), windows[:, order[cells]].any(axis=1)
