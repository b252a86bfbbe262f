"""Per-tile computation for the Jaccard join: find the links between a build-side block and a probe-side block."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from chalkline.llm.shingle_sets import JaccardSettings
from chalkline.llm.words import splitmix64

_SHINGLES_PER_PRODUCT = 8192


def find_tile_links(tile: pa.Table, settings: JaccardSettings) -> pa.Table:
    """Return all links between the build side (``is_host``) and the probe side (``is_visitor``) of a tile.

    Each link has set numbers ``left < right`` and a ``similarity``. Linked sets share a prefix
    shingle under any ordering. The first ordering is rarest-first and the others are random;
    only pairs that pass every prefix filter are verified.
    """
    set_no, n_shingles, n_prefix = (
        tile[name].to_numpy() for name in ("set_no", "n_shingles", "n_prefix")
    )
    shared_shingles = [
        shingles.values.to_numpy().view(np.uint64) for shingles in tile["shared"]
    ]
    build_rows, probe_rows = (
        np.flatnonzero(tile[name].to_numpy()) for name in ("is_host", "is_visitor")
    )

    def get_prefix(row: int, order: int) -> np.ndarray:
        ordered = (
            np.sort(splitmix64(shared_shingles[row] + np.uint64(order)))
            if order
            else shared_shingles[row]
        )
        return ordered[: n_prefix[row]]

    sizes = n_shingles[build_rows, None], n_shingles[probe_rows]
    candidates = set_no[build_rows, None] != set_no[probe_rows]
    candidates &= 100 * np.minimum(*sizes) >= settings.percent * np.maximum(*sizes)
    for order in range(settings.n_orders):
        candidates &= (
            intersection_sizes(
                *(
                    [get_prefix(row, order) for row in side]
                    for side in (build_rows, probe_rows)
                )
            )
            > 0
        )
        rows = candidates.any(axis=1)
        columns = candidates.any(axis=0)
        build_rows, probe_rows, candidates = (
            build_rows[rows],
            probe_rows[columns],
            candidates[rows][:, columns],
        )

    intersection = intersection_sizes(
        *([shared_shingles[row] for row in side] for side in (build_rows, probe_rows))
    )
    union = n_shingles[build_rows, None] + n_shingles[probe_rows] - intersection
    rows, columns = np.nonzero(
        candidates & (100 * intersection >= settings.percent * union)
    )
    endpoints = np.sort(
        np.column_stack([set_no[build_rows[rows]], set_no[probe_rows[columns]]]), axis=1
    )
    return pa.table(
        {
            "left": endpoints[:, 0],
            "right": endpoints[:, 1],
            "similarity": (intersection / union)[rows, columns],
        }
    )


def intersection_sizes(
    left: Sequence[np.ndarray], right: Sequence[np.ndarray]
) -> np.ndarray:
    """Compute the intersection size of every left and right set by multiplying incidence matrices."""
    counts = np.zeros((len(left), len(right)), np.int64)
    if not counts.size:
        return counts
    sets = [*left, *right]
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])
    values, columns = np.unique(np.concatenate(sets), return_inverse=True)
    is_left = rows < len(left)
    on_both_sides = np.logical_and(
        *(
            np.bincount(columns[side], minlength=len(values))
            for side in (is_left, ~is_left)
        )
    )
    is_shared = on_both_sides[columns]
    rows, columns = rows[is_shared], (np.cumsum(on_both_sides) - 1)[columns[is_shared]]

    n_columns = np.count_nonzero(on_both_sides)
    for start in range(0, n_columns, _SHINGLES_PER_PRODUCT):
        incidence = np.zeros(
            (len(sets), min(n_columns - start, _SHINGLES_PER_PRODUCT)), np.float32
        )
        in_chunk = (columns >= start) & (columns < start + _SHINGLES_PER_PRODUCT)
        incidence[rows[in_chunk], columns[in_chunk] - start] = 1
        counts += (incidence[: len(left)] @ incidence[len(left) :].T).astype(np.int64)
    return counts


def reduce_to_star_links(links: pa.Table) -> pa.Table:
    """Reduce each connected component to a star graph, with one link from its lowest set number to every other set."""
    nodes, endpoints = np.unique(
        np.concatenate([links["left"].to_numpy(), links["right"].to_numpy()]),
        return_inverse=True,
    )
    left, right = np.split(endpoints, 2)
    roots = np.arange(len(nodes))
    while (roots[left] != roots[right]).any():
        min_roots = np.minimum(roots[left], roots[right])
        np.minimum.at(roots, left, min_roots)
        np.minimum.at(roots, right, min_roots)
        roots = roots[roots]
    leaves = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"left": nodes[roots[leaves]], "right": nodes[leaves]})
