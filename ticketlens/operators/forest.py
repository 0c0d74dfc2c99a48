"""Connected components by union-find, for graphs that fit in a single task's memory."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_pairs(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each index pair in place. On entry and exit, ``roots`` maps each index to its set's minimum."""
    while (disjoint := roots[src] != roots[dst]).any():
        src = roots[src[disjoint]]
        dst = roots[dst[disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots[roots] != roots).any():
            roots[:] = roots[roots]


def leaders_of(edges: pa.Table) -> pa.Table:
    """Map every node in the edge list ``(a, b)`` to ``leader``, the representative of its component."""
    endpoints = (
        pa.chunked_array([*edges["a"].chunks, *edges["b"].chunks])
        .combine_chunks()
        .dictionary_encode()
    )
    roots = np.arange(len(endpoints.dictionary))
    union_pairs(roots, *endpoints.indices.to_numpy().reshape(2, -1))
    return pa.table(
        {"node": endpoints.dictionary, "leader": endpoints.dictionary.take(roots)}
    )
