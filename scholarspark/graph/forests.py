"""Array-based union-find for the vertices within a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def union_trees(roots: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Merge the trees connected by ``edges``, a ``(2, n)`` array of vertex indices.

    Both ``roots`` and the returned array map each vertex to the smallest vertex in its tree.
    The input ``roots`` array may be modified in place and should not be reused.
    """
    while True:
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
        if not edges.size:
            return roots
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
