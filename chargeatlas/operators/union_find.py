"""Vectorized union-find over array indices, for use within a single task."""

import sys

import numpy as np
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def merge_groups(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union the sets of each index pair, updating ``roots`` in place. A set's root is its lowest index."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
