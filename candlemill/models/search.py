"""Minimising a function of a few parameters inside a task, without derivatives or a starting guess."""

from __future__ import annotations

import sys
from collections.abc import Callable

import numpy as np
from pyspark import cloudpickle

# Tasks get this module's functions by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def refine_grid_search(
    loss: Callable[..., np.ndarray], dimensions: int, points: int = 7, passes: int = 8
) -> np.ndarray:
    """The best point of the unit cube, found on ever finer grids around the best one so far.

    ``loss`` takes one array of coordinates per dimension and rates all those points at once.
    """
    best, radius = np.full(dimensions, 0.5), 0.5
    for _ in range(passes):
        axes = np.linspace(
            np.maximum(best - radius, 0), np.minimum(best + radius, 1), points
        ).T
        grid = np.reshape(np.meshgrid(*axes), (dimensions, -1))
        best = grid[:, np.argmin(loss(*grid))]
        radius = radius / 2
    return best
