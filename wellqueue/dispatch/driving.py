"""The step-by-step choices of a crew on the road, which no relational operator can make.

These helpers run inside tasks, on groups whose size the calling job has bounded.
"""

import math
from collections.abc import Iterator

import numpy as np

from wellqueue.functions.geo import EARTH_RADIUS_M
from wellqueue.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

# Up to this many places are simply all measured at every step.
SHORTLIST = 512
SHORTLIST_FRACTION = 1 / 8
# Three distances, each rounded to a metre, enter the triangle inequality.
ROUNDING_TOLERANCE_M = 2


def metres(start: np.ndarray, places: np.ndarray) -> np.ndarray:
    """Haversine distances, in whole metres, from one (latitude, longitude) pair to one or many."""
    start = np.radians(start)
    places = np.radians(places)
    sines = np.sin((places - start) / 2) ** 2
    haversine = (
        sines[..., 0] + np.cos(start[0]) * np.cos(places[..., 0]) * sines[..., 1]
    )
    return np.floor(
        2 * EARTH_RADIUS_M * np.arcsin(np.sqrt(np.minimum(np.abs(haversine), 1))) + 0.5
    )


def is_guaranteed_nearest(
    leg: float, here: np.ndarray, anchor: np.ndarray, horizon: float
) -> bool:
    """Whether a leg from ``here`` must be preferable to any stop that is ``horizon`` or more from ``anchor``."""
    if horizon == math.inf or np.array_equal(here, anchor):
        return True
    return leg + metres(anchor, here) + ROUNDING_TOLERANCE_M < horizon


def iter_nearest_neighbours(
    places: np.ndarray, here: np.ndarray
) -> Iterator[tuple[int, float]]:
    """Visit all places, always the nearest next and the lowest index on a tie. Yields (index, metres driven).

    A long list is walked by way of a shortlist of the closest places, itself walked the same way, which is
    drawn up again whenever a place outside it might be nearer.
    """
    unvisited = np.ones(len(places), dtype=bool)
    while (left := np.flatnonzero(unvisited)).size:
        anchor, reach = here, metres(here, places[left])
        if left.size <= SHORTLIST:
            steps = [(reach.argmin(), reach.min())]
            horizon = math.inf
        else:
            size = math.ceil(left.size * SHORTLIST_FRACTION)
            closest = np.argpartition(reach * len(places) + left, size)
            left = np.sort(left[closest[:size]])
            horizon = reach[closest[size]]
            steps = iter_nearest_neighbours(places[left], here)
        for choice, leg in steps:
            if not is_guaranteed_nearest(leg, here, anchor, horizon):
                break
            yield left[choice], leg
            here, unvisited[left[choice]] = places[left[choice]], False
