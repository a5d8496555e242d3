"""Polygon ring simplification within a distance tolerance."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

MIN_RING_POINTS = 4


def simplified_ring_indices(ring_col: str, tolerance: float) -> Column:
    """Return the zero-based indices of the ring vertices retained after simplification.

    Every removed vertex is within ``tolerance`` of the segment that replaces it, and no further
    single vertex can be removed. A ring retains both endpoints and at least ``MIN_RING_POINTS`` vertices.
    """

    @F.arrow_udf(ArrayType(IntegerType()))
    def simplify_udf(rings: pa.Array) -> pa.Array:
        x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
        ring_starts = np.concatenate([[0], np.cumsum(rings.value_lengths().to_numpy())])
        ring_ids = np.repeat(np.arange(len(rings)), np.diff(ring_starts))
        retained = _simplify_rings(x + 1j * y, ring_ids, tolerance)
        offsets = pa.array(np.searchsorted(retained, ring_starts), pa.int32())
        return pa.ListArray.from_arrays(
            offsets, pa.array(retained - ring_starts[ring_ids[retained]], pa.int32())
        )

    return simplify_udf(ring_col)


def _simplify_rings(
    points: np.ndarray, ring_ids: np.ndarray, tolerance: float
) -> np.ndarray:
    """Simplify all rings at once and return the retained indices. A pass never removes two adjacent vertices."""
    keep_mask = np.ones(len(points), bool)
    active = np.arange(len(points))
    while len(active):
        active_ring_ids = ring_ids[active]
        interior = np.flatnonzero(active_ring_ids[:-2] == active_ring_ids[2:]) + 1
        removable = interior[
            _max_deviation(points, active[interior - 1], active[interior + 1])
            <= tolerance
        ]
        # Remove every other vertex in each run of removable vertices, keeping at least MIN_RING_POINTS per ring.
        removable = removable[
            _index_within_group(removable - np.arange(len(removable))) % 2 == 0
        ]
        max_removals = (
            np.bincount(active_ring_ids)[active_ring_ids[removable]] - MIN_RING_POINTS
        )
        removed = removable[
            _index_within_group(active_ring_ids[removable]) < max_removals
        ]
        keep_mask[active[removed]] = False
        active = active[
            keep_mask[active] & np.isin(active_ring_ids, active_ring_ids[removed])
        ]
    return np.flatnonzero(keep_mask)


def _max_deviation(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """For each start and end index, return the maximum distance from the intermediate points to that segment."""
    segment_ids = np.repeat(np.arange(len(starts)), ends - starts - 1)
    intermediate = starts[segment_ids] + 1 + _index_within_group(segment_ids)
    offset = points[intermediate] - points[starts[segment_ids]]
    segment = (points[ends] - points[starts])[segment_ids]
    projection = np.divide(
        offset, segment, out=np.zeros_like(offset), where=segment != 0
    ).real.clip(0, 1)
    max_distances = np.zeros(len(starts))
    np.maximum.at(max_distances, segment_ids, abs(offset - projection * segment))
    return max_distances


def _index_within_group(sorted_keys: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_keys)) - np.searchsorted(sorted_keys, sorted_keys)
