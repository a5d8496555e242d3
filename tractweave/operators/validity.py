"""Polygon validation according to the OGC Simple Features rules.

Empty and malformed polygons are detected with Spark expressions. The topology of the rest is
checked with NumPy, vectorized over each Arrow batch, and requires no shuffle.
"""

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# In ascending order of precedence.
VALIDITY_STATUSES = ("valid", "bad_topology", "self_intersection", "malformed")
_BAD_TOPOLOGY = 1
_SELF_INTERSECTION = 2
_MALFORMED = 3

_PAIRS_PER_CHUNK = 1 << 20
# Relative error bound of a double-precision cross product (Shewchuk, 1997).
# Results within the bound are recomputed with exact arithmetic.
_ROUNDING_BOUND = 4e-16

# (polygon index, piece index, ring index, point where the ring touches another ring)
_Touch = tuple[int, int, int, complex]


class _Edges(NamedTuple):
    """The non-zero-length edges of a batch. Points are encoded as complex numbers, ``x + y * 1j``."""

    start: np.ndarray
    end: np.ndarray
    previous: np.ndarray
    ring: np.ndarray
    piece: np.ndarray
    polygon: np.ndarray


def _parent_indices(list_array: pa.Array) -> np.ndarray:
    return np.repeat(
        np.arange(len(list_array)), list_array.value_lengths().fill_null(0).to_numpy()
    )


def _turn(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Return the orientation of ``c`` relative to the line from ``a`` to ``b``: 1 left, -1 right, 0 collinear."""
    left = (b - a).real * (c - a).imag
    right = (b - a).imag * (c - a).real
    sign = np.sign(left - right)
    needs_exact = (abs(left - right) < _ROUNDING_BOUND * (abs(left) + abs(right))) & (
        c != b
    )
    for i in np.flatnonzero(needs_exact):
        (ax, ay), (bx, by), (cx, cy) = (
            (Fraction(p[i].real), Fraction(p[i].imag)) for p in (a, b, c)
        )
        determinant = (bx - ax) * (cy - ay) - (by - ay) * (cx - ax)
        sign[i] = (determinant > 0) - (determinant < 0)
    return sign


def _iter_index_pairs(
    start: np.ndarray, stop: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield every ``(i, j)`` with ``start[i] <= j < stop[i]``, in chunks of bounded size."""
    lengths = stop - start
    chunk_bounds = np.flatnonzero(np.diff(np.cumsum(lengths) // _PAIRS_PER_CHUNK)) + 1
    for rows in np.split(np.arange(len(start)), chunk_bounds):
        i = np.repeat(rows, lengths[rows])
        yield i, start[i] + np.arange(len(i)) - np.searchsorted(i, i)


def _find_candidate_edge_pairs(
    edges: _Edges,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs of edges of the same polygon whose bounding boxes intersect, using a west-to-east sweep.

    Consecutive edges always share a vertex, so they are skipped unless the second one doubles back.
    """
    points = np.stack([edges.start, edges.end])
    west = points.real.min(0)
    east = points.real.max(0)
    south = points.imag.min(0)
    north = points.imag.max(0)
    # Complex numbers sort by their real part first, so they work as a composite sort key.
    keys = edges.polygon + 1j * west
    order = np.argsort(keys)
    stop = np.searchsorted(
        keys[order], (edges.polygon + 1j * east)[order], side="right"
    )
    for i, j in _iter_index_pairs(np.arange(1, len(order) + 1), stop):
        e, f = order[i], order[j]
        overlaps_y = (south[e] <= north[f]) & (south[f] <= north[e])
        e, f = e[overlaps_y], f[overlaps_y]
        dot_product = (
            (edges.end[e] - edges.start[e]) * np.conj(edges.end[f] - edges.start[f])
        ).real
        is_continuation = ((edges.previous[e] == f) | (edges.previous[f] == e)) & (
            dot_product >= 0
        )
        yield e[~is_continuation], f[~is_continuation]


def _check_edge_intersections(edges: _Edges, status: np.ndarray) -> set[_Touch]:
    """Flag invalid edge intersections in ``status`` in place, and return the points where a piece's rings touch."""
    touches = set()
    for e, f in _find_candidate_edge_pairs(edges):
        invalid, touching, point = _intersect_segments(
            edges.start[e], edges.end[e], edges.start[f], edges.end[f]
        )
        first, second = e[touching], f[touching]
        invalid[touching] = (
            edges.ring[first] == edges.ring[second]
        ) | _crosses_at_point(edges, first, second, point)

        error_code = np.where(
            edges.ring[e] == edges.ring[f], _SELF_INTERSECTION, _BAD_TOPOLOGY
        )
        np.maximum.at(status, edges.polygon[e[invalid]], error_code[invalid])
        same_piece = edges.piece[first] == edges.piece[second]
        for edge in (first[same_piece], second[same_piece]):
            columns = (
                edges.polygon[edge],
                edges.piece[edge],
                edges.ring[edge],
                point[same_piece],
            )
            touches.update(zip(*(column.tolist() for column in columns)))
    return touches


def _intersect_segments(
    a: np.ndarray, b: np.ndarray, c: np.ndarray, d: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return masks of the segments ``ab`` and ``cd`` that cross or overlap and that only touch, plus the touch points."""
    side_a = _turn(c, d, a)
    side_b = _turn(c, d, b)
    side_c = _turn(a, b, c)
    side_d = _turn(a, b, d)
    ab_straddles = side_a * side_b < 0
    cd_straddles = side_c * side_d < 0
    low = np.maximum(np.minimum(a, b), np.minimum(c, d))
    high = np.minimum(np.maximum(a, b), np.maximum(c, d))
    invalid = (ab_straddles & cd_straddles) | (
        (side_c == 0) & (side_d == 0) & (low < high)
    )
    # Segments are half-open (start included, end excluded), so each contact between rings is counted once.
    at_a = (a == c) | ((side_a == 0) & cd_straddles)
    at_c = (side_c == 0) & ab_straddles
    touching = ~invalid & (at_a | at_c)
    return invalid, touching, np.where(at_a, a, c)[touching]


def _crosses_at_point(
    edges: _Edges, first: np.ndarray, second: np.ndarray, point: np.ndarray
) -> np.ndarray:
    """Check whether the second edge's ring crosses the first edge's ring at their shared point."""

    def previous_vertex(edge: np.ndarray) -> np.ndarray:
        return np.where(
            edges.start[edge] == point,
            edges.start[edges.previous[edge]],
            edges.start[edge],
        )

    def is_left(vertex: np.ndarray) -> np.ndarray:
        before = previous_vertex(first)
        after = edges.end[first]
        left_of_incoming = _turn(before, point, vertex) > 0
        left_of_outgoing = _turn(point, after, vertex) > 0
        return np.where(
            _turn(before, point, after) > 0,
            left_of_incoming & left_of_outgoing,
            left_of_incoming | left_of_outgoing,
        )

    return is_left(previous_vertex(second)) != is_left(edges.end[second])


def _find_disconnected_interiors(touches: set[_Touch]) -> list[int]:
    """Use union-find to detect polygons whose touching rings form a cycle, which disconnects the interior."""
    parent, polygons = {}, []
    for polygon, piece, ring, point in touches:
        roots = [ring, (piece, point)]
        for side in (0, 1):
            while roots[side] in parent:
                roots[side] = parent[roots[side]]
        if roots[0] == roots[1]:
            polygons.append(polygon)
        else:
            parent[roots[1]] = roots[0]
    return polygons


def _find_misnested_rings(edges: _Edges, ring_piece: np.ndarray) -> np.ndarray:
    """Flag holes that are not directly inside their shell, and shells in the interior of another piece.

    Assumes rings do not cross, so ray casting from one probe point per ring finds the rings that enclose it.
    The probe lies on an edge just east of a vertex, where no other ring can pass.
    """
    n_rings = len(ring_piece)
    west = np.minimum(edges.start, edges.end)
    east = np.maximum(edges.start, edges.end)
    non_vertical = np.flatnonzero(west.real < east.real)
    probes = non_vertical[np.unique(edges.ring[non_vertical], return_index=True)[1]]
    keys = edges.polygon + 1j * west.real
    probes = probes[np.argsort(keys[probes])]
    spans = (
        np.searchsorted(keys[probes], edges.polygon + 1j * end.real)
        for end in (west, east)
    )
    crossings = []
    for edge, position in _iter_index_pairs(*spans):
        is_other_ring = edges.ring[edge] != edges.ring[probes[position]]
        edge, probe = edge[is_other_ring], probes[position[is_other_ring]]
        west_side, east_side = (
            _turn(west[edge], east[edge], end[probe]) for end in (west, east)
        )
        below = np.where(west_side == 0, east_side, west_side) > 0
        crossings.append(edges.ring[probe[below]] * n_rings + edges.ring[edge[below]])
    pairs, counts = np.unique(np.concatenate(crossings), return_counts=True)
    enclosed = pairs[counts % 2 == 1]
    depth = np.bincount(enclosed // n_rings, minlength=n_rings)
    ring = np.arange(n_rings)
    shell = np.searchsorted(ring_piece, ring_piece)
    in_own_shell = np.isin(ring * n_rings + shell, enclosed) & (
        depth == depth[shell] + 1
    )
    return np.where(ring == shell, depth % 2 == 1, ~in_own_shell)


def _build_edges(
    rings: pa.Array, ring_piece: np.ndarray, ring_polygon: np.ndarray
) -> _Edges:
    x, y = (axis.to_numpy() for axis in rings.flatten().flatten())
    points = x + 1j * y
    point_ring = _parent_indices(rings)
    start_idx = np.flatnonzero(
        (point_ring[:-1] == point_ring[1:]) & (points[:-1] != points[1:])
    )
    ring = point_ring[start_idx]
    position = np.arange(len(start_idx))
    last_of_ring = np.searchsorted(ring, ring, side="right") - 1
    previous = np.where(
        position == np.searchsorted(ring, ring), last_of_ring, position - 1
    )
    return _Edges(
        points[start_idx],
        points[start_idx + 1],
        previous,
        ring,
        ring_piece[ring],
        ring_polygon[ring],
    )


def _rings_with_three_points(edges: _Edges) -> np.ndarray:
    first_edge = np.searchsorted(edges.ring, edges.ring)
    return edges.ring[
        (edges.end != edges.start[first_edge]) & (edges.end != edges.end[first_edge])
    ]


@F.arrow_udf(StringType())
def _check_topology(polygons: pa.Array) -> pa.Array:
    """Return the validity status of each well-formed polygon. Null inputs are reported as malformed."""
    pieces = polygons.flatten()
    ring_piece = _parent_indices(pieces)
    ring_polygon = _parent_indices(polygons)[ring_piece]
    edges = _build_edges(pieces.flatten(), ring_piece, ring_polygon)

    status = np.where(polygons.is_null().to_numpy(zero_copy_only=False), _MALFORMED, 0)
    status[np.delete(ring_polygon, _rings_with_three_points(edges))] = _MALFORMED
    touches = _check_edge_intersections(edges, status)
    for invalid in (
        _find_disconnected_interiors(touches),
        ring_polygon[_find_misnested_rings(edges, ring_piece)],
    ):
        status[invalid] = np.maximum(status[invalid], _BAD_TOPOLOGY)
    return pa.array(VALIDITY_STATUSES).take(status)


def polygon_validity_status(polygon_col: str, is_usable: Column) -> Column:
    """Return ``empty`` or one of ``VALIDITY_STATUSES`` for the stored coordinates, without repairing them.

    ``is_usable`` must be false for any polygon that is not well formed.
    """
    topology_status = _check_topology(F.when(is_usable, F.col(polygon_col)))
    return F.when(F.array_size(polygon_col) > 0, topology_status).otherwise("empty")
