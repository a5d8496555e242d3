"""Slow reference implementations of the geometry operators, using exact rational arithmetic."""

import math
import random
from collections.abc import Callable
from fractions import Fraction
from itertools import combinations, pairwise

from tests.builders import ring


def get_edges(polygon: list) -> list[tuple]:
    rings = (
        [(Fraction(x), Fraction(y)) for x, y in points]
        for part in polygon
        for points in part
    )
    return [tuple(sorted(edge)) for points in rings for edge in pairwise(points)]


def _edge_y_at(edge: tuple, x: Fraction) -> Fraction:
    (x0, y0), (x1, y1) = edge
    return y0 + (y1 - y0) * (x - x0) / (x1 - x0)


def holds(polygon: list, x: float, y: float) -> bool:
    x, y, crossings = Fraction(x), Fraction(y), 0
    for (x0, y0), (x1, y1) in get_edges(polygon):
        if (x1 - x0) * (y - y0) == (y1 - y0) * (x - x0) and (x0, y0) <= (x, y) <= (
            x1,
            y1,
        ):
            return True
        crossings += (y0 > y) != (y1 > y) and x < x0 + (x1 - x0) * (y - y0) / (y1 - y0)
    return crossings % 2 == 1


def compute_area_and_centroid(
    polygons: list, predicate: Callable[[list[bool]], bool]
) -> tuple[float, float | None, float | None]:
    """Return the area and centroid of the region whose per-polygon coverage flags satisfy ``predicate``."""
    edges = [
        (edge, polygon_id)
        for polygon_id, polygon in enumerate(polygons)
        for edge in get_edges(polygon)
    ]
    slab_bounds = {x for edge, _ in edges for x, _ in edge}
    for (a, _), (b, _) in combinations(edges, 2):
        west, east = max(a[0][0], b[0][0]), min(a[1][0], b[1][0])
        if west < east:
            dy_west, dy_east = (
                _edge_y_at(a, x) - _edge_y_at(b, x) for x in (west, east)
            )
            if dy_west * dy_east < 0:
                slab_bounds.add(west + (east - west) * dy_west / (dy_west - dy_east))

    area = moment_x = moment_y = 0.0
    for west, east in pairwise(sorted(slab_bounds)):
        mid_x, inside = (west + east) / 2, [False] * len(polygons)
        active_edges = sorted(
            (_edge_y_at(edge, mid_x), edge, polygon_id)
            for edge, polygon_id in edges
            if edge[0][0] < mid_x < edge[1][0]
        )
        for (_, lower_edge, polygon_id), (_, upper_edge, _) in pairwise(active_edges):
            inside[polygon_id] = not inside[polygon_id]
            # Simpson's rule is exact here.
            for x, weight in (
                ((west, 1), (mid_x, 4), (east, 1)) if predicate(inside) else ()
            ):
                area_term = (
                    (_edge_y_at(upper_edge, x) - _edge_y_at(lower_edge, x))
                    * (east - west)
                    * weight
                    / 6
                )
                area = area + area_term
                moment_x = moment_x + area_term * x
                moment_y += (
                    area_term
                    * (_edge_y_at(upper_edge, x) + _edge_y_at(lower_edge, x))
                    / 2
                )
    return (area, moment_x / area, moment_y / area) if area else (0.0, None, None)


def random_star_polygon(
    rng: random.Random, x: float, y: float, radius: float, n_vertices: int
) -> list:
    """Generate a valid concave polygon with whole-metre coordinates, random winding order and sometimes a hole."""

    def random_ring(min_scale: float, max_scale: float) -> list:
        polar_coords = (
            (2 * math.pi * i / n_vertices, rng.uniform(min_scale, max_scale) * radius)
            for i in range(n_vertices)
        )
        coords = [
            round(value)
            for angle, distance in polar_coords
            for value in (
                x + distance * math.cos(angle),
                y + distance * math.sin(angle),
            )
        ]
        return ring(*coords)[:: rng.choice([1, -1])]

    return [
        [
            random_ring(0.55, 1),
            *([random_ring(0.15, 0.3)] if rng.random() < 0.4 else []),
        ]
    ]
