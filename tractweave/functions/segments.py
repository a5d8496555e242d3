"""SQL fragments for calculations on the west-to-east edges produced by ``edges_sql``.

They are SQL strings rather than Columns because they nest several levels deep in one expression.
"""


def edge_height_at(edge: str, x: str, base_y: str) -> str:
    """Return SQL for the y coordinate of a non-vertical edge at ``x``, relative to ``base_y``."""
    fraction = f"(({x}) - {edge}.x0) / ({edge}.x1 - {edge}.x0)"
    return f"({edge}.y0 - ({base_y}) + ({edge}.y1 - {edge}.y0) * ({fraction}))"


def mean_positive_part(start: str, end: str) -> str:
    """Return SQL for the mean of ``max(h, 0)`` as ``h`` varies linearly from ``start`` to ``end``."""
    positive_sum = f"(greatest({start}, 0D) + greatest({end}, 0D))"
    return f"IF({positive_sum} > 0, {positive_sum} * {positive_sum} / (2 * (abs({start}) + abs({end}))), 0D)"


def mean_clamped(start: str, end: str, upper_bound: str) -> str:
    """Return SQL for the mean of ``h`` clamped to ``[0, upper_bound]`` as it varies linearly from ``start`` to ``end``."""
    mean_excess = mean_positive_part(
        f"{start} - {upper_bound}", f"{end} - {upper_bound}"
    )
    return f"({mean_positive_part(start, end)} - {mean_excess})"


def distance_to_edge(edge: str, x: str, y: str) -> str:
    """Return SQL for the shortest distance from a point to an edge, which may have zero length."""
    edge_dx = f"({edge}.x1 - {edge}.x0)"
    edge_dy = f"({edge}.y1 - {edge}.y0)"
    point_dx = f"({x} - {edge}.x0)"
    point_dy = f"({y} - {edge}.y0)"
    fraction = f"try_divide({point_dx} * {edge_dx} + {point_dy} * {edge_dy}, {edge_dx} * {edge_dx} + {edge_dy} * {edge_dy})"
    clamped_fraction = f"least(greatest({fraction}, 0D), 1D)"
    return f"hypot({point_dx} - {clamped_fraction} * {edge_dx}, {point_dy} - {clamped_fraction} * {edge_dy})"
