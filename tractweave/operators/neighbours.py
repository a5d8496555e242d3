"""Exact k-nearest neighbours within groups, at any distance and point density.

Neighbours along a Z-order curve give each location a search radius guaranteed to contain enough
points. A grid join at the scale of that radius then finds the true nearest neighbours. Dense cells,
such as an outlier's search cell covering a whole city, are first subdivided and pruned by bounding
box. This limits each join key to a few points, even when the data is skewed towards one group.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tractweave.execution import (
    broadcast_if_small,
    evaluate_once,
    prevent_broadcast,
    materialize,
    materialize_with_metrics,
)
from tractweave.operators.grid import CELL, explode_nearby_cells, with_cell_key, metres
from tractweave.operators.proximity import bounding_box, distance, with_box_distances
from tractweave.operators.tabular import top_per_group, union_all

# Distances that round to the same multiple of this value are treated as ties.
RESOLUTION_M = 0.001
POINTS_PER_CELL = 64

_WHOLE_MAP_M = 2.0**25
_FINEST_CELL_M = 2.0**-4
_GRID_SCALES = [_FINEST_CELL_M * 4**level for level in range(16)]
# Shifts and masks that spread a 32-bit integer over every other bit, for Morton (Z-order) encoding.
_BIT_SPREAD = (
    (16, 0x0000FFFF0000FFFF),
    (8, 0x00FF00FF00FF00FF),
    (4, 0x0F0F0F0F0F0F0F0F),
    (2, 0x3333333333333333),
    (1, 0x5555555555555555),
)


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    group_col: str,
    k: int,
    cell_limit: int = POINTS_PER_CELL,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours in its group, as ``rank_no``, ``neighbour`` and ``distance_m``.

    Ids must be unique. Ties are broken by the lowest id.
    """
    site_cols = [group_col, "x", "y"]
    # Co-located points share one search, and only their k + 1 lowest ids can appear in any result.
    members = top_per_group(
        points.select(*site_cols, id_col), site_cols, [id_col], k + 1
    )
    members = materialize(_with_search_radius(members, group_col, k, cell_limit))
    probes, candidates = _build_probes_and_candidates(members, group_col, k, cell_limit)
    neighbours = candidates.selectExpr(
        group_col, *CELL, f"{id_col} AS neighbour", "x AS other_x", "y AS other_y"
    )
    within_radius = (
        probes.join(prevent_broadcast(neighbours), [group_col, *CELL])
        .withColumn("distance_m", F.expr(distance("x - other_x", "y - other_y")))
        .filter("distance_m <= reach")
        .select(*site_cols, "neighbour", "distance_m")
    )
    nearest = top_per_group(
        within_radius,
        site_cols,
        [F.rint(F.col("distance_m") / RESOLUTION_M), "neighbour"],
        k + 1,
    )
    neighbour_lists = nearest.groupBy(*site_cols).agg(
        F.sort_array(
            F.collect_list(F.struct("rank_no", "neighbour", "distance_m"))
        ).alias("shortlist")
    )
    neighbours = (
        f"slice(filter(shortlist, entry -> entry.neighbour != {id_col}), 1, {k:d})"
    )
    return (
        points.join(neighbour_lists, site_cols)
        .selectExpr(id_col, f"posexplode({neighbours}) AS (position, entry)")
        .selectExpr(
            id_col, "position + 1 AS rank_no", "entry.neighbour", "entry.distance_m"
        )
    )


def _build_probes_and_candidates(
    members: DataFrame, group_col: str, k: int, cell_limit: int
) -> tuple[DataFrame, DataFrame]:
    """Return the non-dense cells each location must search, and the candidate points keyed at those cell sizes."""
    join_keys = [group_col, *CELL]
    site_cols = [group_col, "x", "y", "reach"]
    probes = explode_nearby_cells(
        members.filter("rank_no = 1"), "scale", "reach"
    ).select(*site_cols, *CELL)
    subcells, metrics = materialize_with_metrics(
        _subdivide_dense_cells(members, group_col, cell_limit), n_rows=F.count("*")
    )
    resolved_probes = []
    while metrics["n_rows"]:
        resolved_probes.append(probes.join(subcells, join_keys, "left_anti"))
        upper_bound = (
            F.min(F.when(F.col("n_members") > k, F.col("far"))).over(
                Window.partitionBy(*site_cols)
            )
            + 2 * RESOLUTION_M
        )
        refined = with_box_distances(probes.join(subcells, join_keys)).withColumn(
            "bound", F.least("reach", upper_bound)
        )
        probes, metrics = materialize_with_metrics(
            refined.filter("near <= bound").select(*site_cols, "part.*"),
            n_rows=F.count("*"),
        )
    probes = materialize(union_all([*resolved_probes, probes]))
    scales = probes.groupBy(group_col).agg(F.collect_set("cell_size").alias("scales"))
    members_with_scales = members.join(
        broadcast_if_small(materialize(scales)), group_col
    )
    return probes, with_cell_key(
        members_with_scales, "explode(filter(scales, size -> size <= maybe_roomy))"
    )


def _subdivide_dense_cells(
    members: DataFrame, group_col: str, cell_limit: int
) -> DataFrame:
    """Return the bounding box and ``n_members`` of each child cell (``part``) of every dense cell, at any scale."""
    group_stats = members.groupBy(group_col).agg(
        F.count("*").alias("n_members"), F.max("scale").alias("widest")
    )
    large_groups = members.join(
        broadcast_if_small(
            materialize(group_stats.filter(F.col("n_members") > cell_limit))
        ),
        group_col,
    )
    sizes_sql = f"explode(filter(array({', '.join(map(metres, _GRID_SCALES))}), size -> size >= surely_roomy AND size < widest))"
    boxes = (
        with_cell_key(large_groups, sizes_sql)
        .groupBy(group_col, *CELL)
        .agg(F.count("*").alias("n_members"), *bounding_box())
    )
    parent_key = {
        "cell_size": F.col("cell_size") * 4,
        **{name: F.shiftright(name, 2) for name in ("cell_x", "cell_y")},
    }
    subcells = boxes.withColumns({"part": F.struct(*CELL), **parent_key})
    parent_count = F.sum("n_members").over(Window.partitionBy(group_col, *CELL))
    return subcells.withColumn("in_parent", parent_count).filter(
        F.col("in_parent") > cell_limit
    )


def _with_search_radius(
    members: DataFrame, group_col: str, k: int, cell_limit: int
) -> DataFrame:
    """Add a search radius (``reach``) that contains ``k`` other points, and the grid ``scale`` to search at.

    A cell is a contiguous range of the Z-order curve, so points at fixed offsets along it also bound
    the cell's density: a point's cell is guaranteed to be within ``cell_limit`` up to the scale
    ``surely_roomy``, and to exceed it above the scale ``maybe_roomy``.
    """
    partitioned = (
        _with_z_order(members)
        .repartitionByRange(group_col, "z")
        .withColumn("slice_no", F.spark_partition_id())
    )
    z_window = Window.partitionBy("slice_no", group_col).orderBy("z", "x", "y")

    def max_separating_scale(offset: int, default: float) -> Column:
        """Return the coarsest scale at which the points ``offset`` rows before and after are in other cells."""
        z_diffs = (
            F.col("z").bitwiseXOR(F.lead("z", direction * offset).over(z_window))
            for direction in (-1, 1)
        )
        scales = (
            _FINEST_CELL_M * F.pow(4, F.length(F.hex(z_diff)) - 1) for z_diff in z_diffs
        )
        return F.least(*(F.coalesce(scale, F.lit(default)) for scale in scales))

    window_cols = {
        "nearby": F.array(
            *(
                F.lead(F.struct("x", "y"), i).over(z_window)
                for i in range(-k, k + 1)
                if i
            )
        ),
        "surely_roomy": max_separating_scale(cell_limit // 2, _GRID_SCALES[0]),
        "maybe_roomy": max_separating_scale(cell_limit, _GRID_SCALES[-1]),
        # Searching at a finer scale would save little, and points are replicated for every scale in use.
        "least_scale": max_separating_scale(cell_limit // 2, _GRID_SCALES[-1]),
    }
    sorted_distances = f"array_sort(transform(nearby, other -> {distance('x - other.x', 'y - other.y')}))"
    radius = F.coalesce(
        F.expr(sorted_distances)[k - 1] + 2 * RESOLUTION_M, F.lit(_WHOLE_MAP_M)
    )
    scale = F.expr("greatest(pow(4, ceil(log(4, reach))), least_scale) AS scale")
    with_radius = partitioned.withColumns(window_cols).withColumn("reach", radius)
    return with_radius.select(
        *members.columns, "reach", scale, "surely_roomy", "maybe_roomy"
    )


def _with_z_order(points: DataFrame) -> DataFrame:
    grid_coords = {
        f"z_{axis}": F.expr(f"floor({axis} / {_FINEST_CELL_M}D) & {2**31 - 1}")
        for axis in "xy"
    }
    cells = points.withColumns(grid_coords)
    for shift, mask in _BIT_SPREAD:
        cells = cells.withColumns(
            {
                z: F.expr(f"({z} | shiftleft({z}, {shift})) & {mask}")
                for z in ("z_x", "z_y")
            }
        )
    return evaluate_once(cells, z=F.expr("z_x | shiftleft(z_y, 1)")).drop("z_x", "z_y")
