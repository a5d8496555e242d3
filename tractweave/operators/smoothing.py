"""Pycnophylactic (mass-preserving) smoothing of density surfaces (Tobler, JASA 1979).

Convergence takes dozens of iterations, so an iteration must not shuffle the surface. Nearby sources
are grouped, unsplit, into a *tile* that stays in its partition. Between iterations, tiles exchange
only the mass in their halo (border) cells. The result does not depend on the tiling.
"""

from collections.abc import Iterable
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tractweave.execution import (
    prevent_broadcast,
    materialize,
    materialize_with_metrics,
)

TILE_CELLS = 128
PIECES_PER_TILE = 65_536
PIECES_PER_TASK = 500_000
PASSES_PER_CHECKPOINT = 16

_CELL = ["cell_x", "cell_y"]
_STENCIL = ((0, 0), (1, 0), (-1, 0), (0, 1), (0, -1))


def smooth_density(
    pieces: DataFrame,
    source: str,
    total: str,
    tolerance: float,
    max_passes: int,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Add a smoothed ``density`` per square metre to source polygons that have been split by a grid.

    ``pieces`` has the ``source`` id, that source's ``total``, ``cell_x``, ``cell_y`` and
    ``shared_m2``. Density starts uniform within each source. Each iteration averages it over a cell
    and its four neighbours, ignoring area outside all sources, and then rescales each source to
    its total. Mass therefore shifts towards borders with denser areas but never leaves its source.
    Stops once an iteration moves less than the fraction ``tolerance`` of every source's mass.
    Raises ``RuntimeError`` if the surface does not converge within ``max_passes``.
    """
    spark = pieces.sparkSession
    grouped_by_tile = pieces.join(
        _assign_tiles(pieces, source, tile_cells), source
    ).groupBy("tile")
    tiles, metrics = materialize_with_metrics(
        grouped_by_tile.agg(F.collect_list(F.struct(*pieces.columns)).alias("pieces")),
        n_tiles=F.count("*"),
        n_pieces=F.sum(F.size("pieces")),
    )
    parallelism = min(metrics["n_tiles"], spark.sparkContext.defaultParallelism)
    n_partitions = max(parallelism, (metrics["n_pieces"] or 0) // PIECES_PER_TASK + 1)
    cell_fields = {name: name for name in (*_CELL, "shared_m2")}
    tile_arrays = tiles.join(
        prevent_broadcast(_find_halo_cells(tiles)), "tile", "left"
    ).select(
        "tile",
        _to_struct_of_arrays("pieces", source=source, total=total, **cell_fields),
        _to_struct_of_arrays(
            "borders", sender="sender", reader="reader", **cell_fields
        ),
    )
    layouts = tile_arrays.rdd.map(
        lambda row: (row.tile, ("layout", _build_tile_layout(*row)))
    ).partitionBy(n_partitions)
    densities = _iterate_to_convergence(layouts, tolerance, max_passes)
    zipped = tiles.join(prevent_broadcast(densities), "tile").select(
        F.inline(F.arrays_zip("pieces", "density"))
    )
    return zipped.select("pieces.*", "density")


def _assign_tiles(pieces: DataFrame, source: str, tile_cells: int) -> DataFrame:
    """Assign each source a ``tile`` by the grid block of its south-west corner, splitting oversized blocks."""
    corners = pieces.groupBy(source).agg(
        *(F.min(name).alias(name) for name in _CELL), F.count("*").alias("n_pieces")
    )
    block_key = [F.floor(F.col(name) / tile_cells) for name in _CELL]
    running_count = F.sum("n_pieces").over(
        Window.partitionBy(*block_key).orderBy(*_CELL, source)
    )
    return corners.select(
        source,
        F.xxhash64(*block_key, F.floor(running_count / PIECES_PER_TILE)).alias("tile"),
    )


def _find_halo_cells(tiles: DataFrame) -> DataFrame:
    """Find the cells of a ``sender`` tile that a ``reader`` tile's stencil needs, and list them under both tiles."""
    cells = tiles.selectExpr("tile AS sender", "inline(pieces)").groupBy(
        "sender", *_CELL
    )
    cells = cells.agg(F.sum("shared_m2").alias("shared_m2"))
    neighbours = cells.selectExpr("*", f"inline(array{_STENCIL}) AS (dx, dy)")
    readers = neighbours.selectExpr(
        "sender AS reader", "cell_x + dx AS cell_x", "cell_y + dy AS cell_y"
    ).distinct()
    halo_cells = cells.join(prevent_broadcast(readers), _CELL).filter(
        "sender != reader"
    )
    exploded = halo_cells.selectExpr(
        "struct(*) AS border", "explode(array(sender, reader)) AS tile"
    )
    return exploded.groupBy("tile").agg(
        F.sort_array(F.collect_list("border")).alias("borders")
    )


def _to_struct_of_arrays(column: str, **fields: str) -> Column:
    """Convert an array of structs to a struct of arrays. A null input yields empty arrays."""
    arrays = (
        F.coalesce(F.col(column)[field], F.array()).alias(name)
        for name, field in fields.items()
    )
    return F.struct(*arrays).alias(column)


def _iterate_to_convergence(
    layouts: RDD, tolerance: float, max_passes: int
) -> DataFrame:
    """Iterate until every source converges, and return the ``density`` of the pieces in each ``tile``.

    The RDDs are co-partitioned, so grouping them shuffles only the halo masses.
    """
    n_partitions = layouts.getNumPartitions()
    layouts.persist(StorageLevel.MEMORY_AND_DISK)
    previous = surface = layouts.mapValues(
        lambda part: ("surface", _init_uniform_surface(part[1]))
    )
    try:
        for iteration in range(1, max_passes + 1):
            messages = surface.flatMap(lambda row: row[1][1].outgoing).partitionBy(
                n_partitions
            )
            grouped = layouts.union(surface).union(messages).groupByKey(n_partitions)
            previous, surface = surface, grouped.mapValues(
                lambda parts: ("surface", _smooth_tile(parts, tolerance))
            )
            surface.persist(StorageLevel.MEMORY_AND_DISK)
            if iteration % PASSES_PER_CHECKPOINT == 0:
                surface.checkpoint()
            if not surface.filter(lambda row: row[1][1].is_moving).count():
                converged = surface.mapValues(lambda part: part[1].density.tolist())
                return materialize(converged.toDF("tile bigint, density array<double>"))
            previous.unpersist()
        raise RuntimeError(
            f"The surface has not settled after {max_passes} passes; allow more, or use larger cells"
        )
    finally:
        for cached in (layouts, previous, surface):
            cached.unpersist()


def _build_tile_layout(tile: int, pieces: Row, borders: Row) -> SimpleNamespace:
    """Precompute a tile's loop-invariant arrays. Cells are indexed, with one extra sentinel for all empty cells."""
    coords = np.array(pieces.cell_x + borders.cell_x) + 1j * np.array(
        pieces.cell_y + borders.cell_y
    )
    cells, cell_indices = np.unique(coords, return_inverse=True)
    piece_cell, border_cell = np.split(
        cell_indices.astype(np.int32), [len(pieces.cell_x)]
    )
    neighbours = np.array([cells + complex(*offset) for offset in _STENCIL])
    positions = np.searchsorted(cells, neighbours) % len(cells)
    stencil = np.where(cells[positions] == neighbours, positions, len(cells)).astype(
        np.int32
    )

    sender = np.array(borders.sender, np.int64)
    reader = np.array(borders.reader, np.int64)
    area = np.array(pieces.shared_m2, float)
    halo_area = np.array(borders.shared_m2, float) * (reader == tile)
    covered_area = np.bincount(
        cell_indices, np.concatenate([area, halo_area]), len(cells) + 1
    )
    return SimpleNamespace(
        tile=tile,
        cell=piece_cell,
        source=np.unique(pieces.source, return_inverse=True)[1].astype(np.int32),
        area=area,
        total=np.array(pieces.total, float),
        has_total=np.array([value is not None for value in pieces.total]),
        n_cells=len(covered_area),
        stencil=stencil,
        ground_around=covered_area[stencil].sum(axis=0),
        sends={
            other: border_cell[reader == other]
            for other in set(borders.reader) - {tile}
        },
        receives={
            other: border_cell[sender == other]
            for other in sorted(set(borders.sender) - {tile})
        },
    )


def _init_uniform_surface(layout: SimpleNamespace) -> SimpleNamespace:
    return _rescale_to_totals(layout, np.ones_like(layout.area))


def _smooth_tile(parts: Iterable[tuple], tolerance: float) -> SimpleNamespace:
    """Run one iteration on a tile, given its layout, its surface and the halo masses from neighbouring tiles."""
    inputs = dict(parts)
    layout = inputs["layout"]
    previous_density = inputs["surface"].density
    mass = _cell_masses(layout, previous_density)
    for sender, cells in layout.receives.items():
        mass[cells] += inputs[sender]
    surface = _rescale_to_totals(
        layout, (mass[layout.stencil].sum(axis=0) / layout.ground_around)[layout.cell]
    )
    with np.errstate(all="ignore"):
        moved_mass = (
            np.bincount(
                layout.source, np.abs(surface.density - previous_density) * layout.area
            )
            / 2
        )
        source_mass = np.bincount(layout.source, np.abs(surface.density) * layout.area)
        surface.is_moving = bool(
            np.any((source_mass != 0) & (moved_mass / source_mass >= tolerance))
        )
    return surface


def _rescale_to_totals(
    layout: SimpleNamespace, raw_density: np.ndarray
) -> SimpleNamespace:
    """Scale ``raw_density`` to each source's total, returning ``density`` and the ``outgoing`` halo masses."""
    with np.errstate(all="ignore"):
        raw_total = np.bincount(layout.source, raw_density * layout.area)[layout.source]
        density = np.where(
            layout.has_total & (raw_total != 0),
            raw_density * layout.total / raw_total,
            0.0,
        )
    mass = _cell_masses(layout, density)
    outgoing = [
        (reader, (layout.tile, mass[cells])) for reader, cells in layout.sends.items()
    ]
    return SimpleNamespace(density=density, outgoing=outgoing)


def _cell_masses(layout: SimpleNamespace, density: np.ndarray) -> np.ndarray:
    return np.bincount(layout.cell, np.abs(density) * layout.area, layout.n_cells)
