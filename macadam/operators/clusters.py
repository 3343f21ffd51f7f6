"""Connected-component labeling on a grid."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, floor, lit

from macadam.operators.aggregates import sum_by
from macadam.sources.scratch import checkpoint
from macadam.spec import extend


def find_connected_areas(
    cells: DataFrame,
    row: str,
    column: str,
    weight: str,
    reach: int,
    tile: int = 128,
    growth: int = 32,
) -> DataFrame:
    """Group cells that share an edge or corner (8-connectivity) into areas of any shape or size.

    ``cells`` must have one row per cell, with both indices between ``-reach`` and ``reach``. Each
    cell is returned with its area's first cell (``area_row``, ``area_column``), cell count
    (``area_cells``) and total weight (``area_weight``).

    Each task finds the connected components within one square tile. Only boundary cells proceed
    to the next pass, with tiles ``growth`` times as wide, until one tile covers the grid. The
    number of passes thus depends on ``reach`` rather than on the extent of an area, and the tile
    dimensions bound each task's input.
    """
    # Cell ids are row-major, with padding so that cells never appear adjacent across a row end.
    width = 2 * reach + 2
    y, x = (col(name).cast("bigint") + reach for name in (row, column))
    indexed_df = cells.select(row, column, weight).withColumns(
        {"cell": y * width + x, "label": y * width + x}
    )
    labeled_df = checkpoint(_link_within_tiles(indexed_df, width, tile))
    members = labeled_df.select(row, column, weight, col("merged").alias("piece"))
    components = members.groupBy("piece").agg(
        count("*").alias("area_cells"), F.sum(weight).alias("area_weight")
    )

    components = components.withColumn("label", col("piece"))
    while tile < width:
        on_boundary = [
            (index % tile).isin(0, tile - 1) for index in _decode_cell_id("cell", width)
        ]
        boundary_df = labeled_df.filter(on_boundary[0] | on_boundary[1]).select(
            "cell", col("merged").alias("label")
        )
        tile *= growth
        labeled_df = checkpoint(_link_within_tiles(boundary_df, width, tile))
        label_updates = labeled_df.filter(col("merged") != col("label")).select(
            "label", "merged"
        )
        components = components.join(label_updates.distinct(), "label", "left")
        components = components.withColumn("label", coalesce("merged", "label")).drop(
            "merged"
        )

    areas = sum_by(components, ["label"], "area_cells", "area_weight")
    first_row, first_column = (
        index - reach for index in _decode_cell_id("label", width)
    )
    return members.join(
        components.select("piece", "label").join(areas, "label"), "piece"
    ).select(
        row,
        column,
        weight,
        first_row.cast("int").alias("area_row"),
        first_column.cast("int").alias("area_column"),
        "area_cells",
        "area_weight",
    )


def _decode_cell_id(id_col: str, width: int) -> tuple[Column, Column]:
    return call_function("div", id_col, lit(width)), col(id_col) % width


def _link_within_tiles(cells: DataFrame, width: int, tile: int) -> DataFrame:
    """Add ``merged``, the minimum label of each cell's connected component within its tile."""

    def merge_labels(table: pa.Table) -> pa.Table:
        table = table.drop_columns(["tile_row", "tile_column"]).sort_by("cell")
        cell_ids = table["cell"].to_numpy()
        labels, node_ids = np.unique(table["label"].to_numpy(), return_inverse=True)

        neighbor_ids = cell_ids[:, None] + [1, width - 1, width, width + 1]
        neighbor_idx = np.searchsorted(cell_ids, neighbor_ids).clip(
            max=len(cell_ids) - 1
        )
        cell_idx, direction = np.nonzero(cell_ids[neighbor_idx] == neighbor_ids)
        src = node_ids[cell_idx]
        dst = node_ids[neighbor_idx[cell_idx, direction]]

        root = np.arange(len(labels))
        while (root[src] != root[dst]).any():
            np.minimum.at(
                root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
            )
            while (root[root] != root).any():
                root = root[root]
        return table.append_column("merged", pa.array(labels[root[node_ids]]))

    y, x = _decode_cell_id("cell", width)
    tiled_df = cells.withColumns(
        {"tile_row": floor(y / tile), "tile_column": floor(x / tile)}
    )
    schema = extend(cells.schema.toNullable(), "merged bigint")
    return tiled_df.groupBy("tile_row", "tile_column").applyInArrow(
        merge_labels, schema
    )
