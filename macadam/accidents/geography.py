"""Geospatial accident analyses. All functions take the silver accident table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, count, desc, floor

from macadam.accidents.severity import find_fatal_accidents
from macadam.functions.geo import haversine_km
from macadam.operators.aggregates import count_by, with_share
from macadam.operators.cleaning import add_pushdown_barrier, require_key
from macadam.operators.clusters import find_connected_areas
from macadam.operators.joins import lookup_join
from macadam.operators.quantiles import exact_quantiles
from macadam.operators.ranking import top_n, top_ranked, with_rank
from macadam.sources.scratch import checkpoint

# A hundredth of a degree is about a kilometre.
CELLS_PER_DEGREE = 100
CELL_COLUMNS = ["cell_lat", "cell_long"]
LOCATION_COLUMNS = ("num_acc", "dep", "lat", "long")


def department_ranking(caract: DataFrame) -> DataFrame:
    """Return all departments sorted by accident count, with a dense rank."""
    ranked_df = with_rank(count_by(caract, ["dep"], "n_accidents"), "n_accidents")
    return ranked_df.orderBy("rank", asc_nulls_last("dep"))


def rank_communes(caract: DataFrame, max_rank: int = 3) -> DataFrame:
    """Return each department's top communes by accident count, with their share of its total."""
    counts_df = count_by(
        require_key(caract, "dep", "com"), ["dep", "com"], "n_accidents"
    )
    top_communes_df = top_ranked(counts_df, "n_accidents", ["dep"], max_rank)
    shares_df = with_share(
        top_communes_df, ["dep"], "n_accidents", "pct_of_department", of=counts_df
    )
    return shares_df.select("dep", "com", "n_accidents", "pct_of_department", "rank")


def find_location_outliers(caract: DataFrame, max_km: float = 150.0) -> DataFrame:
    """Find accidents more than ``max_km`` from their department's median coordinates.

    Range checks miss these because zeroed or swapped coordinates are mostly within bounds.
    ``is_swapped`` is true if swapping latitude and longitude puts the accident within ``max_km``.
    Computing the medians scans ``caract`` several times, so it should be materialized.
    """
    coordinates_df = require_key(caract.select(*LOCATION_COLUMNS), *LOCATION_COLUMNS)
    unpivoted_df = coordinates_df.unpivot("dep", ["lat", "long"], "axis", "degrees")
    medians_df = exact_quantiles(
        unpivoted_df, ["dep", "axis"], "degrees", {"median": 0.5}
    )
    centres_df = medians_df.groupBy("dep").pivot("axis", ["lat", "long"]).max("median")

    centre_columns = ("centre_lat", "centre_long")
    joined_df = lookup_join(
        coordinates_df,
        checkpoint(centres_df.toDF("dep", *centre_columns)),
        ["dep"],
        "inner",
    )
    return joined_df.select(
        *LOCATION_COLUMNS,
        haversine_km(("lat", "long"), centre_columns).alias("distance_km"),
        (haversine_km(("long", "lat"), centre_columns) <= max_km).alias("is_swapped"),
    ).filter(col("distance_km") > max_km)


def assign_grid_cells(
    caract: DataFrame, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Return distinct (grid cell, accident) pairs for accidents with both coordinates.

    Duplicate input rows therefore affect neither this result nor the hotspots derived from it.
    """
    cell_indexes = (
        floor(col(axis) * cells_per_degree).cast("int").alias(f"cell_{axis}")
        for axis in ("lat", "long")
    )
    accident_cells_df = add_pushdown_barrier(
        caract.select(*cell_indexes, "num_acc"), *CELL_COLUMNS
    )
    return require_key(accident_cells_df, *accident_cells_df.columns).distinct()


def find_hotspot_cells(
    caract: DataFrame,
    usagers: DataFrame,
    n: int = 100,
    cells_per_degree: int = CELLS_PER_DEGREE,
) -> DataFrame:
    """Return the top ``n`` grid cells by accident count, joining fatalities for those only."""
    accident_cells_df = assign_grid_cells(caract, cells_per_degree)
    hotspots_df = top_n(
        count_by(accident_cells_df, CELL_COLUMNS, "n_accidents"),
        [desc("n_accidents"), *CELL_COLUMNS],
        n,
    )
    return (
        accident_cells_df.join(broadcast(hotspots_df), CELL_COLUMNS)
        .join(find_fatal_accidents(usagers), "num_acc", "left")
        .groupBy(*hotspots_df.columns)
        .agg(count("fatal").alias("n_fatal_accidents"))
        .orderBy("position")
        .limit(n)
    )


def find_hotspot_clusters(
    caract: DataFrame, min_accidents: int = 2, cells_per_degree: int = CELLS_PER_DEGREE
) -> DataFrame:
    """Label each grid cell that has at least ``min_accidents`` with its connected component."""
    cell_counts_df = count_by(
        assign_grid_cells(caract, cells_per_degree), CELL_COLUMNS, "n_accidents"
    )
    dense_cells_df = cell_counts_df.filter(col("n_accidents") >= min_accidents)
    clusters_df = find_connected_areas(
        dense_cells_df,
        *CELL_COLUMNS,
        weight="n_accidents",
        reach=180 * cells_per_degree,
    )
    return clusters_df.withColumnsRenamed(
        {
            "area_row": "cluster_lat",
            "area_column": "cluster_long",
            "area_cells": "cluster_cells",
            "area_weight": "cluster_accidents",
        }
    )
