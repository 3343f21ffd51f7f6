"""Analyses of price per square metre and property type distribution.

All functions expect validated sales. Exact medians need several passes, so materialize their input.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count

from macadam.functions.dates import month_index, month_start
from macadam.functions.numbers import percent
from macadam.operators.aggregates import (
    count_by,
    exact_mean_by,
    grand_total,
    sum_by,
    with_share,
)
from macadam.operators.cleaning import require_key
from macadam.operators.joins import join_on
from macadam.operators.quantiles import exact_quantiles
from macadam.operators.ranking import top_ranked
from macadam.operators.timeseries import lagged_value

DEPARTMENT = "code_departement"
COMMUNE = (DEPARTMENT, "nom_commune")


def _aggregate_with_median(
    sales: DataFrame, groups: Sequence[str], *measures: Column
) -> DataFrame:
    totals = sales.groupBy(*groups).agg(count("*").alias("n_sales"), *measures)
    medians = exact_quantiles(sales, groups, "price_m2", {"median_price": 0.5})
    return join_on(totals, medians, groups, match_nulls=True)


def price_per_m2(sales: DataFrame) -> DataFrame:
    """Compute the mean, exact median and area-weighted price per commune and property type."""
    groups = [*COMMUNE, "type_local"]
    mean = avg("price_m2").alias("mean_price")
    pooled = (F.sum("valeur_fonciere") / F.sum("surface_reelle_bati")).alias(
        "pooled_price"
    )
    return _aggregate_with_median(sales, groups, mean, pooled).select(
        *groups, "n_sales", "mean_price", "median_price", "pooled_price"
    )


def commune_ranking(sales: DataFrame, max_rank: int = 5) -> DataFrame:
    """Return the communes with the highest mean price in each department."""
    communes = _mean_prices(require_key(sales, *COMMUNE), COMMUNE)
    return top_ranked(communes, "mean_price", [DEPARTMENT], max_rank)


def department_breakdown(sales: DataFrame, dimension: str) -> DataFrame:
    """Compute sale count, mean price and share of sales by ``dimension`` within each department."""
    breakdown = _mean_prices(sales, [DEPARTMENT, dimension])
    department_total = F.sum("n_sales").over(Window.partitionBy(DEPARTMENT))
    return breakdown.withColumn(
        "pct_of_department", percent("n_sales", department_total)
    )


def _mean_prices(sales: DataFrame, groups: Sequence[str]) -> DataFrame:
    return exact_mean_by(sales, groups, "price_m2", "n_sales", "mean_price")


def deed_prices(sales: DataFrame) -> DataFrame:
    """Compute the price per square metre at deed level.

    A deed's total price is repeated on each of its properties, so row-level prices are inflated
    when several were sold together. ``overstatement`` is the mean row-to-deed price ratio.
    """
    price = F.max("valeur_fonciere")
    area = F.sum("surface_reelle_bati")
    return sales.groupBy("id_mutation").agg(
        count("*").alias("n_properties"),
        price.alias("price"),
        area.alias("surface"),
        (price / area).alias("price_m2"),
        (avg("price_m2") / (price / area)).alias("overstatement"),
    )


def monthly_prices(sales: DataFrame) -> DataFrame:
    """Compare each department's exact monthly median price with the previous calendar month's."""
    with_month = sales.withColumn("month", month_start("date_mutation"))
    previous_price = lagged_value("median_price", month_index("month"), 1, DEPARTMENT)
    monthly = _aggregate_with_median(with_month, [DEPARTMENT, "month"]).withColumn(
        "previous_price", previous_price
    )
    return monthly.withColumn(
        "pct_of_previous", percent("median_price", "previous_price")
    )


def type_shares(sales: DataFrame) -> DataFrame:
    """Compute each property type's share of sales, per department and overall."""
    counts = count_by(sales, [DEPARTMENT, "type_local"], "n_sales")
    type_totals = sum_by(counts, ["type_local"], "n_sales")
    overall_shares = type_totals.select(
        "type_local",
        percent("n_sales", grand_total(type_totals, "n_sales")).alias("pct_everywhere"),
    )
    department_shares = with_share(counts, [DEPARTMENT], "n_sales", "pct_of_department")
    return join_on(department_shares, overall_shares, ["type_local"], match_nulls=True)
