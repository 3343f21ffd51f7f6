"""Property queries over a directory of raw Parquet tables or silver tables."""

from pyspark.sql import DataFrame, SparkSession

from macadam.plans.silver import read_silver_or_raw
from macadam.realestate import analyses
from macadam.realestate.tables import MUTATIONS, valid_sales
from macadam.sources.scratch import materialize


def _read_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_silver_or_raw(spark, tables_dir, MUTATIONS, valid_sales)


def property_price_per_m2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the price per square metre by commune and property type."""
    sales = _read_sales(spark, tables_dir).select(
        *analyses.COMMUNE,
        "type_local",
        "valeur_fonciere",
        "surface_reelle_bati",
        "price_m2"
    )
    return analyses.price_per_m2(materialize(sales, "sales"))


def property_commune_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the most expensive communes in each department."""
    return analyses.commune_ranking(_read_sales(spark, tables_dir))


def property_monthly_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each department's median price per square metre, month over month."""
    sales = _read_sales(spark, tables_dir).select(
        analyses.DEPARTMENT, "date_mutation", "price_m2"
    )
    return analyses.monthly_prices(materialize(sales, "sales"))


def property_type_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the share of houses, flats and other property types in each department's sales."""
    return analyses.type_shares(_read_sales(spark, tables_dir))


def property_deed_prices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the deed-level price per square metre, which row-level prices overstate."""
    return analyses.deed_prices(_read_sales(spark, tables_dir))
