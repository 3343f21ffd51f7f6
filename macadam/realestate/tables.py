"""Table spec and validation rules for the properties listed in deeds of sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, try_divide

from macadam.functions.numbers import is_finite
from macadam.operators.cleaning import Rules, drop_duplicate_rows, drop_invalid_rows
from macadam.spec import TableSpec, parse_schema

MUTATIONS = TableSpec(
    name="mutations",
    schema=parse_schema(
        "id_mutation string, date_mutation date, valeur_fonciere double, code_postal string, "
        "nom_commune string, code_departement string, type_local string, "
        "surface_reelle_bati int, nombre_pieces_principales int"
    ),
    key="id_mutation",
    partition_by="code_departement",
    silver_columns=parse_schema("price_m2 double"),
)

# Gifts and transfers between public bodies are recorded as sales for one euro.
NOMINAL_PRICE = 1


def sale_rules() -> Rules:
    return {
        "no_date": isnotnull("date_mutation"),
        "token_price": (col("valeur_fonciere") > NOMINAL_PRICE)
        & is_finite("valeur_fonciere"),
        "no_surface": col("surface_reelle_bati") > 0,
    }


def valid_sales(raw: DataFrame) -> DataFrame:
    """Drop invalid rows, deduplicate and add ``price_m2``."""
    return with_price(drop_duplicate_rows(drop_invalid_rows(raw, sale_rules())))


def with_price(sales: DataFrame) -> DataFrame:
    return sales.withColumn(
        "price_m2", try_divide("valeur_fonciere", "surface_reelle_bati")
    )
