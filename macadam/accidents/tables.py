"""Accident table specs and derived columns shared across analyses."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, floor, when
from pyspark.sql.types import StructType

from macadam.functions.dates import date_from_parts
from macadam.sources.delimited import CsvFormat
from macadam.spec import Bounds, TableSpec, parse_schema

CSV_FORMAT = CsvFormat(separator=";")
PERSON_KEY = ("num_acc", "id_usager")
VEHICLE_KEY = ("num_acc", "id_vehicule")

# Schemas of the four annual files (columns in file order), with valid ranges for numeric values.
# The coordinate bounds cover mainland France and the overseas territories.
CARACT = TableSpec(
    name="caract",
    schema=parse_schema(
        "num_acc bigint, jour int, mois int, an int, hrmn string, lum int, dep string, com string, "
        "agg int, int int, atm int, col int, adr string, lat string, long string"
    ),
    key="num_acc",
    decimal_comma=("lat", "long"),
    bounds={"lat": Bounds(-22, 51.1), "long": Bounds(-178, 168)},
    partition_by="dep",
)
LIEUX = TableSpec(
    name="lieux",
    schema=parse_schema(
        "num_acc bigint, catr int, voie string, v1 string, v2 string, circ int, nbv int, vosp int, "
        "prof int, pr string, pr1 string, plan int, lartpc string, larrout string, surf int, "
        "infra int, situ int, vma int"
    ),
    key="num_acc",
    bounds={"vma": Bounds(0, 300)},
    partition_by="catr",
    few_partitions=True,
)
VEHICULES = TableSpec(
    name="vehicules",
    schema=parse_schema(
        "num_acc bigint, id_vehicule string, num_veh string, senc int, catv int, obs int, "
        "obsm int, choc int, manv int, motor int, occutc int"
    ),
    key="num_acc",
    partition_by="catv",
)
USAGERS = TableSpec(
    name="usagers",
    schema=parse_schema(
        "num_acc bigint, id_usager string, id_vehicule string, num_veh string, place int, "
        "catu int, grav int, sexe int, an_nais int, trajet int, secu1 int, secu2 int, secu3 int, "
        "locp int, actp string, etatp int"
    ),
    key="num_acc",
    bounds={"an_nais": Bounds(1900, 2024)},
    partition_by="catu",
    cluster_by=PERSON_KEY,
)
SPECS = (CARACT, LIEUX, VEHICULES, USAGERS)

# Each correction is a full replacement of a person record.
USAGERS_UPDATES = TableSpec(
    name="usagers_updates",
    schema=StructType(
        [*parse_schema("update_id bigint, issued_at timestamp_ntz"), *USAGERS.schema]
    ),
)
UPDATE_ORDER = ("issued_at", "update_id")

# Injury severity codes in ``grav``: 1 uninjured, 2 killed, 3 hospitalized, 4 minor injury.
SEVERITIES = (1, 2, 3, 4)
KILLED = 2
NOT_RECORDED = -1


class AccidentTables(NamedTuple):
    """The accident, road location, vehicle and person tables, sharing the join key ``num_acc``."""

    caract: DataFrame
    lieux: DataFrame
    vehicules: DataFrame
    usagers: DataFrame

    @classmethod
    def build(cls, load_table: Callable[[TableSpec], DataFrame]) -> AccidentTables:
        return cls(*map(load_table, SPECS))

    def with_specs(self) -> Iterator[tuple[DataFrame, TableSpec]]:
        return zip(self, SPECS)

    def apply(
        self, transform: Callable[[DataFrame, TableSpec], DataFrame]
    ) -> AccidentTables:
        """Apply a transformation such as ``to_silver`` to each table."""
        return AccidentTables(*(transform(df, spec) for df, spec in self.with_specs()))


def is_killed() -> Column:
    """Return whether a person was killed. Null severity evaluates to false."""
    return col("grav").eqNullSafe(KILLED)


def accident_date() -> Column:
    return date_from_parts("an", "mois", "jour")


def age_band(width: int = 10) -> Column:
    """Return age in the accident year, floored to a multiple of ``width``, or null if negative."""
    accident_year = col("an")
    birth_year = col("an_nais")
    return when(
        accident_year >= birth_year, floor((accident_year - birth_year) / width) * width
    ).cast("int")
