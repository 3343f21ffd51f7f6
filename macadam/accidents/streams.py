"""Streaming jobs that incrementally update accident tables as files arrive.

Each job takes a stream of raw rows (e.g. from ``read_file_stream``) and an output directory.
Results do not depend on how rows are split across files, on arrival order, or on restarts.
"""

from pyspark.sql import DataFrame

from macadam.accidents import severity
from macadam.accidents.tables import (
    CARACT,
    PERSON_KEY,
    UPDATE_ORDER,
    USAGERS,
    USAGERS_UPDATES,
)
from macadam.functions.numbers import rounded_percent
from macadam.operators.aggregates import count_by, sum_by
from macadam.operators.cleaning import repair_values, require_key
from macadam.operators.joins import lookup_join, key_range_filter
from macadam.plans.silver import silver_table
from macadam.sources.scratch import materialize
from macadam.sources.versioned import VersionedTable
from macadam.spec import parse_schema
from macadam.streaming import sinks
from macadam.streaming.arrivals import deduplicate_stream
from macadam.streaming.sinks import StreamingTable


def department_counts(
    caract: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain a running count of cleaned accidents per department and year."""
    group_columns = ["dep", "an"]
    schema = parse_schema("dep string, an int, n_accidents bigint")
    return sinks.accumulate_totals(
        deduplicate_stream(require_key(caract, CARACT.key), group_columns),
        VersionedTable(caract.sparkSession, path, schema),
        group_columns,
        lambda batch: count_by(batch, group_columns, "n_accidents"),
        interval,
    )


def stream_casualties_by_weather(
    usagers: DataFrame, caract: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Maintain person and fatality counts per weather code; ``caract`` must be clean and complete.

    The weather lookup is materialized once, sorted by ``num_acc``. Each micro-batch reads only the
    matching key ranges, and the batch is broadcast for the join if it is small enough.
    """
    weather = materialize(
        severity.count_accident_conditions(caract, "atm").orderBy("num_acc"), "weather"
    )

    def aggregate_by_weather(casualties: DataFrame) -> DataFrame:
        pruned_weather = weather.filter(key_range_filter(casualties, "num_acc"))
        joined = severity.weight_by_row_count(
            lookup_join(pruned_weather, casualties, ["num_acc"], "inner")
        )
        return sum_by(joined, ["atm"], *severity.CASUALTY_COLUMNS)

    schema = parse_schema("atm int, n_people bigint, n_killed bigint")
    streaming_table = sinks.accumulate_totals(
        deduplicate_stream(require_key(usagers, USAGERS.key), ["num_acc", "grav"]),
        VersionedTable(usagers.sparkSession, path, schema),
        ["atm"],
        severity.toll_per_accident,
        interval,
        regroup=aggregate_by_weather,
    )
    return streaming_table.showing(
        "*", rounded_percent("n_killed", "n_people").alias("pct_killed")
    )


def ingest_silver(
    caract: DataFrame, silver_dir: str, interval: str | None = None
) -> StreamingTable:
    """Clean incoming accidents and append them to silver, deduplicating within this stream only."""
    new_rows = repair_values(
        deduplicate_stream(require_key(caract, CARACT.key)), CARACT
    )
    table = silver_table(caract.sparkSession, silver_dir, CARACT)
    return sinks.append_rows(new_rows, table, interval)


def latest_corrections(
    updates: DataFrame, path: str, interval: str | None = None
) -> StreamingTable:
    """Upsert the latest correction for each person from a stream of out-of-order updates."""
    valid_updates = repair_values(require_key(updates, *PERSON_KEY), USAGERS)
    schema = USAGERS_UPDATES.schema
    table = VersionedTable(updates.sparkSession, path, schema, cluster_by=PERSON_KEY)
    return sinks.upsert_latest(valid_updates, table, PERSON_KEY, UPDATE_ORDER, interval)
