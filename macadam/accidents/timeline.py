"""Time-based accident analyses. All functions expect cleaned tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, desc, unix_date

from macadam.accidents.tables import KILLED, accident_date
from macadam.functions.dates import hour_of_day, month_index, month_start, weekday_label
from macadam.functions.numbers import total
from macadam.operators.aggregates import count_by
from macadam.operators.cleaning import add_pushdown_barrier, require_key
from macadam.operators.timeseries import lagged_value, running_total, rolling_total


def count_accidents_by_weekday_hour(caract: DataFrame) -> DataFrame:
    """Count accidents by weekday and hour, highest first. Invalid dates and times group as null."""
    group_cols = [
        weekday_label(accident_date()).alias("weekday"),
        hour_of_day("hrmn").alias("hour"),
    ]
    return count_by(caract, group_cols, "n_accidents").orderBy(
        desc("n_accidents"), asc_nulls_last("weekday"), asc_nulls_last("hour")
    )


def _filter_valid_dates(caract: DataFrame) -> DataFrame:
    with_date = add_pushdown_barrier(
        caract.withColumn("accident_date", accident_date()), "accident_date"
    )
    return require_key(with_date, "accident_date")


def count_daily_accidents(caract: DataFrame) -> DataFrame:
    """Count accidents by department and day, excluding rows without a valid date."""
    return count_by(
        _filter_valid_dates(caract), ["dep", "accident_date"], "n_accidents"
    )


def compute_running_totals(caract: DataFrame) -> DataFrame:
    """Compute all-time and year-to-date running totals of daily accidents per department."""
    day = unix_date("accident_date")
    year = F.year("accident_date")
    return count_daily_accidents(caract).withColumns(
        {
            "running_total": running_total("n_accidents", day, "dep"),
            "year_to_date": running_total("n_accidents", day, "dep", year),
        }
    )


def compute_moving_average(caract: DataFrame, days: int = 7) -> DataFrame:
    """Compute the trailing average of daily accidents per department. Missing days count as 0."""
    rolling_sum = rolling_total("n_accidents", unix_date("accident_date"), days, "dep")
    return count_daily_accidents(caract).withColumn(f"avg_{days}d", rolling_sum / days)


def compute_monthly_trend(caract: DataFrame, usagers: DataFrame) -> DataFrame:
    """Count accidents and deaths per month.

    Includes the month-over-month and year-over-year change in accidents.
    """
    accident_months = count_by(
        _filter_valid_dates(caract),
        ["num_acc", month_start("accident_date").alias("month")],
    )
    deaths = count_by(usagers.filter(col("grav") == KILLED), ["num_acc"], "deaths")
    monthly_totals = (
        accident_months.join(deaths, "num_acc", "left")
        .groupBy("month")
        .agg(
            total("n").alias("n_accidents"),
            total(col("n") * col("deaths")).alias("n_killed"),
        )
    )
    n_accidents = col("n_accidents")
    period = month_index("month")
    return monthly_totals.withColumns(
        {
            "change_month": n_accidents - lagged_value(n_accidents, period, 1),
            "change_year": n_accidents - lagged_value(n_accidents, period, 12),
        }
    )
