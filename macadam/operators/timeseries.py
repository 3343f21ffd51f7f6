"""Window functions for time series with at most one row per group and period.

``period`` is a day or month index. Frames are based on calendar periods rather than row offsets,
so missing periods still count toward a frame. The number of periods also bounds each group's size.
"""

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F

from macadam.functions import ColumnOrName


def _series_window(period: Column, groups: tuple[ColumnOrName, ...]) -> WindowSpec:
    return Window.partitionBy(*groups).orderBy(period)


def running_total(
    measure: ColumnOrName, period: Column, *groups: ColumnOrName
) -> Column:
    """Return the cumulative sum up to and including the current period."""
    return F.sum(measure).over(
        _series_window(period, groups).rowsBetween(Window.unboundedPreceding, 0)
    )


def rolling_total(
    measure: ColumnOrName, period: Column, window_size: int, *groups: ColumnOrName
) -> Column:
    """Return the sum over the last ``window_size`` periods, including the current one."""
    return F.sum(measure).over(
        _series_window(period, groups).rangeBetween(1 - window_size, 0)
    )


def lagged_value(
    measure: ColumnOrName, period: Column, offset: int, *groups: ColumnOrName
) -> Column:
    """Return the value exactly ``offset`` periods earlier, or null if that period has no row."""
    return F.max(measure).over(
        _series_window(period, groups).rangeBetween(-offset, -offset)
    )
