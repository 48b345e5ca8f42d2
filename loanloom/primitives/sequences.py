"""Window transforms: lags, ranks, and cumulative, rolling and exponentially weighted statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.quartiles import outlier_count, quantile
from loanloom.functions.times import SECONDS_PER_DAY
from loanloom.logical_types import (
    ANY_CATEGORY,
    ANY_TIME,
    ANY_VALUE,
    DURATION,
    FOREIGN_KEY,
    NUMERIC,
    TIME_INDEX,
)
from loanloom.operators.ordered import OrderedRows
from loanloom.primitives.transform_kinds import (
    DecayTransform,
    OrderedTransform,
    PercentileTransform,
)

# A rolling window frame spans ``length`` rows and ends ``gap`` rows before the current row.
_FRAME_PARAMS = {"length": 3, "gap": 1}
_PERIOD_PARAMS = {"periods": 1}
_ALPHA_PARAMS = {"alpha": 2 / 3}
_NUMERIC_INPUT = (NUMERIC,)
_NUMERIC_TIME_INPUTS = (NUMERIC, TIME_INDEX)


def _interval(start: Column, end: Column) -> Column:
    return end.cast("timestamp_ntz") - start.cast("timestamp_ntz")


def _seconds_between(start: Column, end: Column) -> Column:
    return _interval(start, end).cast("decimal(18, 6)").cast("double")


def _time_since_previous(rows: OrderedRows, time: Column) -> Column:
    return _seconds_between(rows.previous_time(), time)


def _lag(rows: OrderedRows, value: Column, time: Column, periods: int) -> Column:
    return rows.lag(value, periods)


def _diff(rows: OrderedRows, value: Column) -> Column:
    return F.try_subtract(value, rows.lag(value))


def _rate_of_change(rows: OrderedRows, value: Column, time: Column) -> Column:
    """Return the change per second since the previous row, or null if the timestamps are equal."""
    return F.try_divide(_diff(rows, value), _time_since_previous(rows, time))


def _rolling(name: str, agg_func: Callable[[Column], Column]) -> OrderedTransform:
    def aggregate_over_window(
        rows: OrderedRows, value: Column, time: Column, length: int, gap: int
    ) -> Column:
        return agg_func(value).over(rows.frame(length, gap))

    return OrderedTransform(
        name, _NUMERIC_TIME_INPUTS, NUMERIC, aggregate_over_window, _FRAME_PARAMS
    )


def _rolling_count(rows: OrderedRows, time: Column, length: int, gap: int) -> Column:
    return F.count(time).over(rows.frame(length, gap))


def _rolling_trend(
    rows: OrderedRows, value: Column, time: Column, length: int, gap: int
) -> Column:
    """Return the least-squares slope per day, or null for fewer than three points or a single distinct timestamp."""
    window = rows.frame(length, gap)
    epoch_days = _seconds_between(F.expr("date '1970-01-01'"), time) / SECONDS_PER_DAY
    return F.when(
        F.count(value).over(window) >= 3, F.regr_slope(value, epoch_days).over(window)
    )


def rolling_quartiles(
    rows: OrderedRows, value: Column | str, length: int, gap: int = 1
) -> tuple[Column, ...]:
    """Return the lower quartile, upper quartile and outlier count of the non-null values in a rolling window."""
    sorted_values = rows.once(
        F.sort_array(F.collect_list(value).over(rows.frame(length, gap)))
    )
    q1 = rows.once(quantile(sorted_values, 0.25))
    q3 = rows.once(quantile(sorted_values, 0.75))
    return q1, q3, outlier_count(sorted_values, q1, q3)


def _rolling_outlier_count(
    rows: OrderedRows, value: Column, time: Column, length: int, gap: int
) -> Column:
    return rolling_quartiles(rows, value, length, gap)[-1]


LAGS = (
    OrderedTransform(
        "time_since_previous",
        (TIME_INDEX,),
        NUMERIC,
        _time_since_previous,
        gap_only=True,
    ),
    OrderedTransform(
        "diff_datetime",
        (ANY_TIME,),
        DURATION,
        lambda rows, time: _interval(rows.lag(time), time),
    ),
    OrderedTransform("lag", (ANY_VALUE, TIME_INDEX), None, _lag, _PERIOD_PARAMS),
    OrderedTransform(
        "numeric_lag", _NUMERIC_TIME_INPUTS, NUMERIC, _lag, _PERIOD_PARAMS
    ),
    OrderedTransform("diff", _NUMERIC_INPUT, NUMERIC, _diff),
    OrderedTransform("rate_of_change", _NUMERIC_TIME_INPUTS, NUMERIC, _rate_of_change),
)

RUNNING = (
    OrderedTransform(
        "cum_count",
        (ANY_CATEGORY | FOREIGN_KEY,),
        NUMERIC,
        lambda rows, _: rows.position(),
    ),
    OrderedTransform("cum_sum", _NUMERIC_INPUT, NUMERIC, OrderedRows.running_sum),
    OrderedTransform("cum_mean", _NUMERIC_INPUT, NUMERIC, OrderedRows.running_mean),
    OrderedTransform("cum_min", _NUMERIC_INPUT, NUMERIC, OrderedRows.running_min),
    OrderedTransform("cum_max", _NUMERIC_INPUT, NUMERIC, OrderedRows.running_max),
)

ROLLING = (
    OrderedTransform(
        "rolling_count", (TIME_INDEX,), NUMERIC, _rolling_count, _FRAME_PARAMS
    ),
    _rolling("rolling_mean", F.avg),
    _rolling("rolling_min", F.min),
    _rolling("rolling_max", F.max),
    _rolling("rolling_std", F.stddev_samp),
    OrderedTransform(
        "rolling_trend", _NUMERIC_TIME_INPUTS, NUMERIC, _rolling_trend, _FRAME_PARAMS
    ),
    OrderedTransform(
        "rolling_outlier_count",
        _NUMERIC_TIME_INPUTS,
        NUMERIC,
        _rolling_outlier_count,
        _FRAME_PARAMS,
    ),
)

WEIGHTED = (
    DecayTransform(
        "exponential_weighted_average", _NUMERIC_INPUT, NUMERIC, "{0}", _ALPHA_PARAMS
    ),
    DecayTransform(
        "exponential_weighted_variance", _NUMERIC_INPUT, NUMERIC, "{1}", _ALPHA_PARAMS
    ),
    DecayTransform(
        "exponential_weighted_std", _NUMERIC_INPUT, NUMERIC, "sqrt({1})", _ALPHA_PARAMS
    ),
)

ALL = (
    *LAGS,
    *RUNNING,
    *ROLLING,
    *WEIGHTED,
    PercentileTransform("percentile", _NUMERIC_INPUT, NUMERIC, "{0}"),
)
