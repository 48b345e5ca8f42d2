"""Date and time transforms. Date and time parts are ordinal, so they are counted but never averaged."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.functions.times import seconds_between
from loanloom.logical_types import ANY_TIME, BOOLEAN, CATEGORICAL, NUMERIC, ORDINAL
from loanloom.primitives.transform_kinds import (
    NEW_YEAR,
    HolidayDistanceTransform,
    HolidayTransform,
    Transform,
)

# The reference timestamp for elapsed-time features: the run's cutoff, or the current time if none is set.
CUTOFF = "coalesce(cast({cutoff} as timestamp_ntz), localtimestamp())"

# (start hour, label) for each part of the day.
PARTS_OF_DAY = ((0, "night"), (6, "morning"), (12, "afternoon"), (18, "evening"))

_DATE_PARTS = {
    "year": "year({0})",
    "quarter": "quarter({0})",
    "month": "month({0})",
    "week": "weekofyear({0})",
    "day": "dayofmonth({0})",
    "day_of_year": "dayofyear({0})",
    "weekday": "weekday({0})",
    "days_in_month": "dayofmonth(last_day({0}))",
    "hour": "hour(cast({0} as timestamp_ntz))",
    "minute": "minute(cast({0} as timestamp_ntz))",
    "second": "second(cast({0} as timestamp_ntz))",
}

_DATE_FLAGS = {
    "is_month_start": "dayofmonth({0}) = 1",
    "is_month_end": "date({0}) = last_day({0})",
    "is_quarter_start": "date({0}) = trunc({0}, 'quarter')",
    "is_quarter_end": "month({0}) % 3 = 0 and date({0}) = last_day({0})",
    "is_year_start": "dayofyear({0}) = 1",
    "is_year_end": "month({0}) = 12 and dayofmonth({0}) = 31",
    "is_weekend": "weekday({0}) >= 5",
    "is_leap_year": "year({0}) % 4 = 0 and (year({0}) % 100 != 0 or year({0}) % 400 = 0)",
}


def _part_of_day(time: Column, bands: Sequence[tuple[int, str]]) -> Column:
    """Map the hour to its band's label. The last band wraps past midnight to cover hours before the first band."""
    bands = sorted(bands)
    labels = [
        ([bands[-1]] + [band for band in bands if band[0] <= hour])[-1][1]
        for hour in range(24)
    ]
    return F.get(F.lit(labels), F.hour(time.cast("timestamp_ntz")))


_TIME_INPUT = (ANY_TIME,)
_HOUR = _DATE_PARTS["hour"]
_IN_HOUR_RANGE = f"{_HOUR} >= {{first}} and {_HOUR} <= {{last}}"
_CALENDAR_PARAMS = {"calendar": None}

ALL = (
    *(Transform(name, _TIME_INPUT, ORDINAL, sql) for name, sql in _DATE_PARTS.items()),
    *(Transform(name, _TIME_INPUT, BOOLEAN, sql) for name, sql in _DATE_FLAGS.items()),
    Transform(
        "part_of_day", _TIME_INPUT, CATEGORICAL, _part_of_day, {"bands": PARTS_OF_DAY}
    ),
    Transform(
        "is_working_hours",
        _TIME_INPUT,
        BOOLEAN,
        _IN_HOUR_RANGE,
        {"first": 8, "last": 18},
    ),
    Transform(
        "is_lunch_time", _TIME_INPUT, BOOLEAN, f"{_HOUR} = {{hour}}", {"hour": 12}
    ),
    Transform(
        "time_since",
        _TIME_INPUT,
        NUMERIC,
        seconds_between("{0}", CUTOFF),
        {"cutoff": None},
    ),
    HolidayTransform(
        "date_to_holiday", _TIME_INPUT, CATEGORICAL, "{0}.name", _CALENDAR_PARAMS
    ),
    HolidayTransform(
        "is_federal_holiday", _TIME_INPUT, BOOLEAN, "{0}.is_federal", _CALENDAR_PARAMS
    ),
    HolidayDistanceTransform(
        "distance_to_holiday",
        _TIME_INPUT,
        NUMERIC,
        "{0}",
        {"holiday": NEW_YEAR, **_CALENDAR_PARAMS},
    ),
    HolidayDistanceTransform(
        "distance_to_federal_holiday", _TIME_INPUT, NUMERIC, "{0}", _CALENDAR_PARAMS
    ),
)
