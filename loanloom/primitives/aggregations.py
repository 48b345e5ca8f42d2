"""The built-in aggregations. Unless noted otherwise, they ignore nulls and return null when there are no values."""

from __future__ import annotations

from dataclasses import replace

from loanloom.functions.numeric import indicator
from loanloom.functions.times import days_since_epoch, seconds_between
from loanloom.logical_types import (
    ANY_CATEGORY,
    ANY_TIME,
    ANY_VALUE,
    BOOLEAN,
    DATETIME,
    NUMERIC,
    TIME_INDEX,
)
from loanloom.operators.totals import PartialAggregate
from loanloom.primitives.aggregation_kinds import (
    Aggregation,
    CommonValuesAggregation,
    DeviationAggregation,
    FrequencyAggregation,
    PositionAggregation,
    RankedAggregation,
    Running,
    ShiftedAggregation,
)
from loanloom.primitives.array_forms import ARRAY_FORMS
from loanloom.primitives.dates import CUTOFF

# Spark computes population skewness, so apply the sample bias correction.
_SKEW = """case when count({0}) < 3 then null when max({0}) = 0 then 0D
    else skewness({0}) * sqrt(count({0}) * (count({0}) - 1D)) / (count({0}) - 2) end"""

# Sorts by descending frequency, then ascending value, so the minimum key gives the mode.
_FREQUENCY_SORT_KEY = "if({0} is null, null, struct(-{1} as rarity, {0} as value))"
# The change in sum(n ln n) over the value counts when a day increases one count by {2} to {1}.
_N_LOG_N_DELTA = "{1} * ln({1}) - if({1} = {2}, 0, ({1} - {2}) * ln({1} - {2}))"
_IS_VALUE = indicator("{0}", "{value}")

_SORTED_VALUES_TEMPLATE = (
    "transform(array(sort_array(collect_list({{0}}))), sorted -> {})[0]"
)
_COLLECTED_MEDIAN = _SORTED_VALUES_TEMPLATE.format(
    "(double(get(sorted, int((size(sorted) - 1) / 2))) + double(get(sorted, int(size(sorted) / 2)))) / 2"
)
# In a sorted array, the current run is the longest so far if the same value appears best.length positions earlier.
_COLLECTED_MODE = _SORTED_VALUES_TEMPLATE.format(
    """aggregate(sequence(0, size(sorted)), struct(0 as length, get(sorted, -1) as value), (best, i) ->
    if(get(sorted, i) = get(sorted, i - best.length), struct(best.length + 1 as length, get(sorted, i) as value), best)
    ).value"""
)

# The least-squares slope per day. Requires at least three points and two distinct timestamps.
_TIMES = "if({0} is null, null, {1})"
_VALUES = "if({1} is null, null, {0})"
_TREND = f"""case when count({_TIMES}) < 3 or min({_TIMES}) = max({_TIMES}) then null
    when min({_VALUES}) = max({_VALUES}) then 0D else regr_slope({{0}}, {days_since_epoch("{1}")}) end"""

# Sums of squared and cubed deviations from the mean, derived from the count {0} and the power sums {1}, {2} and {3}.
_SUM_SQUARED_DEVIATIONS = "({2} - try_divide({1} * {1}, {0}))"
_SUM_CUBED_DEVIATIONS = "({3} - 3 * {1} / {0} * {2} + 2 * pow({1} / {0}, 2) * {1})"
_RUNNING_VAR_POP = f"try_divide({_SUM_SQUARED_DEVIATIONS}, {{0}})"
_RUNNING_STD = f"sqrt(try_divide({_SUM_SQUARED_DEVIATIONS}, {{0}} - 1))"
_RUNNING_SKEW = f"""case when {{0}} < 3 then null when {{2}} = 0 then 0D
    else try_divide({{0}} * sqrt({{0}} - 1) / ({{0}} - 2) * {_SUM_CUBED_DEVIATIONS}, pow({_SUM_SQUARED_DEVIATIONS}, 1.5)) end"""
# Here {1} is sum(time), {2} is sum(time^2), {3} is sum(value) and {4} is sum(value * time).
_RUNNING_TREND = f"if({{0}} < 3, null, try_divide({{4}} - {{1}} / {{0}} * {{3}}, {_SUM_SQUARED_DEVIATIONS}))"
_POWERS = ("{0}", "{0} * {0}", "{0} * {0} * {0}")
_TREND_TERMS = ("{1}", "{1} * {1}", "{0}", "{0} * {1}")

_THRESHOLD_PARAMS = {"threshold": 10}
_RANGE_PARAMS = {"lower": 0, "upper": 1}
_DEVIATION_PARAMS = {"deviations": 1}
_CUTOFF_PARAMS = {"cutoff": None}


def _total(agg_func: str, value: str = "{0}") -> Running:
    return Running((PartialAggregate(agg_func, value),))


def _mean(value: str) -> Running:
    return Running(
        (
            PartialAggregate("sum", value),
            PartialAggregate("sum", f"int({value} is not null)"),
        ),
        "try_divide({0}, {1})",
    )


def _running_centred_sums(terms: tuple[str, ...], final_expr: str) -> Running:
    return Running(
        tuple(
            PartialAggregate("sum", term) for term in ("int({0} is not null)", *terms)
        ),
        final_expr,
        centred=True,
    )


def _running_first_or_last(agg_func: str) -> Running:
    return Running(
        (PartialAggregate(agg_func, "struct({1} as position, {0} as value)"),),
        "({0}).value",
    )


def _time_since(name: str, agg_func: str) -> Aggregation:
    running = Running(
        (PartialAggregate(agg_func, "{0}"),), seconds_between("{0}", CUTOFF)
    )
    expression = seconds_between(f"{agg_func}({{0}})", CUTOFF)
    return Aggregation(
        name, (TIME_INDEX,), NUMERIC, expression, _CUTOFF_PARAMS, running=running
    )


def _running_count_if(condition: str, final_expr: str = "{0}") -> Running:
    return Running((PartialAggregate("sum", f"if({condition}, 1, 0)"),), final_expr)


def _count(
    name: str,
    input_types: tuple,
    condition: str,
    parameters: dict[str, object] | None = None,
) -> Aggregation:
    expression = f"count_if({condition})"
    return Aggregation(
        name,
        input_types,
        NUMERIC,
        expression,
        parameters or {},
        empty=0,
        running=_running_count_if(condition),
    )


SUMMARY_AGGREGATIONS = (
    _count("count", (), "true"),
    _count("count_non_null", (ANY_VALUE | TIME_INDEX,), "{0} is not null"),
    Aggregation("max", (NUMERIC,), NUMERIC, "max({0})", running=_total("max")),
    Aggregation("min", (NUMERIC,), NUMERIC, "min({0})", running=_total("min")),
    Aggregation(
        "mean", (NUMERIC,), NUMERIC, "avg(double({0}))", running=_mean("double({0})")
    ),
    # Returns 0 when there are no values, and null on overflow.
    Aggregation(
        "sum",
        (NUMERIC,),
        NUMERIC,
        "try_sum(nvl({0}, 0))",
        empty=0,
        running=_total("sum", "nvl({0}, 0)"),
    ),
    ShiftedAggregation(
        "var_pop",
        (NUMERIC,),
        NUMERIC,
        "var_pop({0})",
        running=_running_centred_sums(_POWERS[:2], _RUNNING_VAR_POP),
    ),
    ShiftedAggregation(
        "std",
        (NUMERIC,),
        NUMERIC,
        "stddev_samp({0})",
        running=_running_centred_sums(_POWERS[:2], _RUNNING_STD),
    ),
    ShiftedAggregation(
        "skew",
        (NUMERIC,),
        NUMERIC,
        _SKEW,
        running=_running_centred_sums(_POWERS, _RUNNING_SKEW),
    ),
    RankedAggregation(
        "median",
        (NUMERIC,),
        NUMERIC,
        "avg(if(abs(2 * {1} - {2} - 1) <= 1, double({0}), null))",
        gathered=_COLLECTED_MEDIAN,
    ),
)

BOOLEAN_AGGREGATIONS = (
    # A null is neither true nor false, but is included in the denominator.
    Aggregation(
        "percent_true",
        (BOOLEAN,),
        NUMERIC,
        "count_if({0}) / count(*)",
        running=_mean("if({0}, 1, 0)"),
    ),
    _count("num_true", (BOOLEAN,), "{0}"),
    Aggregation(
        "any",
        (BOOLEAN,),
        BOOLEAN,
        "count_if({0}) > 0",
        empty=False,
        running=_running_count_if("{0}", "{0} > 0"),
    ),
    Aggregation(
        "all",
        (BOOLEAN,),
        BOOLEAN,
        "count_if(not {0}) = 0",
        empty=True,
        running=_running_count_if("not {0}", "{0} = 0"),
    ),
)

CATEGORICAL_AGGREGATIONS = (
    FrequencyAggregation(
        "num_unique",
        (ANY_CATEGORY,),
        NUMERIC,
        "count({0})",
        empty=0,
        running=_running_count_if("{0} is not null and {1} = {2}"),
        gathered="bigint(size(array_distinct(collect_list({0}))))",
    ),
    FrequencyAggregation(
        "mode",
        (ANY_CATEGORY,),
        None,
        f"min({_FREQUENCY_SORT_KEY}).value",
        # Counts never decrease, so the value with the highest count seen so far is the current mode.
        running=Running((PartialAggregate("min", _FREQUENCY_SORT_KEY),), "({0}).value"),
        gathered=_COLLECTED_MODE,
    ),
    # Measured in nats. Null is treated as a separate category.
    FrequencyAggregation(
        "entropy",
        (ANY_CATEGORY,),
        NUMERIC,
        "if(count({1}) = 1, 0D, ln(sum({1})) - sum({1} * ln({1})) / sum({1}))",
        running=Running(
            (
                PartialAggregate("sum", "{2}"),
                PartialAggregate("sum", _N_LOG_N_DELTA),
                PartialAggregate("sum", "int({1} = {2})"),
            ),
            "if({2} = 1, 0D, ln({0}) - {1} / {0})",
        ),
    ),
    CommonValuesAggregation(
        "n_most_common", (ANY_CATEGORY,), None, "max({0})", {"n": 3}
    ),
    # The fraction of rows equal to the given value. Nulls are included in the denominator.
    Aggregation(
        "share_equal",
        (ANY_CATEGORY,),
        NUMERIC,
        f"avg({_IS_VALUE})",
        {"value": 1},
        running=_mean(_IS_VALUE),
    ),
)

TEMPORAL_AGGREGATIONS = (
    # The value from the earliest or latest row, even if it is null.
    PositionAggregation(
        "first",
        (ANY_VALUE,),
        None,
        "min_by({0}, {1})",
        running=_running_first_or_last("min"),
    ),
    PositionAggregation(
        "last",
        (ANY_VALUE,),
        None,
        "max_by({0}, {1})",
        running=_running_first_or_last("max"),
    ),
    Aggregation("min_date", (ANY_TIME,), DATETIME, "min({0})", running=_total("min")),
    Aggregation("max_date", (ANY_TIME,), DATETIME, "max({0})", running=_total("max")),
    _time_since("time_since_first", "min"),
    _time_since("time_since_last", "max"),
    Aggregation(
        "avg_time_between",
        (TIME_INDEX,),
        NUMERIC,
        f"try_divide({seconds_between('min({0})', 'max({0})')}, count({{0}}) - 1)",
        running=Running(
            (
                PartialAggregate("min", "{0}"),
                PartialAggregate("max", "{0}"),
                PartialAggregate("sum", "int({0} is not null)"),
            ),
            f"try_divide({seconds_between('{0}', '{1}')}, {{2}} - 1)",
        ),
    ),
    Aggregation(
        "trend",
        (NUMERIC, TIME_INDEX),
        NUMERIC,
        _TREND,
        running=_running_centred_sums(_TREND_TERMS, _RUNNING_TREND),
    ),
)

COUNT_AGGREGATIONS = (
    _count("count_greater_than", (NUMERIC,), "{0} > {threshold}", _THRESHOLD_PARAMS),
    _count("count_less_than", (NUMERIC,), "{0} < {threshold}", _THRESHOLD_PARAMS),
    _count(
        "count_inside_range",
        (NUMERIC,),
        "{0} >= {lower} and {0} <= {upper}",
        _RANGE_PARAMS,
    ),
    _count(
        "count_outside_range",
        (NUMERIC,),
        "{0} < {lower} or {0} > {upper}",
        _RANGE_PARAMS,
    ),
    DeviationAggregation(
        "count_above_mean", (NUMERIC,), NUMERIC, "count_if({0} > 0)", empty=0
    ),
    DeviationAggregation(
        "count_below_mean", (NUMERIC,), NUMERIC, "count_if({0} < 0)", empty=0
    ),
    DeviationAggregation(
        "count_inside_nth_std",
        (NUMERIC,),
        NUMERIC,
        "count_if({1})",
        _DEVIATION_PARAMS,
        empty=0,
    ),
    DeviationAggregation(
        "count_outside_nth_std",
        (NUMERIC,),
        NUMERIC,
        "count_if(not {1})",
        _DEVIATION_PARAMS,
        empty=0,
    ),
)

ALL = tuple(
    replace(primitive, array_form=ARRAY_FORMS[primitive.name])
    for primitive in (
        *SUMMARY_AGGREGATIONS,
        *BOOLEAN_AGGREGATIONS,
        *CATEGORICAL_AGGREGATIONS,
        *TEMPORAL_AGGREGATIONS,
        *COUNT_AGGREGATIONS,
    )
)
