"""Row-level loan features, with one job per family of transform primitives. These jobs do not shuffle loans."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.operators.dedup import keep_any
from loanloom.primitives import Layout, transform, transform_rows
from loanloom.queries.common import (
    DAYS_TO_NEW_YEAR_SQL,
    GLOBAL_LAYOUT,
    cast_to_whole_seconds,
    compute_loan_transforms,
)
from loanloom.sources.tables import read_table

CUTOFF = date(2024, 1, 1)
MOVING_HOLIDAY = "Granary Fair"


def date_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each loan's date parts, distance in days to New Year's Day, and age in seconds at the cutoff."""
    fields = "year month day day_of_year quarter weekday week days_in_month distance_to_holiday".split()
    calls = {name: transform(name)("loan_date") for name in fields}
    calls["time_since"] = transform("time_since", cutoff=CUTOFF)("loan_date")
    return cast_to_whole_seconds(
        compute_loan_transforms(read_table(spark, data_dir, "loans"), calls),
        "time_since",
    )


DATE_FIELDS_SQL = f"""
select loan_id, year(loan_date)::int as year, month(loan_date)::int as month, day(loan_date)::int as day,
    dayofyear(loan_date)::int as day_of_year, quarter(loan_date)::int as quarter,
    (isodow(loan_date) - 1)::int as weekday, week(loan_date)::int as week,
    day(last_day(loan_date))::int as days_in_month,
    {DAYS_TO_NEW_YEAR_SQL} as distance_to_holiday, (date '{CUTOFF}' - loan_date) * 86400 as time_since
from loans"""


def date_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether the loan date starts or ends a month, quarter or year, or falls on a weekend or in a leap year."""
    boundary_flags = [
        f"is_{period}_{boundary}"
        for period in ("month", "quarter", "year")
        for boundary in ("start", "end")
    ]
    calls = {
        name: transform(name)("loan_date")
        for name in (*boundary_flags, "is_weekend", "is_leap_year")
    }
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


_PERIOD_BOUNDARY_TEMPLATE = "{0}(loan_date - 1) != {0}(loan_date) as is_{0}_start, {0}(loan_date + 1) != {0}(loan_date) as is_{0}_end"
DATE_FLAGS_SQL = f"""
select loan_id, {", ".join(map(_PERIOD_BOUNDARY_TEMPLATE.format, ("month", "quarter", "year")))},
    isodow(loan_date) > 5 as is_weekend, dayofyear(make_date(year(loan_date), 12, 31)) = 366 as is_leap_year
from loans"""


def clock_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract time components and time-of-day categories from the event time of each deduplicated feed message."""
    messages = keep_any(
        read_table(spark, data_dir, "loan_feed").select("message_id", "event_time"),
        ["message_id"],
    )
    fields = (
        "hour",
        "minute",
        "second",
        "part_of_day",
        "is_working_hours",
        "is_lunch_time",
    )
    calls = {name: transform(name)("event_time") for name in fields}
    return transform_rows(messages, Layout("message_id", "event_time"), calls).drop(
        "event_time"
    )


CLOCK_FIELDS_SQL = """
select distinct message_id, hour(event_time)::int as hour, minute(event_time)::int as minute,
    second(event_time)::int as second,
    ['night', 'morning', 'afternoon', 'evening'][hour(event_time) // 6 + 1] as part_of_day,
    hour(event_time) between 8 and 18 as is_working_hours, hour(event_time) = 12 as is_lunch_time
from loan_feed"""


def holiday_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the holiday name for each loan date, if any, and flag federal holidays."""
    calendar = read_table(spark, data_dir, "holiday_calendar")
    calls = {
        "holiday_name": transform("date_to_holiday", calendar=calendar)("loan_date"),
        "is_federal_holiday": transform("is_federal_holiday", calendar=calendar)(
            "loan_date"
        ),
    }
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


HOLIDAY_LOOKUP_SQL = """
select loan_id, min(holiday_name) as holiday_name,
    if(loan_date is null, null, coalesce(bool_or(is_federal), false)) as is_federal_holiday
from loans left join holiday_calendar on loan_date = holiday_date group by loan_id, loan_date"""


def holiday_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute signed day offsets from the loan date to the nearest ``MOVING_HOLIDAY`` and nearest federal holiday."""
    calendar = read_table(spark, data_dir, "holiday_calendar")
    calls = {
        "distance_to_named": transform(
            "distance_to_holiday", holiday=MOVING_HOLIDAY, calendar=calendar
        )("loan_date"),
        "distance_to_federal": transform(
            "distance_to_federal_holiday", calendar=calendar
        )("loan_date"),
    }
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


_NEAREST_HOLIDAY_TEMPLATE = """(select holiday_date - loan_date from holiday_calendar where {0}
    order by abs(holiday_date - loan_date), holiday_date limit 1)"""
HOLIDAY_DISTANCE_SQL = f"""
select loan_id, {_NEAREST_HOLIDAY_TEMPLATE.format(f"holiday_name = '{MOVING_HOLIDAY}'")} as distance_to_named,
    {_NEAREST_HOLIDAY_TEMPLATE.format("is_federal")} as distance_to_federal
from loans"""


def math_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply abs, negation, square root, log and trigonometric functions to amount, returning null where undefined."""
    transform_names = (
        "absolute",
        "negate",
        "square_root",
        "natural_logarithm",
        "sine",
        "cosine",
        "tangent",
    )
    return compute_loan_transforms(
        read_table(spark, data_dir, "loans"),
        {name: transform(name)("amount") for name in transform_names},
    )


MATH_TRANSFORMS_SQL = """
select loan_id, try(abs(amount)) as absolute, try(-amount) as negate,
    if(amount >= 0, sqrt(amount), null) as square_root,
    if(amount > 0, ln(amount), null) as natural_logarithm, sin(amount) as sine, cos(amount) as cosine,
    tan(amount) as tangent
from loans"""


def arithmetic_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply add, subtract, multiply, divide and modulo to amount, with fee or the scalar 12 as the other operand."""
    operations = {
        "plus": "add",
        "minus": "subtract",
        "times": "multiply",
        "over": "divide",
        "mod": "modulo",
    }
    scalar_first_ops = {
        "minus": "scalar_subtract_numeric_feature",
        "over": "divide_by_feature",
        "mod": "modulo_by_feature",
    }
    calls = {
        f"amount_{alias}_fee": transform(f"{op}_numeric")("amount", "fee")
        for alias, op in operations.items()
    }
    for alias, op in operations.items():
        calls[f"amount_{alias}_k"] = transform(f"{op}_numeric_scalar", value=12)(
            "amount"
        )
    for alias, name in scalar_first_ops.items():
        calls[f"k_{alias}_amount"] = transform(name, value=12)("amount")
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


_DIVISION_TEMPLATE = """{0} / nullif({1}, 0) as {0}_over_{1},
    (({0}::hugeint % nullif({1}, 0) + {1}) % nullif({1}, 0))::bigint as {0}_mod_{1}"""
_ARITHMETIC_TEMPLATE = (
    "try({0} + {1}) as {0}_plus_{1}, try({0} - {1}) as {0}_minus_{1}, try({0} * {1}) as {0}_times_{1}, "
    + _DIVISION_TEMPLATE
)
ARITHMETIC_TRANSFORMS_SQL = f"""
select loan_id, {_ARITHMETIC_TEMPLATE.format("amount", "fee")}, {_ARITHMETIC_TEMPLATE.format("amount", "k")},
    try(k - amount) as k_minus_amount, {_DIVISION_TEMPLATE.format("k", "amount")}
from (select *, 12 as k from loans)"""

# (alias, primitive name, SQL operator) for each comparison.
_COMPARISONS = (
    ("gt", "greater_than", ">"),
    ("ge", "greater_than_equal_to", ">="),
    ("lt", "less_than", "<"),
    ("le", "less_than_equal_to", "<="),
    ("eq", "equal", "="),
    ("ne", "not_equal", "!="),
)


def comparison_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare amount with fee and with the scalar 1000, and flag whether the term is ``long``."""
    calls = {
        f"amount_{alias}_fee": transform(name)("amount", "fee")
        for alias, name, _ in _COMPARISONS
    }
    for alias, name, _ in _COMPARISONS:
        calls[f"amount_{alias}_k"] = transform(f"{name}_scalar", value=1000)("amount")
    calls["term_eq_long"] = transform("equal_scalar", value="long")("term")
    calls["term_ne_long"] = transform("not_equal_scalar", value="long")("term")
    return compute_loan_transforms(read_table(spark, data_dir, "loans"), calls)


_COMPARISON_EXPRS = [
    f"amount {operator} {operand} as amount_{alias}_{operand}"
    for operand in ("fee", "k")
    for alias, _, operator in _COMPARISONS
]
COMPARISON_TRANSFORMS_SQL = f"""
select loan_id, {", ".join(_COMPARISON_EXPRS)}, term = 'long' as term_eq_long, term != 'long' as term_ne_long
from (select *, 1000 as k from loans)"""


def logic_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply three-valued logic to defaulted and long-term flags; derive defaulted amount, null and membership flags."""
    flags = {
        "defaulted": transform("equal_scalar", value=1)("loan_status"),
        "is_long": transform("equal_scalar", value="long")("term"),
    }
    calls = {
        "defaulted_and_long": transform("and")("defaulted", "is_long"),
        "defaulted_or_long": transform("or")("defaulted", "is_long"),
        "not_defaulted": transform("not")("defaulted"),
        "defaulted_amount": transform("multiply_numeric_boolean")(
            "amount", "defaulted"
        ),
        "fee_is_null": transform("is_null")("fee"),
        "term_is_known": transform("isin", values=("long", "short"))("term"),
        "long_flag": transform("null_safe_flag", value="long")("term"),
    }
    return compute_loan_transforms(
        transform_rows(read_table(spark, data_dir, "loans"), GLOBAL_LAYOUT, flags),
        calls,
    )


LOGIC_TRANSFORMS_SQL = """
select loan_id, loan_status = 1 and term = 'long' as defaulted_and_long,
    loan_status = 1 or term = 'long' as defaulted_or_long, loan_status != 1 as not_defaulted,
    amount * (loan_status = 1)::int as defaulted_amount, fee is null as fee_is_null,
    term in ('long', 'short') as term_is_known, if(term = 'long', 1, 0)::double as long_flag
from loans"""
