"""Look up dates in a holiday calendar (``holiday_date``, ``holiday_name``, ``is_federal``).

The calendar is first aggregated to one row per date. The lookup table is bounded by the number of days regardless of
data volume, so it is broadcast to avoid shuffling the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quote, select


def with_holiday(
    df: DataFrame, output_col: str, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Add a struct with the date's holiday ``name`` (the minimum, if several) and ``is_federal`` (true if any is)."""
    holidays_df = calendar.groupBy(F.col("holiday_date").alias("_day")).agg(
        F.min("holiday_name").alias("_name"), F.bool_or("is_federal").alias("_federal")
    )
    joined_df = df.join(
        F.broadcast(holidays_df), F.expr(f"date({quote(date_col)}) = _day"), "left"
    )
    holiday_sql = "struct(_name as name, coalesce(_federal, false) as is_federal)"
    return select(
        joined_df,
        df.columns,
        {output_col: f"if({quote(date_col)} is null, null, {holiday_sql})"},
    )


def with_holiday_distance(
    df: DataFrame, output_col: str, date_col: str, calendar: DataFrame
) -> DataFrame:
    """Add the number of days to the nearest holiday, negative if it is in the past. Ties go to the earlier holiday."""
    holidays_df = calendar.selectExpr(
        "sort_array(collect_set(unix_date(holiday_date))) as days"
    )
    # Compute the date range for which each holiday is the nearest one.
    ranges_df = holidays_df.selectExpr("""inline(transform(days, (day, i) -> struct(
            day as _nearest,
            coalesce(int(floor((get(days, i - 1) + day) / 2)) + 1, day) as first_day,
            coalesce(int(floor((get(days, i + 1) + day) / 2)), day) as last_day)))""")
    lookup_df = ranges_df.selectExpr(
        "_nearest", "explode(sequence(first_day, last_day)) as _day"
    )

    # Clamp the join key so that dates outside the calendar match its first or last holiday.
    epoch_day = F.expr(f"unix_date(date({quote(date_col)}))")
    bounds = holidays_df.selectExpr(
        "struct(array_min(days) as first, array_max(days) as last)"
    ).scalar()
    clamped_df = df.withColumn(
        "_lookup", F.least(F.greatest(epoch_day, bounds["first"]), bounds["last"])
    )
    joined_df = clamped_df.join(
        F.broadcast(lookup_df), F.expr("_lookup = _day"), "left"
    )
    return joined_df.withColumn(
        output_col, F.col("_nearest").cast("bigint") - epoch_day
    ).drop("_lookup", "_day", "_nearest")
