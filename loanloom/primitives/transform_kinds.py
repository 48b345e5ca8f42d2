"""Transform classes, which differ in the data they require beyond the current row."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_sql_columns, quote, quote_columns
from loanloom.functions.times import days_to_new_year
from loanloom.operators.casts import nullify_non_finite
from loanloom.operators.decay import Decay, with_weighted_moments
from loanloom.operators.holidays import with_holiday, with_holiday_distance
from loanloom.operators.ordered import OrderedRows
from loanloom.operators.ranks import with_percentiles
from loanloom.primitives.base import (
    Calls,
    Layout,
    Primitive,
    group_by_primitive_class,
    ensure_key,
)
from loanloom.workspace import materialize

NEW_YEAR = "New Year's Day"


class Transform(Primitive):
    """A row-level transform. Supports any scalar expression, including pandas UDFs."""

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        """Add one column per call."""
        return df.select(
            "*",
            *(
                call.primitive.column(name, *quote_columns(call.columns))
                for name, call in calls.items()
            ),
        )


@dataclass(frozen=True, eq=False)
class OrderedTransform(Transform):
    """A transform that can read preceding rows. The expression is a function that takes an ``OrderedRows`` first.

    ``gap_only`` means it uses only ``previous_time``, which needs no sort on an ungrouped table ordered by date.
    """

    gap_only: bool = False

    multi_pass = True
    needs_key = True

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        ordered_rows = OrderedRows(
            df, layout.order, layout.group, short=layout.groups_are_whole
        )
        return ordered_rows.with_columns(
            {
                name: primitive.expression(
                    ordered_rows,
                    *map(F.expr, quote_columns(columns)),
                    **primitive.parameters,
                )
                for name, (primitive, columns, _) in calls.items()
            }
        )


class PercentileTransform(Transform):
    """Applies the expression to the input's percentile rank."""

    multi_pass = True
    needs_key = True

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        percentile_cols = {
            f"_percentile{index}": call.columns[0]
            for index, call in enumerate(calls.values())
        }
        ranked_df = with_percentiles(df, percentile_cols, layout.key, layout.group)
        output_cols = (
            call.primitive.column(name, rank_col)
            for rank_col, (name, call) in zip(percentile_cols, calls.items())
        )
        return ranked_df.select("*", *output_cols).drop(*percentile_cols)


class DecayTransform(Transform):
    """Applies the expression to the input's exponentially weighted mean and variance (smoothing factor ``alpha``)."""

    multi_pass = True
    needs_key = True

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        decays = {
            name: Decay(call.columns[0], call.primitive.parameters["alpha"])
            for name, call in calls.items()
        }
        prefixes = {
            decay: f"_decay{index}"
            for index, decay in enumerate(dict.fromkeys(decays.values()))
        }
        moment_cols = {
            decay: (f"{prefix}_mean", f"{prefix}_variance")
            for decay, prefix in prefixes.items()
        }
        decays_by_prefix = {prefix: decay for decay, prefix in prefixes.items()}

        weighted_df = with_weighted_moments(
            df, decays_by_prefix, layout.order, layout.group
        )
        output_cols = (
            call.primitive.column(name, *moment_cols[decays[name]])
            for name, call in calls.items()
        )
        return weighted_df.select("*", *output_cols).drop(
            *(name for pair in moment_cols.values() for name in pair)
        )


class HolidayTransform(Transform):
    """Applies the expression to the date's ``calendar`` entry, a struct of ``name`` and ``is_federal``."""

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        for name, (primitive, (date_col,), _) in calls.items():
            df = with_holiday(df, "_holiday", date_col, _require_calendar(primitive))
            df = df.select("*", primitive.column(name, "_holiday")).drop("_holiday")
        return df


class HolidayDistanceTransform(Transform):
    """Applies the expression to the signed number of days to the nearest ``holiday`` (any federal holiday if unset).

    New Year's Day is computed from the date alone; all other holidays require a ``calendar``.
    """

    @staticmethod
    def compute(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        for name, (primitive, (date_col,), _) in calls.items():
            holiday = primitive.parameters.get("holiday")
            if holiday == NEW_YEAR:
                df = with_sql_columns(
                    df, {"_distance": days_to_new_year(quote(date_col))}
                )
            else:
                holiday_filter = (
                    F.col("is_federal")
                    if holiday is None
                    else F.col("holiday_name") == holiday
                )
                df = with_holiday_distance(
                    df,
                    "_distance",
                    date_col,
                    _require_calendar(primitive).where(holiday_filter),
                )
            df = df.select("*", primitive.column(name, "_distance")).drop("_distance")
        return df


def transform_rows(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
    """Add one column per call, replacing NaN and infinite results with null. Calls of the same class share a shuffle."""
    if not calls:
        return df
    conflicting_cols = calls.keys() & set(df.columns)
    if conflicting_cols:
        raise ValueError(
            f"The table already has a column {', '.join(sorted(conflicting_cols))}."
        )
    calls_by_class = group_by_primitive_class(calls)
    keyed_layout = layout
    if any(cls.needs_key for cls in calls_by_class):
        df, keyed_layout = ensure_key(df, layout)

    # Run transforms that shuffle first, while rows are narrow. Materialize between them, as each rescans its input.
    for index, cls in enumerate(
        sorted(calls_by_class, key=lambda cls: (not cls.multi_pass, cls is Transform))
    ):
        df = cls.compute(
            materialize(df) if index and cls.multi_pass else df,
            keyed_layout,
            calls_by_class[cls],
        )
    return nullify_non_finite(
        df if keyed_layout == layout else df.drop(keyed_layout.key), calls
    )


def _require_calendar(primitive: Primitive) -> DataFrame:
    calendar_df = primitive.parameters["calendar"]
    if calendar_df is None:
        raise ValueError(f"{primitive.name} needs a holiday calendar.")
    return calendar_df
