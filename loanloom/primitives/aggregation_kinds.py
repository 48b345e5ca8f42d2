"""Aggregation primitive classes and their execution strategies.

Statistics such as the mode or median are usually computed by collecting a group's values in memory. Each class here
instead adds helper columns (value counts, ranks or comparisons with group totals) so that a standard Spark aggregate
can compute the result.

Non-skewed groups use window functions, or are collected in memory if known to be small, so all classes share one
shuffle and one aggregation. For hot keys, counts, ranks and totals are distributed, so they scale to any group size.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.deviations import DeviationSql
from loanloom.functions.sql import with_sql_columns, quote, quote_columns
from loanloom.operators.casts import nullify_non_finite
from loanloom.operators.hot_keys import GroupsBySize, GroupSize, HotKeys
from loanloom.operators.ordered import OrderedRows
from loanloom.operators.totals import PartialAggregate
from loanloom.operators.value_counts import ValueCounts
from loanloom.primitives.array_forms import ArrayForm, has_array_forms, reduce_arrays
from loanloom.primitives.base import (
    Call,
    Calls,
    Layout,
    Primitive,
    group_by_primitive_class,
    ensure_key,
    input_columns,
)
from loanloom.primitives.transform_kinds import transform_rows

# A DataFrame with any helper columns added, and the aggregate expression for each call.
_MarkedRows = tuple[DataFrame, list[Column]]


class Running(NamedTuple):
    """An aggregation expressed as daily cumulative ``totals`` and final SQL that refers to them as ``{0}``, ``{1}``...

    The totals take the same arguments as the aggregation's expression. ``finish`` may also reference ``{cutoff}``.
    If ``centred``, they instead get values minus the group's earliest value, and times as days since that value.
    """

    totals: tuple[PartialAggregate, ...]
    finish: str = "{0}"
    centred: bool = False


@dataclass(frozen=True, eq=False)
class Aggregation(Primitive):
    """Reduces the rows of a group with an aggregate expression over the input columns.

    ``empty`` is the default for a parent with no child rows. ``prepare`` optionally runs first on each group in time
    order: it takes an ``OrderedRows`` and the inputs, and its result becomes the expression's only input. A
    ``running`` form allows evaluating the aggregation at many cutoffs at once. ``gathered`` is a faster, plain
    aggregate of the inputs that holds a group in memory; it replaces the expression when all groups are small.
    ``array_form`` replaces the expression for non-skewed groups when many features are requested.
    """

    empty: object = None
    prepare: Callable[..., Column] | None = None
    running: Running | None = None
    gathered: str | None = None
    array_form: ArrayForm | None = None

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        """Return ``df`` with any helper columns, and the aggregate expressions. Must not add or remove rows."""
        return df, [
            call.primitive.column(name, *quote_columns(call.columns))
            for name, call in calls.items()
        ]


class PositionAggregation(Aggregation):
    """Selects one row per group and returns its input value.

    The expression aggregates (row, position), where position is the time sort key, or null if the time is null.
    ``row`` is a struct of all the primitive's inputs, so the row is found once however many columns are read from it.
    """

    needs_key = True

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        order_cols = quote_columns(layout.order)
        helper_exprs = {
            "_row": f"struct({', '.join(quote_columns(input_columns(calls)))})",
            "_position": f"if({order_cols[0]} is null, null, struct({', '.join(order_cols)}))",
        }
        agg_exprs = [
            call.primitive.column(name, *helper_exprs)[call.columns[0]].alias(name)
            for name, call in calls.items()
        ]
        return with_sql_columns(df, helper_exprs), agg_exprs


class ShiftedAggregation(Aggregation):
    """Aggregates each value's offset from the group minimum, as a double.

    This keeps measures of spread numerically stable when the values are large relative to their differences.
    """

    multi_pass = True

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        shifted_cols = {
            name: f"_shifted{index}" for index, name in enumerate(input_columns(calls))
        }
        df = _with_group_aggregates(
            df,
            layout,
            {
                alias: PartialAggregate("min", quote(name))
                for name, alias in shifted_cols.items()
            },
        )
        offset_template = "coalesce(double(try_subtract({0}, {1})), double({0}) - {1})"
        df = with_sql_columns(
            df,
            {
                alias: offset_template.format(quote(name), alias)
                for name, alias in shifted_cols.items()
            },
        )
        return df, [
            call.primitive.column(name, shifted_cols[call.columns[0]])
            for name, call in calls.items()
        ]


class DeviationAggregation(Aggregation):
    """Aggregates (side, within), both of which are null for a null input.

    ``side`` is 1, 0 or -1 for a value above, equal to or below the group mean. ``within`` is true if the value is at
    most ``deviations`` (a parameter, default 1) population standard deviations from the mean.
    """

    multi_pass = True

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        dtypes = dict(df.dtypes)
        columns = input_columns(calls)
        deviation_sql = {
            name: DeviationSql(quote(name), dtypes[name], f"_in{index}")
            for index, name in enumerate(columns)
        }
        sums = {
            name: PartialAggregate("sum", term)
            for deviation in deviation_sql.values()
            for name, term in deviation.sums.items()
        }

        alias_by_expr: dict[str, str] = {}
        agg_exprs = []
        for name, (primitive, (column,), _) in calls.items():
            arguments = (
                deviation_sql[column].side,
                deviation_sql[column].is_within(
                    primitive.parameters.get("deviations", 1)
                ),
            )
            agg_exprs.append(
                primitive.column(
                    name,
                    *(
                        alias_by_expr.setdefault(sql, f"_mark{len(alias_by_expr)}")
                        for sql in arguments
                    ),
                )
            )
        return (
            with_sql_columns(
                _with_group_aggregates(df, layout, sums),
                {name: sql for sql, name in alias_by_expr.items()},
            ),
            agg_exprs,
        )


class _SortingAggregation(Aggregation):
    """Base for aggregations that sort each group. Hot keys need a separate path to avoid overloading a single task."""

    multi_pass = True

    @staticmethod
    def reduce_hot(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        """Aggregate hot-key groups, returning one row per group and one column per call."""
        raise NotImplementedError


class FrequencyAggregation(_SortingAggregation):
    """Aggregates (value, count) over the group's distinct values, including null.

    Both arguments are null on rows the expression must ignore. The totals of a running form receive a value once per
    date interval in which it occurs, with its cumulative count and, as a third argument, its count in that interval.
    """

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        df, helper_cols = _mark_distinct(df, layout, calls, "_frequency")
        return df, [
            call.primitive.column(name, *helper_cols[call.columns[0]])
            for name, call in calls.items()
        ]

    @staticmethod
    def reduce_hot(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        counts = ValueCounts(df, layout.group, input_columns(calls))
        agg_exprs = [
            primitive.column(
                name, counts.value_of(column), counts.only_for(column, "_count")
            )
            for name, (primitive, (column,), _) in calls.items()
        ]
        return _aggregate_per_group(counts.rows, layout, agg_exprs)


class CommonValuesAggregation(_SortingAggregation):
    """Produces ``n`` columns, each aggregating the value at that frequency rank. Ties go to the smaller value."""

    @property
    def parts(self) -> int:
        return self.parameters["n"]

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        df, helper_cols = _mark_distinct(df, layout, calls, "_common")
        rank_exprs = {
            f"{value}_place": f"row_number() over ({_partition_by_sql(layout)} order by {value} is null, {count} desc, {value})"
            for value, count in helper_cols.values()
        }
        agg_exprs = [
            primitive.column(
                name,
                f"if({helper_cols[column][0]}_place = {part + 1}, {helper_cols[column][0]}, null)",
            )
            for name, (primitive, (column,), part) in calls.items()
        ]
        return with_sql_columns(df, rank_exprs), agg_exprs

    @staticmethod
    def reduce_hot(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        counts = ValueCounts(df, layout.group, input_columns(calls))
        is_null = " and ".join(f"{name} is null" for name in counts.value_columns)
        window = f"{_partition_by_sql(layout)}, _slot order by {is_null}, _count desc, {', '.join(counts.value_columns)}"
        top_n = max(call.part for call in calls.values()) + 1
        # Spark applies the row_number() limit in each task before the shuffle, so no task receives a whole group.
        top_values_df = with_sql_columns(
            counts.rows, {"_place": f"row_number() over ({window})"}
        ).filter(f"_place <= {top_n}")
        agg_exprs = [
            primitive.column(
                name, f"if(_place = {part + 1}, {counts.value_of(column)}, null)"
            )
            for name, (primitive, (column,), part) in calls.items()
        ]
        return _aggregate_per_group(top_values_df, layout, agg_exprs)


class RankedAggregation(_SortingAggregation):
    """Aggregates (value, rank, count): each value, its 1-based ascending rank, and the group's non-null count.

    Ties get consecutive ranks. All three arguments are null on rows the expression must ignore.
    """

    @staticmethod
    def mark(df: DataFrame, layout: Layout, calls: Calls) -> _MarkedRows:
        arguments = {
            name: (quote(name), f"_rank{index}", f"_size{index}")
            for index, name in enumerate(input_columns(calls))
        }
        helper_exprs = {}
        for value, rank_col, count_col in arguments.values():
            window = f"{_partition_by_sql(layout)} order by {value} rows between unbounded preceding and"
            helper_exprs[rank_col] = (
                f"if({value} is null, null, count({value}) over ({window} current row))"
            )
            helper_exprs[count_col] = (
                f"if({value} is null, null, count({value}) over ({window} unbounded following))"
            )
        agg_exprs = [
            call.primitive.column(name, *arguments[call.columns[0]])
            for name, call in calls.items()
        ]
        return with_sql_columns(df, helper_exprs), agg_exprs

    @staticmethod
    def reduce_hot(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
        df, layout = ensure_key(df, layout)
        input_cols = input_columns(calls)
        stacked_df = df.selectExpr(
            *quote_columns([*layout.group, layout.key]),
            f"posexplode(array({', '.join(quote_columns(input_cols))})) as (_slot, _value)",
        )
        ordered_rows = OrderedRows(
            stacked_df, order=["_value", layout.key], keys=[*layout.group, "_slot"]
        )
        ranked_df = ordered_rows.with_columns(
            {"_rank": ordered_rows.position(), "_count": ordered_rows.length()}
        )

        def build_arguments(column: str) -> list[str]:
            return [
                f"if(_slot = {input_cols.index(column)}, {name}, null)"
                for name in ("_value", "_rank", "_count")
            ]

        agg_exprs = [
            call.primitive.column(name, *build_arguments(*call.columns))
            for name, call in calls.items()
        ]
        return _aggregate_per_group(ranked_df, layout, agg_exprs)


def aggregate_rows(
    df: DataFrame,
    layout: Layout,
    calls: Calls,
    transforms: Calls | None = None,
    hot_keys: HotKeys | None = None,
    in_arrays: bool = False,
) -> DataFrame:
    """Return one row per non-null group key and one column per call. NaN and infinite results become null.

    ``transforms`` add extra input columns. They are evaluated within each group and share the aggregation's shuffle.
    Passing precomputed ``hot_keys`` saves a scan. ``in_arrays`` uses the calls' array forms where possible; these are
    faster for many calls but require inputs without NaN.
    """
    transforms = transforms or {}
    all_calls = {**transforms, **calls}
    df = df.filter(
        " and ".join(f"{name} is not null" for name in quote_columns(layout.group))
    )
    if any(
        call.primitive.needs_key for call in all_calls.values()
    ) or _calls_with_prepare_step(calls):
        df, layout = ensure_key(df, layout)

    def aggregate(subset_df: DataFrame, size: GroupSize | None) -> DataFrame:
        sized_layout = replace(layout, group_size=size)
        subset_df = transform_rows(subset_df, sized_layout, transforms)
        if in_arrays and has_array_forms(subset_df, sized_layout, calls.values()):
            return reduce_arrays(subset_df, sized_layout, calls)
        return nullify_non_finite(_aggregate(subset_df, sized_layout, calls), calls)

    if layout.group_size or is_single_pass(all_calls):
        return aggregate(df, layout.group_size)
    required_cols = {*layout.group, *layout.order, *input_columns(all_calls)}
    pruned_df = df.select(
        *quote_columns(name for name in df.columns if name in required_cols)
    )
    return GroupsBySize(pruned_df, layout.group, hot_keys).apply(aggregate)


def is_single_pass(calls: Calls) -> bool:
    """Return whether ``aggregate_rows`` can compute these transforms and aggregations in one pass over its input."""
    return not any(
        call.primitive.multi_pass for call in calls.values()
    ) and not _calls_with_prepare_step(calls)


def _aggregate(df: DataFrame, layout: Layout, calls: Calls) -> DataFrame:
    if _calls_with_prepare_step(calls):
        df, calls = _prepare(df, layout, calls)
    calls_by_class = group_by_primitive_class(
        {name: _to_collect_call(call) for name, call in calls.items()}
        if layout.group_size == "small"
        else calls
    )
    marked_df, agg_exprs, agg_dfs = df, [], []
    # Run sort-based aggregations first, before other helper columns widen the rows.
    for agg_class in sorted(
        calls_by_class, key=lambda cls: not issubclass(cls, _SortingAggregation)
    ):
        if layout.group_size == "hot" and issubclass(agg_class, _SortingAggregation):
            agg_dfs.append(agg_class.reduce_hot(df, layout, calls_by_class[agg_class]))
        else:
            marked_df, class_exprs = agg_class.mark(
                marked_df, layout, calls_by_class[agg_class]
            )
            agg_exprs += class_exprs
    if agg_exprs:
        agg_dfs.append(_aggregate_per_group(marked_df, layout, agg_exprs))
    joined_df = reduce(
        lambda left, right: left.join(right, list(layout.group)), agg_dfs
    )
    return joined_df.selectExpr(*quote_columns([*layout.group, *calls]))


def _to_collect_call(call: Call) -> Call:
    spec = call.primitive
    if not spec.gathered:
        return call
    return call._replace(
        primitive=Aggregation(
            spec.name, spec.inputs, spec.output, spec.gathered, spec.parameters
        )
    )


def _calls_with_prepare_step(calls: Calls) -> Calls:
    return {
        name: call
        for name, call in calls.items()
        if getattr(call.primitive, "prepare", None)
    }


def _prepare(df: DataFrame, layout: Layout, calls: Calls) -> tuple[DataFrame, Calls]:
    """Run the calls' ``prepare`` steps and rewrite those calls to read the prepared columns."""
    ordered_rows = OrderedRows(
        df, layout.order, layout.group, short=layout.groups_are_whole
    )
    prepared_cols, updated_calls = {}, dict(calls)
    for name, call in _calls_with_prepare_step(calls).items():
        column = f"_prepared{len(prepared_cols)}"
        prepared_cols[column] = call.primitive.prepare(
            ordered_rows, *map(F.expr, quote_columns(call.columns))
        )
        updated_calls[name] = call._replace(columns=(column,))
    return ordered_rows.with_columns(prepared_cols), updated_calls


def _aggregate_per_group(
    df: DataFrame, layout: Layout, agg_exprs: list[Column]
) -> DataFrame:
    return df.groupBy(*quote_columns(layout.group)).agg(*agg_exprs)


def _partition_by_sql(layout: Layout) -> str:
    return f"partition by {', '.join(quote_columns(layout.group))}"


def _with_group_aggregates(
    df: DataFrame, layout: Layout, partial_aggs: Mapping[str, PartialAggregate]
) -> DataFrame:
    agg_exprs = {
        name: f"{agg.combine}({agg.value})" for name, agg in partial_aggs.items()
    }
    if layout.groups_are_whole:
        return with_sql_columns(
            df,
            {
                name: f"{sql} over ({_partition_by_sql(layout)})"
                for name, sql in agg_exprs.items()
            },
        )
    # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
    agg_df = _aggregate_per_group(
        df, layout, [F.expr(f"{sql} as {name}") for name, sql in agg_exprs.items()]
    )
    return df.join(F.broadcast(agg_df), list(layout.group))


def _mark_distinct(
    df: DataFrame, layout: Layout, calls: Calls, prefix: str
) -> tuple[DataFrame, dict[str, tuple[str, str]]]:
    """Add value and count columns for each input, populated on one row per distinct value in each group."""
    helper_cols = {
        name: (f"{prefix}{index}", f"{prefix}{index}_count")
        for index, name in enumerate(input_columns(calls))
    }
    count_exprs, value_exprs = {}, {}
    for name, (value_col, count_col) in helper_cols.items():
        value_window = (
            f"{_partition_by_sql(layout)}, {quote(name)} order by {quote(name)}"
        )
        unbounded_window = (
            f"{value_window} rows between unbounded preceding and unbounded following"
        )
        count_exprs[count_col] = (
            f"if(row_number() over ({value_window}) = 1, count(*) over ({unbounded_window}), null)"
        )
        value_exprs[value_col] = f"if({count_col} is null, null, {quote(name)})"
    return with_sql_columns(with_sql_columns(df, count_exprs), value_exprs), helper_cols
