"""Compute point-in-time features for many cutoff dates at once, without joining each row to each cutoff.

Each parent's rows are aggregated per day and interleaved with its cutoffs, and features are derived from the running
aggregates. A regular parent is processed entirely in the task its rows were shuffled to, which emits only one row per
cutoff. A hot parent is pre-aggregated by day across the cluster before any window function runs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import (
    with_sql_columns,
    literal,
    quote,
    quote_columns,
    select,
)
from loanloom.functions.times import days_since_epoch
from loanloom.logical_types import TIME_INDEX
from loanloom.operators.casts import nullify_non_finite
from loanloom.operators.hot_keys import GroupsBySize, GroupSize
from loanloom.operators.joins import lookup_join
from loanloom.operators.totals import PartialAggregate, with_aggregates
from loanloom.operators.value_counts import ValueCounts
from loanloom.plans.entities import EntitySet
from loanloom.plans.features import Feature, get_input_features
from loanloom.plans.rollup import (
    ANCESTOR_COL,
    Rollup,
    Scope,
    group_by_path,
    with_empty_default,
)
from loanloom.primitives import Call, FrequencyAggregation
from loanloom.primitives.base import Calls, input_columns
from loanloom.primitives.transform_kinds import PercentileTransform
from loanloom.workspace import materialize

# Days since the Unix epoch. A null cutoff maps to a sentinel that sorts before every date.
_DAY_COL = "_day_number"
_MIN_DAY_NUMBER = -(2**31)
_CUTOFF_DAY_COL = "_cutoff_day_number"
# The day a row's values are counted on: its own day, or a later one with no cutoff in between.
_EFFECTIVE_DAY_COL = "_counted_on"
_POSITION_COL = "_position_in_time"
_TIME_COL = "_time_in_days"
_AS_OF_KEYS = [ANCESTOR_COL, _DAY_COL]
_CUMULATIVE_WINDOW = f"order by {_DAY_COL} rows unbounded preceding"


def compute_at_cutoffs(
    entities: EntitySet,
    target: str,
    features: Sequence[Feature],
    cutoffs: DataFrame,
    cutoff_column: str,
    *,
    scope: Scope = "table",
    calendar: DataFrame | None = None,
) -> DataFrame:
    """Add one column per feature to ``cutoffs``, computed from the child rows dated on or before each cutoff.

    ``cutoffs`` must contain the target's key and a date in ``cutoff_column``. An unknown key, null key or null date
    matches no rows. The target's own attributes have no history and are the same at every cutoff.

    Aggregations require a ``running`` form and a direct child with a time index; those that select a row also require
    a child key. Recency is measured from each cutoff. Features that would depend on future rows or on the current
    time raise ``ValueError``.
    """
    rollup = Rollup(entities, scope, None, calendar)
    key = entities[target].key
    transform_features = [feature for feature in features if feature.is_transform]
    required_features = list(
        dict.fromkeys([*features, *get_input_features(transform_features)])
    )
    unsupported = [
        feature.name
        for feature in required_features
        if not _supports_running_aggregation(entities, feature)
    ]
    if unsupported:
        raise ValueError(
            f"{len(unsupported)} feature(s) cannot be computed per cutoff, such as {unsupported[0]}."
        )

    day_expr = f"coalesce(unix_date({quote(cutoff_column)}), {_MIN_DAY_NUMBER})"
    keyed_cutoffs_df = with_sql_columns(
        cutoffs, {ANCESTOR_COL: quote(key), _DAY_COL: day_expr}
    )
    as_of_keys_df = keyed_cutoffs_df.select(*_AS_OF_KEYS).filter(
        f"{ANCESTOR_COL} is not null"
    )

    stored_features = [
        feature for feature in required_features if not feature.primitive
    ]
    attributes_df = select(
        rollup.table(target, stored_features, key),
        [feature.column for feature in stored_features],
        {ANCESTOR_COL: quote(key)},
    )
    features_df = as_of_keys_df.distinct().join(attributes_df, ANCESTOR_COL)
    feature_exprs = {}
    for index, path_features in enumerate(group_by_path(required_features).values()):
        has_rows_col = f"_has_rows{index}"
        first_df, *other_dfs = _aggregate_at_cutoffs(
            rollup, path_features, as_of_keys_df
        )
        for aggregated_df in (
            first_df.withColumn(has_rows_col, F.lit(True)),
            *other_dfs,
        ):
            features_df = features_df.join(aggregated_df, _AS_OF_KEYS, "left")
        feature_exprs |= {
            feature.column: with_empty_default(
                feature, feature.column, f"{has_rows_col} is null"
            )
            for feature in path_features
        }

    result_df = with_sql_columns(
        lookup_join(keyed_cutoffs_df, materialize(features_df), _AS_OF_KEYS, "left"),
        feature_exprs,
    )
    result_df = rollup.transform(result_df, target, transform_features, key)
    return select(
        result_df,
        cutoffs.columns,
        {feature.name: feature.column for feature in features},
    )


def _supports_running_aggregation(entities: EntitySet, feature: Feature) -> bool:
    def is_time_invariant(step: Feature) -> bool:
        uses_current_time = (
            "cutoff" in step.primitive.parameters
            and step.primitive.parameters["cutoff"] is None
        )
        return not (
            uses_current_time
            or step.path
            or isinstance(step.primitive, PercentileTransform)
        )

    if not feature.path:
        return not feature.primitive or (
            is_time_invariant(feature) and not feature.primitive.multi_pass
        )
    derived_inputs = [
        source
        for source in (*feature.inputs, *get_input_features(feature.inputs))
        if source.primitive
    ]
    child = entities[feature.path[0].child]
    is_ordered = child.time_index is not None and (
        child.key is not None or not feature.primitive.needs_key
    )
    return (
        len(feature.path) == 1
        and is_ordered
        and bool(feature.primitive.running)
        and all(map(is_time_invariant, derived_inputs))
    )


def _aggregate_at_cutoffs(
    rollup: Rollup, features: Sequence[Feature], moments: DataFrame
) -> list[DataFrame]:
    """Aggregate along one path for each (ancestor, cutoff day) in ``moments`` that has rows on or before that day.

    Row-based and frequency aggregations are returned as separate DataFrames. Joining their daily aggregates instead
    would shuffle both sides by day, then shuffle the result again by ancestor.
    """
    path, calls = features[0].path, rollup.calls(features)
    child = rollup.entities[path[0].child]
    day_expr = f"unix_date(date({quote(child.time_index)}))"
    helper_exprs = {_TIME_COL: days_since_epoch(quote(child.time_index))}
    if any(call.primitive.needs_key for call in calls.values()):
        helper_exprs[_POSITION_COL] = (
            f"struct({', '.join(quote_columns([child.time_index, child.key]))})"
        )
    deferred_inputs = _get_deferred_inputs(features)
    pre_shuffle_inputs = [
        feature
        for feature in get_input_features(features)
        if feature not in deferred_inputs
    ]
    required_cols = dict.fromkeys(
        [
            ANCESTOR_COL,
            child.time_index,
            *(feature.column for feature in pre_shuffle_inputs),
        ]
    )
    child_df, calls = _centre_inputs(
        select(
            rollup.descendants(path, pre_shuffle_inputs), required_cols, helper_exprs
        ).filter(f"{day_expr} is not null"),
        calls,
    )
    timeline_df = child_df.drop(_TIME_COL).unionByName(
        moments.withColumnRenamed(_DAY_COL, _CUTOFF_DAY_COL), allowMissingColumns=True
    )
    groups = GroupsBySize(timeline_df, [ANCESTOR_COL])

    def prepare_timeline(df: DataFrame, size: GroupSize) -> DataFrame:
        df = with_sql_columns(
            df,
            {
                _DAY_COL: f"coalesce({_CUTOFF_DAY_COL}, {day_expr})",
                "_is_cutoff": f"{_CUTOFF_DAY_COL} is not null",
            },
        )
        df = (
            with_sql_columns(df, {_EFFECTIVE_DAY_COL: _DAY_COL})
            if size == "hot"
            else _assign_to_next_cutoff(df)
        )
        return rollup.transform(df, child.name, deferred_inputs, ANCESTOR_COL)

    frequency_calls = {
        name: call
        for name, call in calls.items()
        if isinstance(call.primitive, FrequencyAggregation)
    }
    row_calls = {
        name: call for name, call in calls.items() if name not in frequency_calls
    }
    aggregated_dfs = []
    if row_calls:
        aggregated_dfs.append(
            groups.apply(
                lambda df, size: _aggregate_from_rows(
                    prepare_timeline(df, size), row_calls
                )
            )
        )
    if frequency_calls:
        aggregated_dfs.append(
            groups.apply(
                lambda df, size: _aggregate_from_value_counts(
                    prepare_timeline(df, size), frequency_calls
                )
            )
        )
    return aggregated_dfs


def _get_deferred_inputs(features: Sequence[Feature]) -> list[Feature]:
    """Return the inputs to compute after the shuffle: plain SQL transforms of the time index that need no centring."""

    def is_time_index_transform(feature: Feature) -> bool:
        is_plain_sql = (
            feature.is_transform
            and not feature.primitive.multi_pass
            and isinstance(feature.primitive.expression, str)
        )
        return is_plain_sql and [source.logical_type for source in feature.inputs] == [
            TIME_INDEX
        ]

    centred_inputs = get_input_features(
        feature for feature in features if feature.primitive.running.centred
    )
    return [
        feature
        for feature in get_input_features(features)
        if is_time_index_transform(feature) and feature not in centred_inputs
    ]


def _assign_to_next_cutoff(timeline_df: DataFrame) -> DataFrame:
    """Assign each row to the first cutoff on or after its day, and drop rows with no such cutoff."""
    lookahead_window = f"partition by {ANCESTOR_COL} order by {_DAY_COL} desc range unbounded preceding"
    return with_sql_columns(
        timeline_df,
        {_EFFECTIVE_DAY_COL: f"min({_CUTOFF_DAY_COL}) over ({lookahead_window})"},
    ).filter(f"{_EFFECTIVE_DAY_COL} is not null")


def _centre_inputs(rows: DataFrame, calls: Calls) -> tuple[DataFrame, Calls]:
    """Add offsets from each ancestor's earliest value, and rewrite the calls that need centring to use them.

    Sums of powers suffer catastrophic cancellation unless centred within the range of the data. The earliest value is
    in range at every cutoff and, unlike the mean, leaks nothing from future rows, not even through rounding.
    """
    centred_calls = {
        name: call for name, call in calls.items() if call.primitive.running.centred
    }
    if not centred_calls:
        return rows, calls
    first_value_aggs = {}
    offset_exprs = {}
    centred_cols = {}
    for index, column in enumerate(
        dict.fromkeys(call.columns[0] for call in centred_calls.values())
    ):
        value_col = quote(column)
        first_col = f"_first{index}"
        offset_col = f"_offset{index}"
        elapsed_col = f"_elapsed{index}"
        first_value_aggs[first_col] = PartialAggregate(
            "min",
            f"nvl2({value_col}, struct({_TIME_COL} as days, {value_col} as value), null)",
        )
        offset_exprs[offset_col] = (
            f"coalesce(double(try_subtract({value_col}, {first_col}.value)), double({value_col}) - {first_col}.value)"
        )
        offset_exprs[elapsed_col] = (
            f"nvl2({value_col}, double({_TIME_COL} - {first_col}.days), null)"
        )
        centred_cols[column] = (offset_col, elapsed_col)
    rows = with_sql_columns(
        with_aggregates(rows, [ANCESTOR_COL], first_value_aggs), offset_exprs
    ).drop(*first_value_aggs)
    return rows, calls | {
        name: call._replace(columns=centred_cols[call.columns[0]][: len(call.columns)])
        for name, call in centred_calls.items()
    }


def _aggregate_from_rows(timeline_df: DataFrame, calls: Calls) -> DataFrame:
    aggregates = {}
    for name, call in calls.items():
        aggregates |= _build_partial_aggregates(
            name, call, *map(quote, call.columns), _POSITION_COL
        )
    return _compute_running_values(timeline_df, aggregates, calls)


def _aggregate_from_value_counts(timeline_df: DataFrame, calls: Calls) -> DataFrame:
    value_counts = ValueCounts(
        with_sql_columns(timeline_df, {_DAY_COL: _EFFECTIVE_DAY_COL}),
        [*_AS_OF_KEYS, "_is_cutoff"],
        input_columns(calls),
    )
    # Cutoff rows are only date markers, so keep one per cutoff after the unpivot.
    counts_df = value_counts.rows.filter("not _is_cutoff or _slot = 0")
    partition_clause = f"partition by {', '.join([ANCESTOR_COL, '_slot', *value_counts.value_columns, '_is_cutoff'])}"
    running_counts_df = with_sql_columns(
        counts_df,
        {"_so_far": f"sum(_count) over ({partition_clause} {_CUMULATIVE_WINDOW})"},
    )
    aggregates = {}
    for name, call in calls.items():
        count_exprs = (
            value_counts.only_for(*call.columns, count_col)
            for count_col in ("_so_far", "_count")
        )
        aggregates |= _build_partial_aggregates(
            name, call, value_counts.value_of(*call.columns), *count_exprs
        )
    return _compute_running_values(running_counts_df, aggregates, calls)


def _compute_running_values(
    timeline_df: DataFrame, call_aggregates: dict[str, PartialAggregate], calls: Calls
) -> DataFrame:
    row_aggregates = {"_rows": PartialAggregate("sum", "1"), **call_aggregates}
    aggregates = {
        name: agg._replace(value=f"if(_is_cutoff, null, {agg.value})")
        for name, agg in row_aggregates.items()
    }
    daily_df = _aggregate_per_day(
        timeline_df, aggregates | {"_is_cutoff": PartialAggregate("max", "_is_cutoff")}
    )

    window = f"over (partition by {ANCESTOR_COL} {_CUMULATIVE_WINDOW})"
    running_df = with_sql_columns(
        daily_df,
        {name: f"{agg.combine}({name}) {window}" for name, agg in aggregates.items()},
    )
    output_exprs = {name: _finalize_sql(name, call) for name, call in calls.items()}
    return nullify_non_finite(
        select(
            running_df.filter("_is_cutoff and _rows > 0"), _AS_OF_KEYS, output_exprs
        ),
        calls,
    )


def _finalize_sql(name: str, call: Call) -> str:
    cutoff_override = call.primitive.parameters.get("cutoff")
    cutoff_expr = (
        f"date_from_unix_date({_DAY_COL})"
        if cutoff_override is None
        else literal(cutoff_override)
    )
    return call.primitive.running.finish.format(
        *_partial_aggregate_names(name, call), cutoff=cutoff_expr
    )


def _partial_aggregate_names(name: str, call: Call) -> list[str]:
    return [f"{name}_{index}" for index in range(len(call.primitive.running.totals))]


def _build_partial_aggregates(
    name: str, call: Call, *arguments: str
) -> dict[str, PartialAggregate]:
    return {
        column: agg._replace(
            value=replace(call.primitive, expression=agg.value).sql(*arguments)
        )
        for column, agg in zip(
            _partial_aggregate_names(name, call), call.primitive.running.totals
        )
    }


def _aggregate_per_day(
    rows: DataFrame, aggregates: dict[str, PartialAggregate]
) -> DataFrame:
    agg_exprs = (
        F.expr(f"{agg.combine}({agg.value}) as {name}")
        for name, agg in aggregates.items()
    )
    return rows.groupBy(*_AS_OF_KEYS).agg(*agg_exprs)
