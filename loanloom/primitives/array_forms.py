"""Vectorized implementations of the built-in aggregations, for requests with many features.

In SQL, each ranked or counted column requires sorting entire rows, so the cost is quadratic in the number of
columns. Here Spark shuffles and sorts the rows once, and each task aggregates them column by column.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from datetime import date
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import quote, quote_columns
from loanloom.functions.times import SECONDS_PER_DAY
from loanloom.operators.grouped_values import GroupedValues, align_batches_to_groups
from loanloom.primitives.base import Call, Layout

_NUMBERS = (*INTEGER_TYPES, "double")
_DATES = ("date",)
_FLAGS = ("boolean",)
_CATEGORICAL_TYPES = (*INTEGER_TYPES, "string")
_DISCRETE_TYPES = (*_CATEGORICAL_TYPES, *_DATES, *_FLAGS)
_SUPPORTED_TYPES = (*_DISCRETE_TYPES, "double")


class ArrayForm(NamedTuple):
    """A vectorized aggregation. ``reduce`` takes one ``GroupedValues`` per input, plus the parameters by keyword.

    ``types`` lists the supported Spark types for each input. If ``output`` is ``None``, the first input's type is used.
    ``timed`` passes the time column as an extra input, and ``with_part`` passes the index of the requested output.
    """

    types: tuple[tuple[str, ...], ...]
    output: str | None
    reduce: Callable[..., np.ndarray | pa.Array]
    timed: bool = False
    with_part: bool = False


def has_array_forms(df: DataFrame, layout: Layout, calls: Iterable[Call]) -> bool:
    """Return whether ``reduce_arrays`` supports all of the given calls."""
    dtypes = dict(df.dtypes)

    def is_supported(call: Call) -> bool:
        form = call.primitive.array_form
        has_supported_params = all(
            type(value) in (int, date) for value in call.primitive.parameters.values()
        )
        return (
            bool(form)
            and has_supported_params
            and all(
                dtypes[name] in allowed
                for name, allowed in zip(call.columns, form.types)
            )
        )

    if not layout.groups_are_whole or len(layout.group) != 1 or not layout.key:
        return False
    return all(
        dtypes[name] in _DISCRETE_TYPES for name in (*layout.group, layout.order[0])
    ) and all(map(is_supported, calls))


def reduce_arrays(
    df: DataFrame, layout: Layout, output_calls: Mapping[str, Call | list[Call]]
) -> DataFrame:
    """Aggregate to one row per group. Inputs must not contain NaN.

    A single call produces a scalar column, and a list of calls with the same output type produces an array column.
    """
    dtypes, [group_key], time_col = dict(df.dtypes), layout.group, layout.order[0]
    scalar_cols = {
        name for name, calls in output_calls.items() if isinstance(calls, Call)
    }
    call_lists = {
        name: [calls] if name in scalar_cols else calls
        for name, calls in output_calls.items()
    }
    steps = []
    schema = [f"{quote(group_key)} {dtypes[group_key]}"]
    for name, calls in call_lists.items():
        output = calls[0].primitive.array_form.output or dtypes[calls[0].columns[0]]
        schema.append(
            f"{quote(name)} {output if name in scalar_cols else f'array<{output}>'}"
        )
        for index, (primitive, columns, part) in enumerate(calls):
            form = primitive.array_form
            parameters = (
                {"part": part} if form.with_part else dict(primitive.parameters)
            )
            steps.append(
                (
                    (*columns, time_col) if form.timed else columns,
                    name,
                    index,
                    form.reduce,
                    parameters,
                )
            )
    # Run calls on the same column consecutively so they reuse its cached sort order and counts.
    steps.sort(key=lambda step: step[0])
    input_cols = list(
        dict.fromkeys(
            [group_key, *(column for columns, *_ in steps for column in columns)]
        )
    )
    array_lengths = {name: len(calls) for name, calls in call_lists.items()}

    def reduce_batch(
        batch: pa.RecordBatch, group_offsets: np.ndarray
    ) -> pa.RecordBatch:
        get_grouped_values = lru_cache(4)(
            lambda column: GroupedValues(batch[column], group_offsets)
        )
        results = {name: [None] * length for name, length in array_lengths.items()}
        with np.errstate(all="ignore"):
            for columns, name, index, reducer, parameters in steps:
                results[name][index] = reducer(
                    *map(get_grouped_values, columns), **parameters
                )
        arrays = {name: _zip_columns(columns) for name, columns in results.items()}
        outputs = {
            name: array.values if name in scalar_cols else array
            for name, array in arrays.items()
        }
        return pa.record_batch(
            {group_key: batch[group_key].take(group_offsets), **outputs}
        )

    def reduce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            reduce_batch(batch, group_offsets)
            for batch, group_offsets in align_batches_to_groups(batches, group_key)
        )

    sorted_df = df.sortWithinPartitions(
        *quote_columns([group_key, *layout.order])
    ).select(*quote_columns(input_cols))
    return sorted_df.mapInArrow(reduce_batches, ", ".join(schema))


def _zip_columns(columns: Sequence[np.ndarray | pa.Array]) -> pa.Array:
    """Zip the columns into one list per row, replacing NaN and infinite values with null."""
    values = pa.concat_arrays(
        [
            column if isinstance(column, pa.Array) else pa.array(column)
            for column in columns
        ]
    )
    if pa.types.is_floating(values.type):
        values = pc.if_else(pc.is_finite(values), values, pa.scalar(None, values.type))
    if len(columns) > 1:
        values = values.take(np.arange(len(values)).reshape(len(columns), -1).T.ravel())
    return pa.ListArray.from_arrays(
        np.arange(0, len(values) + 1, len(columns), dtype=np.int32), values
    )


def _skew(x: GroupedValues) -> np.ndarray:
    n, (sum_squares, sum_cubes) = x.count, x.moments
    skew = (
        np.sqrt(n)
        * sum_cubes
        / np.sqrt(sum_squares * sum_squares * sum_squares)
        * np.sqrt(n * (n - 1.0))
        / (n - 2)
    )
    return np.where(n < 3, np.nan, np.where(x.total(x.shifted) == 0, 0.0, skew))


def _entropy(x: GroupedValues) -> np.ndarray:
    entropy = (
        np.log(x.sizes)
        - x.frequency_total(x.frequencies * np.log(x.frequencies)) / x.sizes
    )
    return np.where(x.frequency_total() == 1, 0.0, entropy)


def _fraction_equal(x: GroupedValues, value: object) -> np.ndarray:
    return (
        x.count_if(
            np.asarray(
                pc.equal(x.column.cast(pa.string()), str(value)).fill_null(False)
            )
        )
        / x.sizes
    )


def _trend(x: GroupedValues, time: GroupedValues) -> np.ndarray:
    points = GroupedValues(pa.array(x.values, mask=~(x.valid & time.valid)), x.starts)
    days = points.centred(time.values)
    values = points.centred(points.values)
    reference_values = np.zeros(len(x.starts), x.values.dtype)
    reference_values[x.groups[points.valid]] = x.values[points.valid]
    sum_products = np.where(
        points.count_if(x.values != reference_values[x.groups]),
        points.total(days * values),
        0.0,
    )
    return np.where(points.count < 3, np.nan, sum_products / points.total(days * days))


def _first_or_last_by_time(
    x: GroupedValues, time: GroupedValues, offset_from_end: np.ndarray | int
) -> pa.Array:
    """Return the value at an offset from the end of each group, since rows with a null time sort first."""
    return x.column.take(
        pa.array(x.starts + x.sizes - offset_from_end, mask=time.count == 0)
    )


def _seconds_until(epoch_days: np.ndarray, cutoff: date) -> np.ndarray:
    return ((cutoff - date(1970, 1, 1)).days - epoch_days) * SECONDS_PER_DAY


def _build_array_forms(
    input_types: tuple[str, ...], output: str | None, **reducers: Callable
) -> dict[str, ArrayForm]:
    return {
        name: ArrayForm((input_types,), output, reducer)
        for name, reducer in reducers.items()
    }


# Vectorized min_by: the value of the first input on the row with the smallest key.
MIN_BY_KEY = ArrayForm(
    (_SUPPORTED_TYPES, tuple(INTEGER_TYPES)),
    None,
    lambda x, key: x.column.take(key.ranked(0)),
)

ARRAY_FORMS = {
    "count": ArrayForm((), "bigint", lambda time: time.sizes, timed=True),
    "first": ArrayForm(
        (_SUPPORTED_TYPES,),
        None,
        lambda x, time: _first_or_last_by_time(x, time, time.count),
        timed=True,
    ),
    "last": ArrayForm(
        (_SUPPORTED_TYPES,),
        None,
        lambda x, time: _first_or_last_by_time(x, time, 1),
        timed=True,
    ),
    "trend": ArrayForm((_NUMBERS, _DATES), "double", _trend),
    "n_most_common": ArrayForm(
        (_DISCRETE_TYPES,), None, lambda x, part: x.common(part), with_part=True
    ),
    **_build_array_forms(_SUPPORTED_TYPES, "bigint", count_non_null=lambda x: x.count),
    **_build_array_forms(("bigint", "double"), None, sum=GroupedValues.sum),
    **_build_array_forms(
        (*_NUMBERS, *_DATES),
        None,
        **dict.fromkeys(("min", "min_date"), lambda x: x.column.take(x.ranked(0))),
    ),
    **_build_array_forms(
        (*_NUMBERS, *_DATES),
        None,
        **dict.fromkeys(
            ("max", "max_date"), lambda x: x.column.take(x.ranked(x.count - 1))
        ),
    ),
    **_build_array_forms(
        _NUMBERS,
        "double",
        mean=lambda x: x.total(x.values) / x.count,
        var_pop=lambda x: x.moments[0] / x.count,
        std=lambda x: np.sqrt(x.moments[0] / np.maximum(x.count - 1, 0)),
        skew=_skew,
        median=lambda x: (x.at_rank((x.count - 1) // 2) + x.at_rank(x.count // 2)) / 2,
    ),
    **_build_array_forms(
        _NUMBERS,
        "bigint",
        count_greater_than=lambda x, threshold: x.count_if(x.values > threshold),
        count_less_than=lambda x, threshold: x.count_if(x.values < threshold),
        count_inside_range=lambda x, lower, upper: x.count_if(
            (x.values >= lower) & (x.values <= upper)
        ),
        count_outside_range=lambda x, lower, upper: x.count_if(
            (x.values < lower) | (x.values > upper)
        ),
        count_above_mean=lambda x: x.count_if(x.deviations()[0] > 0),
        count_below_mean=lambda x: x.count_if(x.deviations()[0] < 0),
        count_inside_nth_std=lambda x, deviations: x.count_if(
            x.deviations(deviations)[1]
        ),
        count_outside_nth_std=lambda x, deviations: x.count_if(
            ~x.deviations(deviations)[1]
        ),
    ),
    **_build_array_forms(
        _FLAGS, "double", percent_true=lambda x: x.total(x.values) / x.sizes
    ),
    **_build_array_forms(
        _FLAGS, "bigint", num_true=lambda x: x.count_if(x.values == 1)
    ),
    **_build_array_forms(
        _FLAGS,
        "boolean",
        any=lambda x: x.total(x.values) > 0,
        all=lambda x: x.total(x.values) == x.count,
    ),
    **_build_array_forms(
        _DISCRETE_TYPES,
        "bigint",
        num_unique=lambda x: x.frequency_total() - (x.count < x.sizes),
    ),
    **_build_array_forms(_DISCRETE_TYPES, None, mode=lambda x: x.common(0)),
    **_build_array_forms(_DISCRETE_TYPES, "double", entropy=_entropy),
    **_build_array_forms(_CATEGORICAL_TYPES, "double", share_equal=_fraction_equal),
    **_build_array_forms(
        _DATES,
        "double",
        time_since_first=lambda x, cutoff: _seconds_until(x.at_rank(0), cutoff),
        time_since_last=lambda x, cutoff: _seconds_until(
            x.at_rank(x.count - 1), cutoff
        ),
        avg_time_between=lambda x: (x.at_rank(x.count - 1) - x.at_rank(0))
        * SECONDS_PER_DAY
        / (x.count - 1),
    ),
}
