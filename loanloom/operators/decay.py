"""Exponentially weighted mean and variance over full sequences, with no truncation for slow decay rates.

Spark has no window function for a recurrence, so each block is scanned with NumPy. A first pass aggregates sequences
that span multiple blocks into one summary per block. Merging the summaries in order gives each block's initial state.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, Row, StructField, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.sql import quote, quote_columns
from loanloom.operators import decay_scan
from loanloom.operators.blocks import (
    BLOCK_COL,
    IS_UNSEQUENCED_COL,
    RangeBlocks,
    block_window,
)
from loanloom.operators.decay_scan import Moments, scan_moments

cloudpickle.register_pickle_by_value(decay_scan)

_MOMENTS_SCHEMA = "struct<weight: double, mean: double, spread: double, pairs: double, fade: double, idle: bigint>"


class Decay(NamedTuple):
    """Decay settings for ``column``: the value at lag ``i`` has weight ``(1 - alpha) ** i``."""

    column: str
    alpha: float


def with_weighted_moments(
    df: DataFrame,
    series: Mapping[str, Decay],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_mean`` and the unbiased ``<name>_variance`` for each series over an expanding window.

    Null values have zero weight but still count toward the lag. Rows with a null key or time get null results.
    """
    if not all(0 < decay.alpha < 1 for decay in series.values()):
        raise ValueError("alpha must lie strictly between 0 and 1.")
    blocks = RangeBlocks(df, keys, order)
    decays = {f"_input_{name}": 1 - decay.alpha for name, decay in series.items()}
    input_cols = {
        name: F.expr(
            f"if({IS_UNSEQUENCED_COL}, null, {finite_or_null(f'double({quote(decay.column)})')})"
        )
        for name, decay in zip(decays, series.values())
    }
    input_cols["_starts"] = (
        F.row_number().over(block_window(keys).orderBy(*quote_columns(order))) == 1
    )

    def add_inputs_and_sort(partitioned_df: DataFrame) -> DataFrame:
        return partitioned_df.withColumns(input_cols).sortWithinPartitions(
            *quote_columns([*keys, IS_UNSEQUENCED_COL, BLOCK_COL, *order])
        )

    sequence_key = F.when(
        F.col("_starts"), F.to_json(F.struct(IS_UNSEQUENCED_COL, *quote_columns(keys)))
    ).alias("_sequence")
    multi_block_df = add_inputs_and_sort(
        blocks.distribute(only_cut_sequences=True)
    ).select(BLOCK_COL, "_starts", sequence_key, *decays)
    initial_states = _compute_initial_states(
        _collect_block_moments(multi_block_df, decays), list(decays.values())
    )

    output_names = [
        f"{name}_{statistic}" for name in series for statistic in ("mean", "variance")
    ]
    prepared_df = add_inputs_and_sort(blocks.distribute()).select(
        *quote_columns(df.columns), BLOCK_COL, "_starts", sequence_key, *decays
    )
    return _scan_blocks(prepared_df, df.schema, output_names, decays, initial_states)


def _collect_block_moments(df: DataFrame, decays: dict[str, float]) -> list[Row]:
    """Collect moments per sequence and block. Expects only multi-block sequences, so at most two rows per block."""
    schema = StructType.fromDDL(
        f"sequence string, block int, moments array<{_MOMENTS_SCHEMA}>"
    )
    arrow_schema = to_arrow_schema(schema)

    def summarise_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        summaries = []
        for batch in batches:
            boundaries = sorted(
                {
                    0,
                    *np.flatnonzero(batch["_starts"].to_numpy(zero_copy_only=False)),
                    batch.num_rows,
                }
            )
            for start, end in zip(boundaries, boundaries[1:]):
                segment = batch.slice(start, end - start)
                if segment["_starts"][0].as_py():
                    summaries.append(
                        (
                            segment["_sequence"][0].as_py(),
                            segment[BLOCK_COL][0].as_py(),
                            [Moments()] * len(decays),
                        )
                    )
                moments = summaries[-1][2]
                for index, (name, decay) in enumerate(decays.items()):
                    values = segment[name].to_numpy(zero_copy_only=False)
                    moments[index] = scan_moments(
                        values, np.zeros(len(values), bool), moments[index], decay
                    )[2]
        for sequence_key, block, moments in summaries:
            record = {
                "sequence": sequence_key,
                "block": block,
                "moments": [state._asdict() for state in moments],
            }
            yield pa.RecordBatch.from_pylist([record], arrow_schema)

    return df.mapInArrow(summarise_block, schema).collect()


def _compute_initial_states(
    summaries: list[Row], decays: list[float]
) -> dict[int, tuple[str, list[Moments]]]:
    """Map each block that continues a sequence to the sequence key and its moments over the preceding blocks."""
    initial_states, cumulative_moments = {}, {}
    for sequence_key, block, moments in sorted(
        summaries, key=lambda summary: summary.block
    ):
        moments = [Moments(*row) for row in moments]
        if sequence_key in cumulative_moments:
            initial_states[block] = (sequence_key, cumulative_moments[sequence_key])
            moments = [
                previous.then(current, decay)
                for previous, current, decay in zip(
                    cumulative_moments[sequence_key], moments, decays
                )
            ]
        cumulative_moments[sequence_key] = moments
    return initial_states


def _scan_blocks(
    df: DataFrame,
    passthrough_schema: StructType,
    output_names: list[str],
    decays: dict[str, float],
    initial_states: dict[int, tuple[str, list[Moments]]],
) -> DataFrame:
    """Compute running moments in each block, resuming multi-block sequences from ``initial_states``."""
    passthrough_names = passthrough_schema.fieldNames()

    def scan_segment(
        segment: pa.RecordBatch, state: list[Moments], resume: bool
    ) -> pa.RecordBatch:
        is_start = segment["_starts"].to_numpy(zero_copy_only=False, writable=True)
        is_start[:1] &= not resume
        results = []
        for index, (name, decay) in enumerate(decays.items()):
            mean, variance, state[index] = scan_moments(
                segment[name].to_numpy(zero_copy_only=False),
                is_start,
                state[index],
                decay,
            )
            results += [
                pa.array(mean, from_pandas=True),
                pa.array(variance, from_pandas=True),
            ]
        return pa.RecordBatch.from_arrays(
            [*segment.columns[: len(passthrough_names)], *results],
            [*passthrough_names, *output_names],
        )

    def scan_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = [Moments()] * len(decays)
        for batch in batches:
            sequence_key, initial_state = initial_states.get(
                batch[BLOCK_COL][0].as_py(), ("", None)
            )
            resume_index = batch["_sequence"].index(sequence_key).as_py()
            if resume_index < 0:
                yield scan_segment(batch, state, resume=False)
            else:
                yield scan_segment(batch.slice(0, resume_index), state, resume=False)
                state = list(initial_state)
                yield scan_segment(batch.slice(resume_index), state, resume=True)

    schema = StructType(
        [
            *passthrough_schema.fields,
            *(StructField(name, DoubleType()) for name in output_names),
        ]
    )
    return df.mapInArrow(scan_block, schema)
