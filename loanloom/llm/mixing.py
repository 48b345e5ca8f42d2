"""Mix sources according to a curriculum of target weights that change during training.

Training runs from position 0 to 1. A source's *schedule* gives its weight at evenly spaced positions, with linear
interpolation. The schedule's integral determines how many words the source contributes, and its running integral is the
cumulative demand for them. Each epoch repeats the source's documents in a seeded shuffle order, and every copy is
placed where the cumulative demand reaches its midpoint. Sorting by that position gives the training order.

Planning uses a narrow projection and never collects the sources to the driver, so their number is not limited.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_columns_evaluated_once, literal
from loanloom.llm.documents import (
    TEXT,
    document_key,
    with_document_key,
    split_on_whitespace,
    unpack_row,
    deduplicate_by_document_key,
)
from loanloom.llm.shuffled_order import with_exclusive_prefix_sum
from loanloom.operators.joins import lookup_join
from loanloom.operators.ordered import with_row_number
from loanloom.workspace import materialize

# Wrap the source in a struct to get a null-safe join and grouping key.
_SOURCE_KEY_SQL = "struct(string(source) as name) as origin"


def plan_curriculum(
    docs: DataFrame,
    schedules: DataFrame,
    budget: float = 1.0,
    max_epochs: float = 2.0,
    seed: int = 0,
) -> DataFrame:
    """Plan how often and when each row of ``docs`` (``doc_id``, ``text``, ``source``) is used in training.

    ``schedules`` has one row per ``source`` with its ``weights``, a non-empty array of non-negative numbers. A total
    of ``budget`` times the corpus word count is allocated to the sources by mean weight. Each target is capped at
    ``max_epochs`` times its source's size, and the excess is redistributed. Documents are sampled whole, so a source
    misses its target by at most half a document. The plan depends on the seed and the rows, not on partitioning.

    Returns one row per input row, with ``document``, ``doc_id``, ``source``, ``size`` (words), ``source_size``,
    ``target``, ``taken`` (words, including repeats) and ``positions`` (one per copy). Null is a valid source. A source
    with no schedule or no words contributes nothing. Null and empty texts have size 0 and are sampled with their
    neighbours in shuffle order. Duplicate rows count separately, empty input gives empty output, and other columns are
    ignored.
    """
    if not (0 <= budget < math.inf and 0 < max_epochs < math.inf):
        raise ValueError(
            "budget must not be negative, max_epochs must be positive, and both must be finite."
        )
    word_count = F.expr(f"bigint(size(array_remove({split_on_whitespace(TEXT)}, '')))")
    doc_sizes = materialize(
        docs.select(
            document_key("source"), F.expr(_SOURCE_KEY_SQL), word_count.alias("size")
        )
    )
    source_sizes = doc_sizes.groupBy("origin").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("source_rows")
    )
    sources = materialize(
        source_sizes.join(_integrate_schedules(schedules), "origin", "left").fillna(
            {"weight": 0.0}
        )
    )

    candidates = lookup_join(
        doc_sizes, _with_targets(sources, budget, max_epochs), ["origin"]
    )
    candidates = candidates.withColumn("draw", F.xxhash64(F.lit(seed), "document"))
    candidates = with_exclusive_prefix_sum(
        candidates, "origin", f"source_rows / {max(doc_sizes.count(), 1)}", "size"
    )

    midpoints = f"transform(sequence(0, {math.ceil(max_epochs) - 1}), epoch -> epoch * source_size + before + size / 2)"
    demands = f"transform(filter({midpoints}, middle -> middle < target), middle -> middle / target * weight)"
    return with_columns_evaluated_once(
        candidates, positions=_inverse_schedule_sql(demands)
    ).selectExpr(
        "document",
        "document.doc_id",
        "origin.name as source",
        "size",
        "source_size",
        "target",
        "size * size(positions) as taken",
        "positions",
    )


def mix_sources(
    docs: DataFrame, schedules: DataFrame, with_position: bool = True, **options
) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_curriculum`` samples it, range-sorted by ``position``."""
    plan = materialize(
        plan_curriculum(docs, schedules, **options).select("document", "positions")
    )
    copies = plan.selectExpr("document", "explode(positions) as position")
    sampled_docs = lookup_join(
        deduplicate_by_document_key(with_document_key(docs, "source"), plan),
        copies,
        ["document"],
    )
    return unpack_row(
        sampled_docs.orderBy("position", "document"),
        ["position"] if with_position else [],
    )


def assign_schedules_round_robin(
    docs: DataFrame, schedules: Sequence[Sequence[float]]
) -> DataFrame:
    """Assign ``schedules`` round-robin to the sources of ``docs``, sorted by code point with nulls last."""
    sources = materialize(
        docs.selectExpr(
            "source is null as is_last", "string(source) as source"
        ).distinct()
    )
    weights = literal([list(map(float, schedule)) for schedule in schedules])
    numbered = with_row_number(sources, "turn", ["is_last", "source"])
    return numbered.selectExpr(
        "source", f"{weights}[int(turn % {len(schedules)})] as weights"
    )


def _integrate_schedules(schedules: DataFrame) -> DataFrame:
    """Validate and integrate each schedule, returning its ``knots``, cumulative ``areas`` and total ``weight``."""
    is_valid = "count(*) = 1 and bool_and(size(weights) > 0 and forall(weights, w -> w >= 0 and w < double('inf')))"
    error_sql = "raise_error('A source needs one schedule of finite weights that are not negative.')"
    validated = schedules.groupBy(F.expr(_SOURCE_KEY_SQL)).agg(
        F.expr(
            f"if({is_valid}, cast(max(weights) as array<double>), {error_sql}) as weights"
        )
    )
    knots = with_columns_evaluated_once(
        validated, knots="if(size(weights) = 1, weights || weights, weights)"
    )
    trapezoid = "(knots[i - 1] + knots[i]) / 2 / (size(knots) - 1)"
    areas = f"aggregate(sequence(1, size(knots) - 1), array(0d), (sums, i) -> sums || array(sums[i - 1] + {trapezoid}))"
    return with_columns_evaluated_once(knots, areas=areas).selectExpr(
        "origin", "knots", "areas", "element_at(areas, -1) as weight"
    )


def _with_targets(sources: DataFrame, budget: float, max_epochs: float) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until no more sources reach their cap."""
    cap = f"{literal(float(max_epochs))} * source_size"
    rate, n_capped = 0.0, -1
    while True:
        is_capped = f"{literal(rate)} * weight >= {cap}"
        totals = sources.selectExpr(
            "sum(source_size) as words",
            f"count_if({is_capped}) as full_sources",
            f"sum(if({is_capped}, source_size, 0)) as full_words",
            # Sum as decimals so that floating-point rounding cannot make the result depend on row order.
            f"double(sum(cast(if({is_capped}, 0, weight) as decimal(38, 20)))) as open_weight",
        ).first()
        if totals.full_sources <= n_capped or not totals.open_weight:
            return sources.withColumn(
                "target", F.expr(f"least({literal(rate)} * weight, {cap})")
            )
        n_capped = totals.full_sources
        rate = (
            budget * totals.words - max_epochs * totals.full_words
        ) / totals.open_weight


def _inverse_schedule_sql(demands: str) -> str:
    """Build SQL for the positions at which the area under the schedule reaches each of ``demands``.

    The area is quadratic between knots. This form of the quadratic formula remains valid when the slope is zero.
    """
    knot_index = "size(filter(areas, (area, i) -> i between 1 and size(areas) - 2 and area <= demand))"
    indexed_demands = f"transform({demands}, demand -> struct(demand as demand, {knot_index} as knot))"
    residual = "(at.demand - areas[at.knot]) * (size(knots) - 1)"
    start = "knots[at.knot]"
    slope = "(knots[at.knot + 1] - knots[at.knot])"
    fraction = f"try_divide(2 * {residual}, {start} + sqrt(greatest({start} * {start} + 2 * {slope} * {residual}, 0)))"
    return f"transform({indexed_demands}, at -> (at.knot + least(coalesce({fraction}, 0), 1)) / (size(knots) - 1))"
