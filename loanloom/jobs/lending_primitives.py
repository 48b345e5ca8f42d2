"""Lending-specific primitives, which also serve as examples of custom primitives outside the catalogue."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from loanloom.logical_types import CATEGORICAL, NUMERIC
from loanloom.operators.ordered import OrderedRows
from loanloom.primitives import FrequencyAggregation, RankedAggregation, Transform

DAYS_PER_YEAR = 365
DEFAULTED_STATUS = "1"


def _cost_rate(
    fee: Column, amount: Column, term: Column, days: Mapping[str, int]
) -> Column:
    """Return the annualised fee-to-amount ratio, or null for an unknown term or a non-positive amount."""
    durations = F.map_from_arrays(F.lit(list(days)), F.lit(list(days.values())))
    return F.when(
        amount > 0,
        fee / amount * DAYS_PER_YEAR / F.try_element_at(durations, term.cast("string")),
    )


def _gini(value: Column, rank: Column, count: Column) -> Column:
    """Compute the Gini coefficient from ranks.

    Each value ranks above ``rank - 1`` values and below ``count - rank``, so no pairwise comparison is needed.
    """
    value = value.cast("double")
    return F.try_divide(F.sum(value * (2 * rank - count - 1)), F.sum(value * count))


def _default_streak_id(loans: OrderedRows, status: Column) -> Column:
    """Assign consecutive defaults the same streak id, using the running count of non-defaults (gaps and islands)."""
    is_defaulted = status.cast("string").eqNullSafe(DEFAULTED_STATUS)
    return F.when(is_defaulted, loans.running_count(~is_defaulted))


def _longest_streak(streak: Column, length: Column) -> Column:
    return F.coalesce(F.max(F.when(streak.isNotNull(), length)), F.lit(0))


COST_RATE = Transform(
    "cost_rate",
    (NUMERIC, NUMERIC, CATEGORICAL),
    NUMERIC,
    _cost_rate,
    {"days": {"short": 30, "long": 180}},
)
GINI = RankedAggregation("gini", (NUMERIC,), NUMERIC, _gini, empty=None)
LONGEST_DEFAULT_STREAK = FrequencyAggregation(
    "longest_default_streak",
    (CATEGORICAL,),
    NUMERIC,
    _longest_streak,
    prepare=_default_streak_id,
    empty=0,
)
