"""Add per-key aggregates to each row, over all of the key's rows or over a lookback window in days.

Regular keys use a plain window function. That would send all rows of a hot key to one task, so hot keys are
pre-aggregated to one row per calendar day; the window runs over those rows and the results are joined back. Either
way, an input row is shuffled at most once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_sql_columns, quote, quote_columns, select
from loanloom.operators.hot_keys import find_dominant_keys
from loanloom.operators.joins import lookup_join
from loanloom.workspace import materialize


class PartialAggregate(NamedTuple):
    """An aggregate with mergeable partial results: ``combine`` applied to the per-row SQL expression ``value``."""

    combine: Literal["sum", "min", "max"]
    value: str


class DayRange(NamedTuple):
    """An inclusive lookback window from ``farthest`` to ``nearest`` days before a row's ``date``. ``None`` is unbounded."""

    date: str
    nearest: int = 0
    farthest: int | None = None

    @property
    def frame(self) -> str:
        """The range as a SQL window frame."""
        start = "unbounded" if self.farthest is None else self.farthest
        return f"order by unix_date({quote(self.date)}) range between {start} preceding and {self.nearest} preceding"


def with_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, PartialAggregate],
    day_range: DayRange | None = None,
    *,
    probes: str | None = None,
    row_key: str | None = None,
) -> DataFrame:
    """Add one column per aggregate, null where there are no values to aggregate.

    Rows with a null key or date are excluded from the aggregates and get nulls. If the SQL predicate ``probes`` is
    given, only matching rows are returned, and only non-matching rows are aggregated.
    """
    grain = [*keys, day_range.date] if day_range else list(keys)
    is_included = " and ".join(
        [
            *(f"{name} is not null" for name in quote_columns(grain)),
            f"not ({probes or 'false'})",
        ]
    )
    agg_exprs = {
        name: f"{agg.combine}(if({is_included}, {agg.value}, null))"
        for name, agg in aggregates.items()
    }
    window = f"over (partition by {', '.join(quote_columns(keys))} {day_range.frame if day_range else ''})"

    hot_keys = find_dominant_keys(df, keys)
    regular_df, hot_df = hot_keys.split(df)
    result_df = with_sql_columns(
        regular_df, {name: f"{expr} {window}" for name, expr in agg_exprs.items()}
    )
    if hot_keys:
        partial_df = hot_df.groupBy(*quote_columns(grain)).agg(
            *(F.expr(f"{expr} as {quote(name)}") for name, expr in agg_exprs.items())
        )
        aggregated_df = select(
            partial_df,
            grain,
            {
                name: f"{aggregates[name].combine}({quote(name)}) {window}"
                for name in aggregates
            },
        )
        if day_range:
            joined_df = lookup_join(
                hot_df, materialize(aggregated_df), grain, "left", row_key
            )
        else:
            # Safe to broadcast: there is one row per hot key, and the number of hot keys is bounded.
            joined_df = hot_df.join(F.broadcast(aggregated_df), grain, "left")
        result_df = result_df.unionByName(joined_df)
    return result_df.filter(probes) if probes else result_df
