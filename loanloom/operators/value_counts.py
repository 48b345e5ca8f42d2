"""Compute value counts for multiple columns in a single aggregation."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import quote, quote_columns, select


class ValueCounts:
    """Per-group value counts for ``columns``. The ``rows`` attribute holds the ``_count`` of each distinct value.

    The columns are unpivoted: ``_slot`` identifies the source column, and ``value_columns`` has one column per type.
    Counts are partially aggregated before the shuffle, so a single group may be as large as the table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], columns: Sequence[str]):
        self._types = dict(rows.dtypes)
        self._slots = {name: slot for slot, name in enumerate(columns)}
        type_families = {
            name: "int" if self._types[name] in INTEGER_TYPES else self._types[name]
            for name in columns
        }
        distinct_families = list(dict.fromkeys(type_families.values()))
        self._homes = {
            name: f"_value{distinct_families.index(family)}"
            for name, family in type_families.items()
        }
        self.value_columns = list(dict.fromkeys(self._homes.values()))

        when_clauses = dict.fromkeys(self.value_columns, "")
        for name, value_col in self._homes.items():
            when_clauses[value_col] += f" when {self._slots[name]} then {quote(name)}"
        exploded_df = rows.selectExpr(
            "*", f"explode(sequence(0, {len(columns) - 1})) as _slot"
        )
        unpivoted_df = select(
            exploded_df,
            [*keys, "_slot"],
            {
                value_col: f"case _slot{clauses} end"
                for value_col, clauses in when_clauses.items()
            },
        )
        self.rows = unpivoted_df.groupBy(*quote_columns(unpivoted_df.columns)).agg(
            F.expr("count(*) as _count")
        )

    def value_of(self, column: str) -> str:
        """Return SQL for the value of ``column`` cast to its original type, or null on rows from other columns."""
        return f"cast({self.only_for(column, self._homes[column])} as {self._types[column]})"

    def only_for(self, column: str, expr: str) -> str:
        """Return SQL that evaluates to ``expr`` on rows from ``column`` and to null otherwise."""
        return f"if(_slot = {self._slots[column]}, {expr}, null)"
