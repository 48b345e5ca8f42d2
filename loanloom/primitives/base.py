"""Base types for primitives. Each primitive has a name, a logical type signature, parameters and an expression."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from typing import ClassVar, NamedTuple, Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import literal, quote
from loanloom.logical_types import LogicalType
from loanloom.operators.hot_keys import GroupSize
from loanloom.workspace import materialize

# Parameters set per run rather than per feature. They do not appear in feature names.
RUN_PARAMETERS = ("cutoff", "calendar")


@dataclass(frozen=True)
class Layout:
    """The key, time and grouping columns of a table.

    Aggregations return one row per ``group``. Ordered transforms are partitioned by ``group``, or span the whole table
    if it is empty. ``group_size`` is set only for a subset from ``GroupsBySize``.
    """

    key: str | None = None
    time: str | None = None
    group: tuple[str, ...] = ()
    group_size: GroupSize | None = None

    @property
    def groups_are_whole(self) -> bool:
        """Whether each group's rows are known to be co-located in a single partition."""
        return self.group_size in ("small", "large")

    @property
    def order(self) -> list[str]:
        """The sort columns: time, then the key as a tiebreaker."""
        return [name for name in (self.time, self.key) if name]


@dataclass(frozen=True, eq=False)
class Primitive:
    """An operation that maps columns of the ``inputs`` types to a column of the ``output`` type.

    ``expression`` is either a Spark SQL template with ``{0}``, ``{1}`` for the arguments and ``{name}`` for the
    parameters, or a function that takes the arguments as ``Column`` objects and the parameters by keyword. If
    ``output`` is ``None``, the first input's type is used.
    """

    name: str
    inputs: tuple[LogicalType, ...]
    output: LogicalType | None
    expression: str | Callable[..., Column]
    parameters: Mapping[str, object] = field(default_factory=dict)
    commutative: bool = (
        False  # one feature per combination of inputs rather than per permutation
    )
    alike: bool = False  # all inputs must have compatible types
    tables: tuple[
        str, ...
    ] = ()  # tables that feature synthesis may apply it to; empty means all
    overridden: tuple[str, ...] = ()  # parameters that differ from their defaults

    # Whether computing the primitive reads its input more than once.
    multi_pass: ClassVar[bool] = False
    # Whether it requires a unique row key for deterministic ordering.
    needs_key: ClassVar[bool] = False

    def __call__(self, *columns: str, part: int = 0) -> Call:
        """Apply the primitive to the named columns. ``part`` is the output index for multi-output primitives."""
        if len(columns) != len(self.inputs):
            raise TypeError(
                f"{self.name} takes {len(self.inputs)} column(s), not {len(columns)}."
            )
        return Call(self, columns, part)

    @property
    def parts(self) -> int:
        """The number of output columns."""
        return 1

    def using(self, **parameters: object) -> Self:
        """Return a copy with the given parameter overrides."""
        unknown_params = parameters.keys() - self.parameters.keys()
        if unknown_params:
            raise TypeError(
                f"{self.name} has no parameter {', '.join(sorted(unknown_params))}."
            )
        changed_params = {
            name
            for name, value in parameters.items()
            if name not in RUN_PARAMETERS and value != self.parameters[name]
        }
        overridden = tuple(
            name
            for name in self.parameters
            if name in changed_params or name in self.overridden
        )
        return replace(
            self, parameters={**self.parameters, **parameters}, overridden=overridden
        )

    def on(self, *tables: str) -> Self:
        """Return a copy that feature synthesis applies only to columns of the given tables."""
        return replace(self, tables=tables)

    def column(self, name: str, *arguments: str) -> Column:
        """Return the expression as a column aliased to ``name``. The arguments are SQL strings."""
        if callable(self.expression):
            return self.expression(*map(F.expr, arguments), **self.parameters).alias(
                name
            )
        return F.expr(f"{self.sql(*arguments)} as {quote(name)}")

    def sql(self, *arguments: str) -> str:
        """Render the SQL template with its arguments and parameters."""
        literals = {
            key: literal(value)
            for key, value in self.parameters.items()
            if f"{{{key}}}" in self.expression
        }
        return f"({self.expression.format(*arguments, **literals)})"


class Call(NamedTuple):
    """A primitive applied to columns of a table."""

    primitive: Primitive
    columns: tuple[str, ...]
    part: int = 0


Calls = Mapping[str, Call]


def group_by_primitive_class(calls: Calls) -> dict[type, dict[str, Call]]:
    """Group calls by primitive class, so that each class can compute its calls together."""
    calls_by_class: dict[type, dict[str, Call]] = defaultdict(dict)
    for name, call in calls.items():
        calls_by_class[type(call.primitive)][name] = call
    return calls_by_class


def input_columns(calls: Calls) -> list[str]:
    """Return the distinct input columns of the calls."""
    return list(
        dict.fromkeys(column for call in calls.values() for column in call.columns)
    )


def ensure_key(df: DataFrame, layout: Layout) -> tuple[DataFrame, Layout]:
    """Add a surrogate key if there is no key. It is materialized because recomputation could assign different IDs."""
    if layout.key:
        return df, layout
    return materialize(
        df.withColumn("_row_key", F.monotonically_increasing_id())
    ), replace(layout, key="_row_key")
