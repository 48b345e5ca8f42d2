"""Compute features bottom-up: transform each child table, aggregate it to its parent, and transform the result."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame

from loanloom.functions.numeric import finite_or_null
from loanloom.functions.parsing import INTEGER_TYPES
from loanloom.functions.sql import with_sql_columns, literal, quote, select
from loanloom.logical_types import ANY_VALUE, KEY, NUMERIC
from loanloom.operators.hot_keys import IN_SAMPLE_COL, find_dominant_keys
from loanloom.operators.joins import lookup_join
from loanloom.plans.entities import Entity, EntitySet, Path
from loanloom.plans.features import STRUCTURAL_TYPES, Feature, get_input_features
from loanloom.primitives import (
    Aggregation,
    Call,
    Layout,
    OrderedTransform,
    aggregate_rows,
    transform_rows,
)
from loanloom.primitives.aggregation_kinds import is_single_pass
from loanloom.primitives.array_forms import MIN_BY_KEY
from loanloom.primitives.base import RUN_PARAMETERS
from loanloom.workspace import materialize

Scope = Literal["table", "entity"]

# Grouping column added to descendant rows: the key of the ancestor row they are aggregated to.
ANCESTOR_COL = "_ancestor"
# Minimum number of aggregations on one path for array forms to be worth the JVM-to-Python overhead.
MIN_ARRAY_CALLS = 96

_FIRST_BY_KEY = Aggregation(
    "on_first_row", (ANY_VALUE, KEY), None, "min_by({0}, {1})", array_form=MIN_BY_KEY
)


@dataclass(frozen=True)
class Rollup:
    """An entity set and the settings for one feature computation."""

    entities: EntitySet
    scope: Scope = "table"
    cutoff: date | None = None
    calendar: DataFrame | None = None

    def __post_init__(self) -> None:
        if self.scope not in ("table", "entity"):
            raise ValueError(f"scope must be 'table' or 'entity', not {self.scope!r}.")

    def table(
        self, entity_name: str, features: Sequence[Feature], owner: str
    ) -> DataFrame:
        """Return an entity's structural and feature columns. ``owner`` is the partition column in entity scope."""
        transform_features = [feature for feature in features if feature.is_transform]
        required_features = dict.fromkeys(
            [*features, *get_input_features(transform_features)]
        )
        base_features = [
            feature for feature in required_features if not feature.primitive
        ]
        agg_features = [feature for feature in required_features if feature.path]

        entity = self.entities[entity_name]
        if (
            entity_name in self.entities.origins
            and entity.position
            and self.cutoff is None
        ):
            # The entity has exactly one row per child group, so the first aggregation can also produce its rows.
            batches = list(
                group_by_path(
                    [*self._from_origin(entity, base_features), *agg_features]
                ).values()
            )
            df = self._aggregate(batches[0]).withColumnRenamed(ANCESTOR_COL, entity.key)
            batches_to_join = batches[1:]
        else:
            batches = list(group_by_path(agg_features).values())
            df = self._visible(entity_name, base_features)
            batches_to_join = batches
        for batch in batches_to_join:
            df = self._roll_up(df, entity.key, batch)
        if batches and any(
            feature.primitive.multi_pass for feature in transform_features
        ):
            df = materialize(df)
        return self.transform(df, entity_name, transform_features, owner)

    def transform(
        self, df: DataFrame, entity_name: str, features: Sequence[Feature], owner: str
    ) -> DataFrame:
        """Add transform features whose inputs are already columns of ``df``."""
        layout = (
            self.layout(entity_name, owner)
            if self.scope == "entity"
            else self.layout(entity_name)
        )
        return transform_rows(df, layout, self.calls(features))

    def descendants(self, path: Path, features: Sequence[Feature]) -> DataFrame:
        """Return the rows at the end of ``path`` with their features and ``ANCESTOR_COL``, dropping null ancestors."""
        child = path[-1].child
        foreign_key = path[-1].foreign_key
        df = with_sql_columns(
            self.table(child, features, foreign_key), {ANCESTOR_COL: quote(foreign_key)}
        )
        for link in reversed(path[:-1]):
            key_exprs = {
                ANCESTOR_COL: quote(self.entities[link.child].key),
                "_next": quote(link.foreign_key),
            }
            parent_df = select(self._visible(link.child, []), [], key_exprs)
            df = lookup_join(
                df, parent_df, [ANCESTOR_COL], row_key=self.entities[child].key
            )
            df = df.drop(ANCESTOR_COL).withColumnRenamed("_next", ANCESTOR_COL)
        return df.filter(f"{ANCESTOR_COL} is not null")

    def layout(self, entity_name: str, *group_cols: str) -> Layout:
        """Return the key, ordering and grouping columns for an entity."""
        entity = self.entities[entity_name]
        return Layout(entity.key, entity.time_index or entity.position, group_cols)

    def calls(self, features: Sequence[Feature]) -> dict[str, Call]:
        """Return each feature's outermost call, defaulting unset cutoff and calendar parameters to this run's."""
        calls = {}
        for feature in features:
            parameters = feature.primitive.parameters
            unset_params = [
                name
                for name in RUN_PARAMETERS
                if name in parameters and parameters[name] is None
            ]
            primitive = feature.primitive.using(
                **{name: getattr(self, name) for name in unset_params}
            )
            calls[feature.column] = feature.call._replace(primitive=primitive)
        return calls

    def _visible(self, entity_name: str, base_features: Sequence[Feature]) -> DataFrame:
        """Return rows up to the cutoff, widening numeric types and replacing NaN and infinities with null."""
        entity = self.entities[entity_name]
        df = entity.rows
        if self.cutoff is not None and entity.time_index:
            df = df.filter(f"{quote(entity.time_index)} <= {literal(self.cutoff)}")

        dtypes, exprs = dict(df.dtypes), {}
        for feature in base_features:
            if feature.logical_type in STRUCTURAL_TYPES:
                continue
            value = quote(feature.stored_as)
            if dtypes[feature.stored_as] in ("float", "double"):
                value = finite_or_null(f"double({value})")
            elif feature.logical_type is NUMERIC and dtypes[feature.stored_as] in (
                *INTEGER_TYPES,
                "boolean",
            ):
                value = f"bigint({value})"
            exprs[feature.column] = value
        structural_cols = [
            column
            for column, kind in self.entities.logical_types(entity_name).items()
            if kind in STRUCTURAL_TYPES
        ]
        return select(
            df,
            (
                [*structural_cols, IN_SAMPLE_COL]
                if IN_SAMPLE_COL in dtypes
                else structural_cols
            ),
            exprs,
        )

    def _from_origin(
        self, entity: Entity, base_features: Sequence[Feature]
    ) -> list[Feature]:
        """Rewrite a normalised entity's position and attributes as aggregations of its child."""
        origin = self.entities.origins[entity.name]
        child = self.entities[origin.child]
        child_key = Feature(child.name, child.key, KEY, stored_as=child.key)
        sources = {
            Feature(
                entity.name, entity.position, KEY, stored_as=entity.position
            ): child_key
        }
        sources |= {
            f: replace(f, entity=child.name)
            for f in base_features
            if f.logical_type not in STRUCTURAL_TYPES
        }
        return [
            replace(
                feature,
                primitive=_FIRST_BY_KEY,
                inputs=(source, child_key),
                path=(origin,),
            )
            for feature, source in sources.items()
        ]

    def _aggregate(self, features: Sequence[Feature]) -> DataFrame:
        """Compute aggregations that share a path, returning one row per ``ANCESTOR_COL`` value with descendants."""
        path = features[0].path
        inputs = get_input_features(features)
        deferred = [f for f in inputs if self._stays_in_group(f, path)]
        sources = list(
            dict.fromkeys(
                [
                    *(f for f in inputs if f not in deferred),
                    *get_input_features(deferred),
                ]
            )
        )
        df = self.descendants(path, sources)
        transforms = self.calls(deferred)
        calls = self.calls(features)
        hot_keys = (
            None
            if is_single_pass(transforms | calls)
            else find_dominant_keys(self.descendants(path, []), [ANCESTOR_COL])
        )
        if hot_keys and (len(path) > 1 or any(map(self._shuffles, sources))):
            df = materialize(df)
        layout = self.layout(path[-1].child, ANCESTOR_COL)
        return aggregate_rows(
            df,
            layout,
            calls,
            transforms,
            hot_keys,
            in_arrays=len(calls) >= MIN_ARRAY_CALLS,
        )

    def _stays_in_group(self, feature: Feature, path: Path) -> bool:
        """Return whether a feature is a transform that can be deferred until after the shuffle on the ancestor key."""
        if isinstance(feature.primitive, OrderedTransform):
            return self.scope == "entity" and len(path) == 1
        return feature.is_transform and not feature.primitive.multi_pass

    def _shuffles(self, feature: Feature) -> bool:
        """Return whether computing a feature requires shuffling the rows."""
        if (
            isinstance(feature.primitive, OrderedTransform)
            and feature.primitive.gap_only
        ):
            entity = self.entities[feature.entity]
            return (
                self.scope == "entity"
                or dict(entity.rows.dtypes)[entity.time_index] != "date"
            )
        if not feature.primitive:
            return False
        return (
            bool(feature.path)
            or feature.primitive.multi_pass
            or any(map(self._shuffles, feature.inputs))
        )

    def _roll_up(
        self, parent_df: DataFrame, join_key: str, features: Sequence[Feature]
    ) -> DataFrame:
        """Left join aggregations that share a path, keeping parents with no child rows."""
        joined_df = parent_df.join(
            self._aggregate(features).selectExpr(
                "*", f"{ANCESTOR_COL} as {quote(join_key)}"
            ),
            join_key,
            "left",
        )
        exprs = {
            feature.column: with_empty_default(
                feature, feature.column, f"{ANCESTOR_COL} is null"
            )
            for feature in features
        }
        return with_sql_columns(joined_df, exprs).drop(ANCESTOR_COL)


def with_empty_default(feature: Feature, value: str, empty_condition: str) -> str:
    """Return SQL for ``value``, falling back to the aggregation's empty value for parents with no child rows."""
    default = feature.primitive.empty if feature.path else None
    return (
        value
        if default is None
        else f"if({empty_condition}, {literal(default)}, {value})"
    )


def group_by_path(features: Sequence[Feature]) -> dict[Path, list[Feature]]:
    """Group the aggregations in ``features`` by relationship path."""
    batches = defaultdict(list)
    for feature in features:
        if feature.path:
            batches[feature.path].append(feature)
    return batches
