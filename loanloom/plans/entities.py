"""Tables with primary keys, and the one-to-many relationships between them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from graphlib import TopologicalSorter

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import quote
from loanloom.logical_types import (
    FOREIGN_KEY,
    KEY,
    TIME_INDEX,
    UNKNOWN,
    LogicalType,
    logical_type_of,
)
from loanloom.operators.hot_keys import IN_SAMPLE_COL


@dataclass(frozen=True)
class Entity:
    """A named table.

    ``key`` is the primary key, optional only for tables without children. Rows are ordered by ``time_index``, falling
    back to the ``position`` column. ``logical_types`` overrides the types inferred from the Spark schema, and
    ``labels`` overrides the column names used in feature names.
    """

    name: str
    rows: DataFrame
    key: str | None = None
    time_index: str | None = None
    logical_types: Mapping[str, LogicalType] = field(default_factory=dict)
    position: str | None = None
    labels: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        missing_cols = {
            self.key,
            self.time_index,
            self.position,
            *self.logical_types,
        } - {None, *self.rows.columns}
        if missing_cols:
            raise ValueError(
                f"{self.name} has no column {', '.join(sorted(missing_cols))}."
            )


@dataclass(frozen=True)
class Relationship:
    """A one-to-many relationship in which ``foreign_key`` in ``child`` references the primary key of ``parent``."""

    parent: str
    child: str
    foreign_key: str


Path = tuple[Relationship, ...]


class EntitySet:
    """A collection of related tables. Constructing one reads no data.

    ``origins`` is set by ``normalize`` and holds the relationships whose parent table was derived from the child.
    """

    def __init__(
        self,
        entities: Sequence[Entity],
        relationships: Sequence[Relationship] = (),
        origins: Sequence[Relationship] = (),
    ):
        self._entities = {entity.name: entity for entity in entities}
        self.relationships = tuple(relationships)
        self.origins = {relationship.parent: relationship for relationship in origins}
        if len(self._entities) < len(entities):
            raise ValueError("Entity names must be unique.")

        sorter = TopologicalSorter()
        for relationship in relationships:
            if self[relationship.parent].key is None:
                raise ValueError(f"{relationship.parent} needs a key to be a parent.")
            if relationship.foreign_key not in self[relationship.child].rows.columns:
                raise ValueError(
                    f"{relationship.child} has no column {relationship.foreign_key}."
                )
            sorter.add(relationship.child, relationship.parent)
        sorter.prepare()

    def __getitem__(self, name: str) -> Entity:
        if name not in self._entities:
            raise KeyError(
                f"There is no entity {name!r}, only {', '.join(self._entities)}."
            )
        return self._entities[name]

    def foreign_keys(self, name: str) -> list[str]:
        """Return the entity's foreign key columns."""
        return [
            relationship.foreign_key
            for relationship in self.relationships
            if relationship.child == name
        ]

    def logical_types(self, name: str) -> dict[str, LogicalType]:
        """Resolve each column's logical type. Precedence: structural role, caller override, metadata, Spark type."""
        entity = self[name]
        structural_types = {
            IN_SAMPLE_COL: UNKNOWN,
            entity.position: KEY,
            entity.time_index: TIME_INDEX,
            **dict.fromkeys(self.foreign_keys(name), FOREIGN_KEY),
            entity.key: KEY,
        }
        overrides = {**entity.logical_types, **structural_types}
        return {
            column.name: overrides.get(column.name) or logical_type_of(column)
            for column in entity.rows.schema
        }

    def descents(self, name: str) -> Iterator[Path]:
        """Yield every relationship path from an entity to its descendants."""
        for relationship in self.relationships:
            if relationship.parent == name:
                yield (relationship,)
                yield from (
                    (relationship, *subpath)
                    for subpath in self.descents(relationship.child)
                )


def normalize(
    source: Entity, parent: str, parent_key: str, attributes: Sequence[str] = ()
) -> EntitySet:
    """Split a denormalized table into a new ``parent`` entity and a child that keeps the table's name.

    Each parent takes its ``attributes``, including nulls, from its source row with the lowest key. That key becomes
    the parent's position column, ``first_<key>``. On the child, the attributes are typed ``UNKNOWN`` so that no
    features are derived from them. Rows with a null ``parent_key`` are dropped from both tables.
    """
    if attributes and source.key is None:
        raise ValueError(
            f"{source.name} needs a key to decide which row provides the attributes."
        )
    child_df = source.rows.filter(f"{quote(parent_key)} is not null")
    position_col = f"first_{source.key}" if source.key else None
    if position_col:
        attribute_exprs = (
            F.min_by(quote(name), quote(source.key)).alias(
                name, metadata=child_df.schema[name].metadata
            )
            for name in attributes
        )
        parent_df = child_df.groupBy(quote(parent_key)).agg(
            *attribute_exprs, F.min(quote(source.key)).alias(position_col)
        )
    else:
        parent_df = child_df.select(quote(parent_key)).distinct()

    parent_types = {
        name: logical_type
        for name, logical_type in source.logical_types.items()
        if name in attributes
    }
    relationship = Relationship(parent, source.name, parent_key)
    return EntitySet(
        [
            Entity(
                parent,
                parent_df,
                parent_key,
                logical_types=parent_types,
                position=position_col,
                labels=source.labels,
            ),
            replace(
                source,
                rows=child_df,
                logical_types={
                    **source.logical_types,
                    **dict.fromkeys(attributes, UNKNOWN),
                },
            ),
        ],
        [relationship],
        origins=[relationship],
    )
