"""Semantic column types, as opposed to storage types. They determine which features are generated for a column."""

from __future__ import annotations

from enum import Flag, auto

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DayTimeIntervalType,
    NumericType,
    StringType,
    StructField,
    TimestampNTZType,
    TimestampType,
)

# Column metadata key that stores an explicit logical type.
METADATA_KEY = "logical_type"


class LogicalType(Flag):
    """A column has one logical type. A primitive may accept several, combined with ``|``."""

    KEY = auto()
    FOREIGN_KEY = auto()
    TIME_INDEX = auto()
    DATETIME = auto()
    DURATION = auto()
    NUMERIC = auto()
    ORDINAL = auto()
    CATEGORICAL = auto()
    BOOLEAN = auto()
    UNKNOWN = auto()

    @property
    def label(self) -> str:
        """The name used in tables and on the command line."""
        return self.name.lower()


KEY = LogicalType.KEY
FOREIGN_KEY = LogicalType.FOREIGN_KEY
TIME_INDEX = LogicalType.TIME_INDEX
DATETIME = LogicalType.DATETIME
DURATION = LogicalType.DURATION
NUMERIC = LogicalType.NUMERIC
ORDINAL = LogicalType.ORDINAL
CATEGORICAL = LogicalType.CATEGORICAL
BOOLEAN = LogicalType.BOOLEAN
UNKNOWN = LogicalType.UNKNOWN

ANY_TIME = TIME_INDEX | DATETIME
ANY_CATEGORY = CATEGORICAL | ORDINAL
ANY_VALUE = NUMERIC | ANY_CATEGORY | BOOLEAN | DATETIME | DURATION


def logical_type_of(field: StructField) -> LogicalType:
    """Return the logical type from the column metadata, or infer it from the Spark data type."""
    if METADATA_KEY in field.metadata:
        return LogicalType[field.metadata[METADATA_KEY].upper()]
    match field.dataType:
        case NumericType():
            return NUMERIC
        case StringType():
            return CATEGORICAL
        case BooleanType():
            return BOOLEAN
        case DateType() | TimestampType() | TimestampNTZType():
            return DATETIME
        case DayTimeIntervalType():
            return DURATION
    return UNKNOWN
