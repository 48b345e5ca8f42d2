"""Feature synthesis for JSON documents whose loan schema is not known in advance.

Every key in a loan object becomes a field. Its logical type is inferred from all its values unless the caller declares
one, and the types determine which features are generated. Values that fail to parse as the field's type become null.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.parsing import parse
from loanloom.jobs.features import resolve_primitives
from loanloom.logical_types import CATEGORICAL, DATETIME, NUMERIC, UNKNOWN, LogicalType
from loanloom.operators.hot_keys import IN_SAMPLE_COL, with_sample_flag
from loanloom.operators.profile import classify_fields
from loanloom.plans.entities import Entity, EntitySet, normalize
from loanloom.plans.features import describe_features
from loanloom.plans.synthesis import Synthesis, synthesize
from loanloom.primitives import Aggregation, Transform
from loanloom.sources.loan_json import (
    LOAN_JSON_KEYS,
    POSITION_COLUMNS,
    parse_documents,
    store_parsed,
    unnest_loans,
)
from loanloom.sources.sinks import require_new, write_all, write_json_records

# Supported logical types and their Spark data types. Fields of unknown type produce no features.
FIELD_TYPES = {
    NUMERIC: "double",
    DATETIME: "date",
    CATEGORICAL: "string",
    UNKNOWN: None,
}

_CUSTOMER, _INCOME, _DATE = (
    LOAN_JSON_KEYS[name] for name in ("customer_id", "annual_income", "loan_date")
)


class InferredLoans(NamedTuple):
    """Customer and loan entities, the logical type of each field, and the ids of the ``malformed`` documents."""

    entities: EntitySet
    field_types: dict[str, LogicalType]
    malformed: DataFrame


def load_loans_with_inferred_schema(
    documents: DataFrame,
    declared: Mapping[str, LogicalType] | None = None,
    date_pattern: str | None = None,
) -> InferredLoans:
    """Infer the loan schema and normalise the data into loan and customer entities.

    ``declared`` types override inferred ones, and a declared field is included even if no loan has it. Income is a
    numeric customer attribute, taken from the customer's first loan. If ``loan_date`` contains dates, it is the time
    index. Dates are parsed as day/month/year unless ``date_pattern`` specifies a Spark pattern.
    """
    declared = {_INCOME: NUMERIC, **(declared or {})}
    if _CUSTOMER in declared or not FIELD_TYPES.keys() >= set(declared.values()):
        choices = ", ".join(ltype.label for ltype in FIELD_TYPES)
        raise ValueError(
            f"A field other than {_CUSTOMER} can be declared as one of: {choices}."
        )
    parsed, malformed = store_parsed(
        with_sample_flag(unnest_loans(parse_documents(documents))), "is_malformed"
    )
    field_values = parsed.selectExpr("explode(loan) as (field_name, value)").filter(
        F.col("field_name") != _CUSTOMER
    )
    # Only the schema is collected to the driver: one row per field.
    inferred = (
        classify_fields(field_values, date_pattern=date_pattern)
        .select("field_name", "logical_type")
        .collect()
    )
    types = dict(
        sorted(
            (
                {field: LogicalType[label.upper()] for field, label in inferred}
                | declared
            ).items()
        )
    )

    # Use numbered column names because JSON keys can contain any text and may differ only in case.
    columns = {
        field: f"_field{index}"
        for index, field in enumerate(types)
        if FIELD_TYPES[types[field]]
    }
    raw = {
        field: F.try_element_at("loan", F.lit(field)) for field in (_CUSTOMER, *columns)
    }
    loans = parsed.select(
        F.struct(*POSITION_COLUMNS).alias("_loan_id"),
        raw[_CUSTOMER].alias(_CUSTOMER),
        *(
            parse(raw[field], FIELD_TYPES[types[field]], date_pattern).alias(name)
            for field, name in columns.items()
        ),
        IN_SAMPLE_COL,
    )
    loan_entity = Entity(
        "loans",
        loans,
        key="_loan_id",
        time_index=columns[_DATE] if types.get(_DATE) is DATETIME else None,
        labels={name: field for field, name in columns.items()},
    )
    entities = normalize(
        loan_entity,
        "customers",
        _CUSTOMER,
        [columns[_INCOME]] if _INCOME in columns else [],
    )
    return InferredLoans(entities, types, malformed.select("document_id"))


def write_open_features(
    documents: DataFrame,
    output: str,
    transforms: Iterable[str | Transform] | None = None,
    aggregations: Iterable[str | Aggregation] | None = None,
    declared: Mapping[str, LogicalType] | None = None,
    date_pattern: str | None = None,
    **options: object,
) -> Synthesis:
    """Synthesise features from the inferred loan schema, and return the written matrix with its definitions.

    Writes four JSON directories under ``output``: ``features`` (one record per customer), their ``definitions``, the
    logical types of the ``fields``, and the ``rejected`` documents. ``options`` are passed to ``synthesize``.
    """
    spark = documents.sparkSession
    require_new(spark, output)
    primitives = resolve_primitives(transforms, aggregations)
    entities, types, malformed = load_loans_with_inferred_schema(
        documents, declared, date_pattern
    )
    matrix, features = synthesize(entities, "customers", *primitives, **options)
    fields = pa.table(
        {
            "field_name": list(types),
            "logical_type": [ltype.label for ltype in types.values()],
        }
    )
    tables = {
        "features": matrix,
        "definitions": describe_features(spark, features),
        "fields": spark.createDataFrame(fields).coalesce(1),
        "rejected": malformed.withColumn("reason", F.lit("malformed")),
    }
    return Synthesis(
        write_all(tables, output, write_json_records)["features"], features
    )
