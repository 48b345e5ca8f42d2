"""Schemas and readers for the lender's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.schema import LOAN_TYPES

_LOAN_FIELDS_DDL = ", ".join(
    f"{name} {data_type}" for name, data_type in LOAN_TYPES.items()
)

TABLE_SCHEMAS = {
    "loans": f"loan_id bigint, {_LOAN_FIELDS_DDL}",
    "loan_feed": f"message_id bigint, received_at timestamp_ntz, event_time timestamp_ntz, loan_id bigint, {_LOAN_FIELDS_DDL}",
    "loan_csv_lines": "line_id bigint, file_name string, line_no bigint, line_text string",
    "loan_documents": "document_id bigint, file_name string, json_text string",
    "borrowers": "customer_id string, annual_income double",
    "selected_customers": "customer_id string",
    "feature_requests": (
        "request_id bigint, endpoint string, customer_ids array<string>, "
        "transform_names array<string>, aggregation_names array<string>"
    ),
    "cutoff_times": "cutoff_id bigint, customer_id string, cutoff_date date",
    "holiday_calendar": "holiday_date date, holiday_name string, is_federal boolean",
}


def get_table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single file or a directory."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, falling back to the Parquet schema if none is declared."""
    reader = (
        spark.read.schema(TABLE_SCHEMAS[name]) if name in TABLE_SCHEMAS else spark.read
    )
    return reader.parquet(get_table_path(data_dir, name))
