"""Batch process all requests in ``feature_requests`` against the loan table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.requests import answer_feature_requests, answer_raw_requests
from loanloom.primitives import DEFAULT_AGGREGATIONS, DEFAULT_TRANSFORMS
from loanloom.queries.common import IS_VALID_LOAN_SQL
from loanloom.queries.synthesis import DEFAULT_COLUMNS, build_default_features_sql
from loanloom.sources.sinks import write_parquet
from loanloom.sources.tables import read_table
from loanloom.workspace import create_scratch_folder

_SELECTED_LOANS_SQL = """
    select request_id, loans.*
    from (select distinct request_id, unnest(customer_ids) as customer_id from asked) join loans using (customer_id)
    union all
    select request_id, loans.* from asked join loans on customer_ids is null and customer_id is not null"""


def raw_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid loans matching each raw-record request, and write invalid matches to a report."""
    requests = read_table(spark, data_dir, "feature_requests")
    valid_loans, invalid_loans = answer_raw_requests(
        requests, read_table(spark, data_dir, "loans")
    )
    write_parquet(invalid_loans, f"{create_scratch_folder(spark, 'requests')}/invalid")
    return valid_loans


RAW_REQUEST_BATCH_SQL = f"""
with asked as (select * from feature_requests where endpoint = 'raw')
select * from ({_SELECTED_LOANS_SQL}) where {IS_VALID_LOAN_SQL}"""


def feature_request_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per request, customer and feature, and write requests with unknown primitives to a report."""
    requests = read_table(spark, data_dir, "feature_requests")
    responses, rejected_requests = answer_feature_requests(
        requests, read_table(spark, data_dir, "loans")
    )
    write_parquet(
        rejected_requests, f"{create_scratch_folder(spark, 'requests')}/voided"
    )
    return responses


_NUMERIC_FEATURES_SQL = ", ".join(
    "null" if column == "mode_term" else f"{column}::double"
    for column in DEFAULT_COLUMNS
)
FEATURE_REQUEST_BATCH_SQL = f"""
with asked as (
    select request_id, customer_ids, coalesce(transform_names, {list(DEFAULT_TRANSFORMS)}) as transforms,
        coalesce(aggregation_names, {list(DEFAULT_AGGREGATIONS)}) as aggregations
    from feature_requests
    where endpoint = 'engineer'
        and len(list_filter(transforms, lambda name: name in {list(DEFAULT_TRANSFORMS)})) = len(transforms)
        and len(list_filter(aggregations, lambda name: name in {list(DEFAULT_AGGREGATIONS)})) = len(aggregations)),
book as ({_SELECTED_LOANS_SQL}),
cells as (
    select request_id, customer_id, unnest({list(DEFAULT_COLUMNS.values())}) as feature_name,
        unnest([{_NUMERIC_FEATURES_SQL}]) as number_value, mode_term
    from {build_default_features_sql("request_id, customer_id", "partition by request_id")})
select request_id, customer_id, feature_name, number_value,
    if(feature_name = 'MODE(loans.term)', mode_term, null) as text_value
from cells join asked using (request_id)
where list_has_all(transforms || aggregations, regexp_extract_all(lower(feature_name), '(\\w+)\\(', 1))"""
