"""Load, cast and validate the lender's CSV and JSON exports archived in ``loan_csv_lines`` and ``loan_documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loanloom.jobs.audits import reconcile_exports
from loanloom.jobs.records import write_validated_loans
from loanloom.operators import profile
from loanloom.operators.casts import cast_columns
from loanloom.queries.common import (
    CSV_FIELDS_SQL,
    JSON_LOANS_SQL,
    date_sql,
    integer_sql,
    money_sql,
)
from loanloom.schema import LOAN_COLUMNS, LOAN_TYPES
from loanloom.sources.loan_csv import find_parse_errors
from loanloom.sources.loan_json import (
    POSITION_COLUMNS,
    get_accepted_loans,
    validate_documents,
    flatten_loans,
    load_documents_strict,
    assign_loan_ids,
)
from loanloom.sources.sinks import read_json_records, write_json_records
from loanloom.sources.tables import TABLE_SCHEMAS, read_table
from loanloom.workspace import create_scratch_folder


def csv_lost_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report values nulled by lenient CSV parsing and lines with the wrong field count, by file and line number."""
    return find_parse_errors(read_table(spark, data_dir, "loan_csv_lines"))


CSV_LOST_VALUES_SQL = f"""
with {CSV_FIELDS_SQL},
cells as (
    select line_id, file_name, line_no,
        unnest(['line', 'loan_date', 'amount', 'fee', 'loan_status', 'annual_income']) as field_name,
        unnest([line_text, loan_date, amount, fee, loan_status, annual_income]) as raw_value,
        unnest([len(fields) != 7, {date_sql("loan_date")} is null, {money_sql("amount")} is null,
            {money_sql("fee")} is null, {integer_sql("loan_status", "smallint")} is null,
            {money_sql("annual_income")} is null]) as is_lost
    from csv_text)
select * exclude (is_lost) from cells where is_lost and raw_value is not null"""


def flatten_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the JSON documents to one row of raw fields per loan, with sequential IDs in global input order."""
    return assign_loan_ids(read_table(spark, data_dir, "loan_documents"))


FLATTEN_NESTED_SQL = f"""
with {JSON_LOANS_SQL}
select row_number() over (order by document_id, entry_position, loan_position) - 1 as loan_id, * from json_text_loans"""


def lenient_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the JSON loan fields, nulling unparseable dates and numbers and counting them in ``failed_casts``."""
    loans = flatten_loans(read_table(spark, data_dir, "loan_documents"))
    return cast_columns(loans, LOAN_TYPES, count_failures_as="failed_casts")


LENIENT_CASTS_SQL = f"""
with {JSON_LOANS_SQL},
failures as (select document_id, entry_position, loan_position, count(*) as n from json_unreadable group by all)
select json_typed.*, coalesce(n, 0)::int as failed_casts
from json_typed left join failures using (document_id, entry_position, loan_position)"""


def strict_load_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each JSON document's strict validation outcome and its first unparseable value, if any."""
    return validate_documents(read_table(spark, data_dir, "loan_documents"))


STRICT_LOAD_CHECK_SQL = f"""
with {JSON_LOANS_SQL},
sizes as (
    select document_id, count(item) as loan_count
    from well_formed left join json_items using (document_id) group by all),
faults as (
    select document_id, count(*) as n,
        first(field_name order by entry_position, loan_position, field_position) as first_field,
        first(raw_value order by entry_position, loan_position, field_position) as first_value
    from json_unreadable group by all)
select document_id,
    case when loan_count is null then 'malformed' when n > 0 then 'unreadable' else 'accepted' end as outcome,
    loan_count, if(loan_count is null, null, coalesce(n, 0)) as unreadable_count, first_field, first_value
from loan_documents left join sizes using (document_id) left join faults using (document_id)"""


def strict_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all typed loans from documents that pass strict validation, as input for the feature jobs."""
    return get_accepted_loans(
        load_documents_strict(read_table(spark, data_dir, "loan_documents"))
    )


STRICT_LOAD_SQL = f"with {JSON_LOANS_SQL} select * from json_accepted"


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the JSON loans into valid and quarantine tables, and return each quarantined loan's violations."""
    documents = read_table(spark, data_dir, "loan_documents")
    output_tables = write_validated_loans(
        documents, f"{create_scratch_folder(spark, 'validation')}/loans"
    )
    return output_tables["quarantine"].selectExpr(
        *POSITION_COLUMNS, "inline(violations)"
    )


VALIDATE_RECORDS_SQL = f"""
with {JSON_LOANS_SQL}
select document_id, entry_position, loan_position, field_name,
    case when raw_value is null then 'missing' when typed_value is null then 'type'
        when field_name = 'loan_status' and typed_value not in ('0', '1') then 'domain'
        when field_name = 'term' and typed_value not in ('short', 'long') then 'domain' end as violation,
    raw_value
from json_cells where violation is not null"""


def infer_logical_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each raw loan field's logical type from its values, which determines how feature synthesis can use it."""
    loans = flatten_loans(read_table(spark, data_dir, "loan_documents"))
    return profile.infer_logical_types(
        loans.select(*LOAN_COLUMNS), keys=["customer_id"]
    )


INFER_LOGICAL_TYPES_SQL = f"""
with {JSON_LOANS_SQL}
select field_name, count(raw_value) as non_null_count, count(distinct raw_value) as distinct_count,
    count({integer_sql("raw_value")}) as integer_count, count({date_sql("raw_value")}) as date_count,
    case when field_name = 'customer_id' then 'key' when non_null_count = 0 then 'unknown'
        when date_count >= 0.95 * non_null_count then 'datetime' when distinct_count <= 32 then 'categorical'
        when integer_count >= 0.95 * non_null_count then 'numeric' else 'unknown' end as logical_type
from json_cells group by field_name"""


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the CSV and JSON exports and return the mismatched loans. The result is empty if they match."""
    csv_lines = read_table(spark, data_dir, "loan_csv_lines")
    return reconcile_exports(csv_lines, read_table(spark, data_dir, "loan_documents"))


SOURCE_RECONCILIATION_SQL = f"""
with {CSV_FIELDS_SQL}, {JSON_LOANS_SQL},
sides as (
    select customer_id, {date_sql("loan_date")} as loan_date, {integer_sql("amount")} as amount, 'csv' as side
    from csv_text
    union all select customer_id, loan_date, amount, 'json' from json_typed)
select customer_id, loan_date, amount,
    count(*) filter (side = 'csv') as csv_count, count(*) filter (side = 'json') as json_count
from sides where customer_id != '' and loan_date is not null and amount is not null
group by all having csv_count != json_count"""


def json_records_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export ``borrowers`` as JSON records with explicit nulls, and return each record with its parsed values."""
    path = f"{create_scratch_folder(spark, 'export')}/borrowers"
    write_json_records(read_table(spark, data_dir, "borrowers"), path)
    return read_json_records(spark, path, TABLE_SCHEMAS["borrowers"])
