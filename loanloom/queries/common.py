"""Layouts, DataFrame helpers and SQL fragments shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from loanloom.functions.sql import with_sql_columns
from loanloom.primitives import Layout, transform_rows
from loanloom.primitives.base import Calls

GLOBAL_LAYOUT = Layout(key="loan_id", time="loan_date")
PER_CUSTOMER_LAYOUT = Layout(key="loan_id", time="loan_date", group=("customer_id",))


def compute_loan_transforms(
    loans: DataFrame, calls: Calls, layout: Layout = GLOBAL_LAYOUT
) -> DataFrame:
    """Apply the transforms and return ``loan_id`` plus one column per transform."""
    input_columns = dict.fromkeys(
        [
            *layout.order,
            *layout.group,
            *(column for call in calls.values() for column in call.columns),
        ]
    )
    return transform_rows(loans.select(*input_columns), layout, calls).select(
        "loan_id", *calls
    )


def cast_to_whole_seconds(df: DataFrame, *duration_columns: str) -> DataFrame:
    """Cast duration columns to bigint, since differences between dates have no fractional seconds."""
    return with_sql_columns(
        df, {column: f"bigint({column})" for column in duration_columns}
    )


def date_sql(expr: str) -> str:
    """Build DuckDB SQL to parse a day/month/year date."""
    return f"if(regexp_full_match({expr}, '\\d\\d?/\\d\\d?/\\d{{4}}'), try_strptime({expr}, '%d/%m/%Y')::date, null)"


def integer_sql(expr: str, data_type: str = "bigint") -> str:
    """Build DuckDB SQL to parse an integer."""
    return f"if(regexp_full_match({expr}, '[+-]?\\d+'), try_cast({expr} as {data_type}), null)"


def money_sql(expr: str) -> str:
    """Build DuckDB SQL to parse a CSV amount as ``decimal(10, 0)``."""
    return f"if(regexp_full_match({expr}, '[+-]?(\\d+\\.?\\d*|\\.\\d+)'), try_cast({expr} as decimal(10, 0)), null)"


LOAN_FIELDS_SQL = (
    "customer_id, loan_date, amount, fee, loan_status, term, annual_income"
)

IS_VALID_LOAN_SQL = """(customer_id is not null and loan_date is not null and amount is not null and fee is not null
    and annual_income is not null and loan_status in (0, 1) and term in ('short', 'long'))"""

CSV_FIELDS_SQL = """
csv_split as (
    select *, list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
        lambda field: nullif(if(field like '"%"', replace(field[2:-2], '""', '"'), field), '')) as fields
    from loan_csv_lines where line_no != 1 and trim(line_text) != ''),
csv_text as (
    select *, fields[1] as customer_id, fields[2] as loan_date, fields[3] as amount, fields[4] as fee,
        fields[5] as loan_status, fields[6] as term, fields[7] as annual_income
    from csv_split)"""

JSON_LOANS_SQL = f"""
well_formed as (
    select document_id, json_extract(body, '$.data[*]') as entries
    from (select document_id, if(json_valid(json_text), json_text, null) as body from loan_documents)
    where json_type(body, '$.data') = 'ARRAY'),
json_entries as (
    select document_id, (generate_subscripts(entries, 1) - 1)::int as entry_position,
        json_extract(unnest(entries), '$.loans[*]') as items
    from well_formed),
json_items as (
    select document_id, entry_position, (generate_subscripts(items, 1) - 1)::int as loan_position, unnest(items) as item
    from json_entries),
json_text_loans as (
    select document_id, entry_position, loan_position, item ->> 'customer_ID' as customer_id,
        item ->> 'loan_date' as loan_date, item ->> 'amount' as amount, item ->> 'fee' as fee,
        item ->> 'loan_status' as loan_status, item ->> 'term' as term, item ->> 'annual_income' as annual_income
    from json_items),
json_typed as (
    select document_id, entry_position, loan_position, customer_id, {date_sql("loan_date")} as loan_date,
        {integer_sql("amount")} as amount, {integer_sql("fee")} as fee,
        {integer_sql("loan_status", "smallint")} as loan_status, term, {integer_sql("annual_income")} as annual_income
    from json_text_loans),
json_cells as (
    select document_id, entry_position, loan_position,
        unnest(range(7)) as field_position,
        unnest(string_split('{LOAN_FIELDS_SQL}', ', ')) as field_name,
        unnest([r.customer_id, r.loan_date, r.amount, r.fee, r.loan_status, r.term, r.annual_income]) as raw_value,
        unnest([t.customer_id, t.loan_date::text, t.amount::text, t.fee::text, t.loan_status::text, t.term,
            t.annual_income::text]) as typed_value
    from json_text_loans r join json_typed t using (document_id, entry_position, loan_position)),
json_unreadable as (select * from json_cells where raw_value is not null and typed_value is null),
json_accepted as (select * from json_typed where document_id not in (select document_id from json_unreadable))"""

SUMMARY_AGGREGATES_SQL = """min(loan_date) as min_date, max(loan_date) as max_date, avg(loan_status) as default_ratio,
    avg(if(term = 'long', 1, 0)) filter (loan_id is not null) as long_ratio,
    min(fee) as min_fee, max(fee) as max_fee, avg(fee) as mean_fee,
    min(amount) as min_amount, max(amount) as max_amount, avg(amount) as mean_amount"""

DAYS_TO_NEW_YEAR_SQL = """if(
    loan_date - make_date(year(loan_date), 1, 1) <= make_date(year(loan_date) + 1, 1, 1) - loan_date,
    make_date(year(loan_date), 1, 1) - loan_date, make_date(year(loan_date) + 1, 1, 1) - loan_date)"""


def mode_sql(table: str, group_keys: str, value: str) -> str:
    """Build DuckDB SQL for each group's non-null mode as ``mode_<value>``, breaking ties by smallest value."""
    return f"""(select {group_keys}, first({value} order by n desc, {value}) as mode_{value}
        from (select {group_keys}, {value}, count(*) as n from {table} where {value} is not null group by all)
        group by all)"""
