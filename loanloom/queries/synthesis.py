"""Feature synthesis jobs that derive features from logical types and the requested primitives."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from loanloom.functions.sql import with_sql_columns
from loanloom.jobs.features import (
    build_customer_feature_matrix,
    build_loan_entity_set,
    build_feature_matrix_at_cutoffs,
    write_feature_records,
)
from loanloom.jobs.lending_primitives import COST_RATE, GINI, LONGEST_DEFAULT_STREAK
from loanloom.logical_types import CATEGORICAL, NUMERIC
from loanloom.plans.entities import Entity, EntitySet, Relationship, normalize
from loanloom.plans.features import define_features, describe_features
from loanloom.plans.synthesis import (
    PackedMatrix,
    compute_named,
    compute_packed,
    to_long,
    with_plain_names,
)
from loanloom.primitives import (
    AGGREGATIONS,
    TRANSFORMS,
    Aggregation,
    Transform,
    aggregation,
    transform,
)
from loanloom.primitives.transform_kinds import DecayTransform, OrderedTransform
from loanloom.queries.common import (
    DAYS_TO_NEW_YEAR_SQL,
    cast_to_whole_seconds,
    mode_sql,
)
from loanloom.sources.sinks import write_json_records
from loanloom.sources.tables import read_table
from loanloom.workspace import create_scratch_folder

MID_2022 = date(2022, 6, 30)
LOAN_BOOK_END_DATE = date(2024, 1, 1)

_NUMERIC_AGGREGATIONS = ("max", "mean", "min")
_CATEGORICAL_AGGREGATIONS = ("mode", "num_unique")
_DATE_PARTS = ("day", "day_of_year", "month", "year")


def _build_column_feature_names(
    aggregations: Sequence[str], columns: Sequence[str]
) -> dict[str, str]:
    return {
        f"{agg}_{column}": f"{agg.upper()}(loans.{column})"
        for agg in aggregations
        for column in columns
    }


def _build_transform_feature_names(
    aggregations: Sequence[str], transforms: Sequence[str], inputs: str = "loan_date"
) -> dict[str, str]:
    return {
        f"{agg}_{transform_name}": f"{agg.upper()}(loans.{transform_name.upper()}({inputs}))"
        for agg in aggregations
        for transform_name in transforms
    }


# Column aliases for the 28 default features.
DEFAULT_COLUMNS = {
    "annual_income": "annual_income",
    "loan_count": "COUNT(loans)",
    **_build_column_feature_names(_NUMERIC_AGGREGATIONS, ("amount", "fee")),
    **_build_column_feature_names(_CATEGORICAL_AGGREGATIONS, ("loan_status", "term")),
    **_build_transform_feature_names(
        _NUMERIC_AGGREGATIONS, ("distance_to_holiday", "time_since_previous")
    ),
    **_build_transform_feature_names(_CATEGORICAL_AGGREGATIONS, _DATE_PARTS),
    **_build_transform_feature_names(
        ["percent_true"], ("is_month_end", "is_month_start")
    ),
}
MIN_MAX_GAP_COLUMNS = ("max_time_since_previous", "min_time_since_previous")


def _compute_customer_features(
    loans: DataFrame,
    transforms: Sequence[str | Transform] | None,
    aggregations: Sequence[str | Aggregation] | None,
    columns: dict[str, str],
    **options: object,
) -> DataFrame:
    """Define all features for the given primitives, then compute only those in ``columns`` (alias to feature name)."""
    entities = build_loan_entity_set(loans)
    features = define_features(entities, "customers", transforms, aggregations)
    return compute_named(entities, "customers", features, columns, **options)


_FIRST_INCOME_TEMPLATE = "(select {}, first(annual_income order by loan_id) as annual_income from book group by all)"
_CUSTOMERS_SQL = _FIRST_INCOME_TEMPLATE.format("customer_id")


def build_default_features_sql(
    keys: str = "customer_id",
    sequence: str = "",
    visible: str = "true",
    targets: str = "",
) -> str:
    """Build DuckDB SQL for the default features over the loans in ``book`` that match the ``visible`` predicate.

    ``sequence`` is the window partition clause for the time between loans. ``targets`` is an optional relation with
    a customer ID and income per row; it defines the output rows instead of grouping ``book`` by ``keys``.
    """
    targets_join = f"join {targets} using (customer_id)" if targets else ""
    agg_templates = {
        "max": "max({})",
        "mean": "avg({})",
        "min": "min({})",
        "num_unique": "count(distinct {})",
    }
    agg_templates["percent_true"] = "avg(if({}, 1, 0))"
    agg_exprs = [
        f"{template.format(column.removeprefix(f'{agg}_'))} as {column}"
        for column in DEFAULT_COLUMNS
        for agg, template in agg_templates.items()
        if column.startswith(f"{agg}_")
    ]
    categorical_columns = ("loan_status", "term", *_DATE_PARTS)
    mode_joins = [
        f"left join {mode_sql('derived', keys, column)} using ({keys})"
        for column in categorical_columns
    ]
    count_prefixes = ("loan_count", "num_unique")
    select_exprs = [
        f"coalesce({name}, 0) as {name}" if name.startswith(count_prefixes) else name
        for name in DEFAULT_COLUMNS
    ]
    return f"""(
with transformed as (
    select *, day(loan_date)::int as day, dayofyear(loan_date)::int as day_of_year, month(loan_date)::int as month,
        year(loan_date)::int as year, loan_date = last_day(loan_date) as is_month_end,
        day(loan_date) = 1 as is_month_start, {DAYS_TO_NEW_YEAR_SQL} as distance_to_holiday,
        (loan_date - lag(loan_date) over ({sequence} order by loan_date, loan_id)) * 86400 as time_since_previous
    from book),
derived as (select * from transformed {targets_join} where {visible})
select {keys}, {", ".join(select_exprs)}
from {targets or _FIRST_INCOME_TEMPLATE.format(keys)}
left join (select {keys}, count(*) as loan_count, {", ".join(agg_exprs)} from derived group by all) using ({keys})
{" ".join(mode_joins)})"""


_BOOK_CTE = "book as (select * from loans where customer_id is not null)"


def synthesis_customer_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default features with time between loans partitioned by customer, keeping customers independent."""
    matrix = _compute_customer_features(
        read_table(spark, data_dir, "loans"),
        None,
        None,
        DEFAULT_COLUMNS,
        scope="entity",
    )
    return cast_to_whole_seconds(matrix, *MIN_MAX_GAP_COLUMNS)


SYNTHESIS_CUSTOMER_SCOPE_SQL = f"""
with {_BOOK_CTE} select * from {build_default_features_sql(sequence="partition by customer_id")}"""


def synthesis_at_cutoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the default features as of a fixed cutoff date, so results are reproducible as newer loans are added."""
    matrix = _compute_customer_features(
        read_table(spark, data_dir, "loans"),
        None,
        None,
        DEFAULT_COLUMNS,
        cutoff=MID_2022,
    )
    return cast_to_whole_seconds(matrix, *MIN_MAX_GAP_COLUMNS)


SYNTHESIS_AT_CUTOFF_SQL = f"""
with {_BOOK_CTE} select * from {build_default_features_sql(visible=f"loan_date <= '{MID_2022}'")}"""


def synthesis_at_cutoff_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time default features per customer and cutoff date, using loans on or before that date."""
    cutoffs = read_table(spark, data_dir, "cutoff_times")
    matrix, _ = build_feature_matrix_at_cutoffs(
        read_table(spark, data_dir, "loans"), cutoffs
    )
    aliases = {feature_name: alias for alias, feature_name in DEFAULT_COLUMNS.items()}
    return cast_to_whole_seconds(
        matrix.withColumnsRenamed(aliases), *MIN_MAX_GAP_COLUMNS
    )


_CUTOFFS_SQL = (
    f"(select * from cutoff_times left join {_CUSTOMERS_SQL} using (customer_id))"
)
SYNTHESIS_AT_CUTOFF_TIMES_SQL = f"""
with {_BOOK_CTE} select * from cutoff_times
join {build_default_features_sql("cutoff_id", visible="loan_date <= cutoff_date", targets=_CUTOFFS_SQL)} using (cutoff_id)"""


def feature_stacking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return aggregates of logarithms and logarithms of aggregates in long format, and write their definitions."""
    loans = read_table(spark, data_dir, "loans")
    matrix, features = build_customer_feature_matrix(
        loans, ["natural_logarithm"], ["count", "max", "mean"]
    )
    write_json_records(
        describe_features(spark, features),
        f"{create_scratch_folder(spark, 'stacking')}/definitions",
    )
    return to_long(matrix, ["customer_id"]).selectExpr(
        "customer_id", "feature_name", "number_value as feature_value"
    )


FEATURE_STACKING_SQL = f"""
with {_BOOK_CTE},
logged as (select *, if(amount > 0, ln(amount), null) as ln_amount, if(fee > 0, ln(fee), null) as ln_fee from book),
base as (
    select customer_id,
        unnest(['annual_income', 'COUNT(loans)', 'MAX(loans.amount)', 'MAX(loans.fee)', 'MEAN(loans.amount)',
            'MEAN(loans.fee)']) as feature_name,
        unnest([first(annual_income order by loan_id), count(*), max(amount), max(fee), avg(amount), avg(fee)])
            as feature_value
    from book group by customer_id)
select * from base
union all
select customer_id, 'NATURAL_LOGARITHM(' || feature_name || ')', if(feature_value > 0, ln(feature_value), null)
from base
union all
select customer_id,
    unnest(['MAX(loans.NATURAL_LOGARITHM(amount))', 'MAX(loans.NATURAL_LOGARITHM(fee))',
        'MEAN(loans.NATURAL_LOGARITHM(amount))', 'MEAN(loans.NATURAL_LOGARITHM(fee))']),
    unnest([max(ln_amount), max(ln_fee), avg(ln_amount), avg(ln_fee)])
from logged group by customer_id"""


def synthesis_column_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate binary transforms of amount and fee, using both operand orders only for non-commutative ones."""
    pairs = {
        "amount_plus_fee": "ADD_NUMERIC(amount, fee)",
        "amount_times_fee": "MULTIPLY_NUMERIC(amount, fee)",
        "amount_over_fee": "DIVIDE_NUMERIC(amount, fee)",
        "fee_over_amount": "DIVIDE_NUMERIC(fee, amount)",
    }
    columns = {
        **{
            f"{agg}_{pair}": f"{agg.upper()}(loans.{pairs[pair]})"
            for agg in ("max", "mean")
            for pair in pairs
        },
        "percent_true_amount_gt_fee": "PERCENT_TRUE(loans.GREATER_THAN(amount, fee))",
        "percent_true_fee_gt_amount": "PERCENT_TRUE(loans.GREATER_THAN(fee, amount))",
    }
    # Cast to double to avoid integer overflow when multiplying large amounts.
    loans = with_sql_columns(
        read_table(spark, data_dir, "loans"),
        {"amount": "double(amount)", "fee": "double(fee)"},
    )
    transform_names = (
        "add_numeric",
        "multiply_numeric",
        "divide_numeric",
        "greater_than",
    )
    transforms = [transform(name).on("loans") for name in transform_names]
    return _compute_customer_features(
        loans, transforms, ["max", "mean", "percent_true"], columns
    )


_PAIRWISE_COLUMNS = (
    "amount_plus_fee",
    "amount_times_fee",
    "amount_over_fee",
    "fee_over_amount",
)
SYNTHESIS_COLUMN_PAIRS_SQL = f"""
with {_BOOK_CTE}
select customer_id, {", ".join(f"{agg}({pair}) as {agg}_{pair}" for agg in ("max", "mean") for pair in _PAIRWISE_COLUMNS)},
    avg(if(amount > fee, 1, 0)) as percent_true_amount_gt_fee, avg(if(fee > amount, 1, 0)) as percent_true_fee_gt_amount
from (select *, amount::double + fee as amount_plus_fee, amount::double * fee as amount_times_fee,
    amount / nullif(fee, 0) as amount_over_fee, fee / nullif(amount, 0) as fee_over_amount from book)
group by customer_id"""


def synthesis_flag_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine per-customer boolean flags at depth 3, e.g. having both a weekend loan and a month-end loan."""
    transforms = [
        "is_weekend",
        "is_month_end",
        "and",
        "or",
        "not",
        "multiply_boolean",
        "multiply_numeric_boolean",
    ]
    matrix, _ = build_customer_feature_matrix(
        read_table(spark, data_dir, "loans"), transforms, ["any"], max_depth=3
    )
    return to_long(matrix, ["customer_id"]).drop("text_value")


_AT_END, _ON_WEEKEND = (
    f"ANY(loans.{flag}(loan_date))" for flag in ("IS_MONTH_END", "IS_WEEKEND")
)
_FLAG_COMBINATIONS = {
    "annual_income": "annual_income",
    _AT_END: "at_end",
    _ON_WEEKEND: "on_weekend",
    f"NOT({_AT_END})": "not at_end",
    f"NOT({_ON_WEEKEND})": "not on_weekend",
    f"AND({_ON_WEEKEND}, {_AT_END})": "on_weekend and at_end",
    f"OR({_ON_WEEKEND}, {_AT_END})": "on_weekend or at_end",
    f"MULTIPLY_BOOLEAN({_ON_WEEKEND}, {_AT_END})": "on_weekend::int * at_end::int",
    f"MULTIPLY_NUMERIC_BOOLEAN(annual_income, {_AT_END})": "annual_income * at_end::int",
    f"MULTIPLY_NUMERIC_BOOLEAN(annual_income, {_ON_WEEKEND})": "annual_income * on_weekend::int",
}
SYNTHESIS_FLAG_COMBINATIONS_SQL = f"""
with {_BOOK_CTE},
flags as (
    select customer_id, count(*) filter (loan_date = last_day(loan_date)) > 0 as at_end,
        count(*) filter (isodow(loan_date) > 5) > 0 as on_weekend
    from book group by all)
select customer_id, unnest({list(_FLAG_COMBINATIONS)}) as feature_name,
    unnest([{", ".join(f"({expr})::double" for expr in _FLAG_COMBINATIONS.values())}]) as number_value
from flags join {_CUSTOMERS_SQL} using (customer_id)"""


def synthesis_ordered_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's max and mean of the global cumulative sum, difference and percentile of amount."""
    transforms = ("cum_sum", "diff", "percentile")
    aggregations = ("max", "mean")
    columns = _build_transform_feature_names(aggregations, transforms, "amount")
    return _compute_customer_features(
        read_table(spark, data_dir, "loans"), transforms, aggregations, columns
    )


SYNTHESIS_ORDERED_TRANSFORMS_SQL = f"""
with {_BOOK_CTE},
in_time as (
    select loan_id, (sum(amount) over w)::bigint as cum_sum, amount - lag(amount) over w as diff
    from book where loan_date is not null window w as (order by loan_date, loan_id)),
by_amount as (
    select loan_id, (rank() over w + count(*) over w) / 2 / count(*) over () as percentile
    from book where amount is not null window w as (order by amount))
select customer_id, max(cum_sum) as max_cum_sum, max(diff) as max_diff, max(percentile) as max_percentile,
    avg(cum_sum) as mean_cum_sum, avg(diff) as mean_diff, avg(percentile) as mean_percentile
from book left join in_time using (loan_id) left join by_amount using (loan_id) group by customer_id"""


def synthesis_type_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize features with logical type overrides, treating loan status as numeric and fee as categorical."""
    loans = read_table(spark, data_dir, "loans")
    type_overrides = {"loan_status": NUMERIC, "fee": CATEGORICAL}
    return to_long(
        build_customer_feature_matrix(
            loans, [], ["mean", "mode", "num_unique"], type_overrides
        ).matrix,
        ["customer_id"],
    )


SYNTHESIS_TYPE_OVERRIDES_SQL = f"""
with {_BOOK_CTE},
plain as (
    select customer_id, first(annual_income order by loan_id) as income, avg(amount) as amount,
        avg(loan_status) as status, count(distinct fee) as fees, count(distinct term) as terms
    from book group by customer_id)
select customer_id,
    unnest(['annual_income', 'MEAN(loans.amount)', 'MEAN(loans.loan_status)', 'MODE(loans.fee)', 'MODE(loans.term)',
        'NUM_UNIQUE(loans.fee)', 'NUM_UNIQUE(loans.term)']) as feature_name,
    unnest([income, amount, status, mode_fee, null, fees, terms]) as number_value,
    unnest([null, null, null, null, mode_term, null, null]) as text_value
from plain left join {mode_sql("book", "customer_id", "fee")} using (customer_id)
left join {mode_sql("book", "customer_id", "term")} using (customer_id)"""


def custom_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's min, max and mean annualized loan cost rate using a custom transform."""
    columns = {
        "loan_count": "COUNT(loans)",
        **_build_transform_feature_names(
            _NUMERIC_AGGREGATIONS, ["cost_rate"], "fee, amount, term"
        ),
    }
    return _compute_customer_features(
        read_table(spark, data_dir, "loans"),
        [COST_RATE],
        ["count", *_NUMERIC_AGGREGATIONS],
        columns,
    )


CUSTOM_TRANSFORM_SQL = f"""
with {_BOOK_CTE}
select customer_id, count(*) as loan_count, max(rate) as max_cost_rate, avg(rate) as mean_cost_rate,
    min(rate) as min_cost_rate
from (select *,
        if(amount > 0, fee / amount * 365 / case term when 'short' then 30 when 'long' then 180 end, null) as rate
    from book)
group by customer_id"""


def custom_aggregation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute two custom aggregations: the Gini coefficient of absolute amounts and the longest default streak."""
    columns = {
        "gini_absolute_amount": "GINI(loans.ABSOLUTE(amount))",
        "longest_default_streak": "LONGEST_DEFAULT_STREAK(loans.loan_status)",
    }
    loans = read_table(spark, data_dir, "loans")
    return _compute_customer_features(
        loans, ["absolute"], [GINI, LONGEST_DEFAULT_STREAK], columns
    )


CUSTOM_AGGREGATION_SQL = f"""
with {_BOOK_CTE},
differences as (
    select customer_id, abs(amount) as size,
        abs(amount) * count(amount) over w - sum(abs(amount)) over w as above_smaller
    from book window w as (partition by customer_id order by abs(amount))),
runs as (
    select customer_id, loan_status, row_number() over (partition by customer_id order by loan_date, loan_id)
        - row_number() over (partition by customer_id, loan_status order by loan_date, loan_id) as run
    from book where loan_date is not null),
streaks as (select customer_id, count(*) as length from runs where loan_status = 1 group by customer_id, run)
select customer_id, sum(above_smaller) / nullif(count(size) * sum(size), 0) as gini_absolute_amount,
    (select coalesce(max(length), 0) from streaks s where s.customer_id = d.customer_id) as longest_default_streak
from differences d group by customer_id"""


def synthesis_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize features across two relationships: customers to orders, and orders to line items."""
    entities = EntitySet(
        [
            Entity(
                "customer", read_table(spark, data_dir, "customer"), key="c_custkey"
            ),
            Entity("orders", read_table(spark, data_dir, "orders"), key="o_orderkey"),
            Entity("lines", read_table(spark, data_dir, "lineitem")),
        ],
        [
            Relationship("customer", "orders", "o_custkey"),
            Relationship("orders", "lines", "l_orderkey"),
        ],
    )
    features = define_features(
        entities, "customer", [], ["count", "max", "mean", "mode", "sum"]
    )
    columns = {
        "c_mktsegment": "c_mktsegment",
        "order_count": "COUNT(orders)",
        "line_count": "COUNT(lines)",
        "mean_totalprice": "MEAN(orders.o_totalprice)",
        "mode_orderpriority": "MODE(orders.o_orderpriority)",
        "mean_quantity": "MEAN(lines.l_quantity)",
        "mean_order_line_count": "MEAN(orders.COUNT(lines))",
        "max_order_quantity": "MAX(orders.SUM(lines.l_quantity))",
    }
    return compute_named(entities, "customer", features, columns)


SYNTHESIS_ORDER_LINES_SQL = f"""
with per_order as (
    select o_custkey as c_custkey, o_orderkey, if(isfinite(o_totalprice), o_totalprice, null) as price,
        o_orderpriority as orderpriority, count(l_orderkey) as lines,
        coalesce(sum(l_quantity) filter (isfinite(l_quantity)), 0) as quantity,
        count(*) filter (isfinite(l_quantity)) as quantities
    from orders left join lineitem on l_orderkey = o_orderkey group by all)
select c_custkey, c_mktsegment, count(o_orderkey) as order_count, coalesce(sum(lines), 0)::bigint as line_count,
    avg(price) as mean_totalprice, mode_orderpriority, sum(quantity) / nullif(sum(quantities), 0) as mean_quantity,
    avg(lines) as mean_order_line_count, max(quantity) as max_order_quantity
from customer left join per_order using (c_custkey)
left join {mode_sql("per_order", "c_custkey", "orderpriority")} using (c_custkey) group by all"""


def synthesis_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Synthesize one row of activity features per user from a flat, timestamped event log with no primary key."""
    events = read_table(spark, data_dir, "events").select(
        "user_id", "ts", "event_type", "value"
    )
    entities = normalize(Entity("events", events, time_index="ts"), "users", "user_id")
    transforms = ["hour", "is_weekend", "time_since_previous"]
    columns = {
        "event_count": "COUNT(events)",
        "mean_value": "MEAN(events.value)",
        "max_value": "MAX(events.value)",
        "mode_event_type": "MODE(events.event_type)",
        "num_unique_event_type": "NUM_UNIQUE(events.event_type)",
        "mode_hour": "MODE(events.HOUR(ts))",
        "percent_true_is_weekend": "PERCENT_TRUE(events.IS_WEEKEND(ts))",
        "mean_time_since_previous": "MEAN(events.TIME_SINCE_PREVIOUS(ts))",
        "max_time_since_previous": "MAX(events.TIME_SINCE_PREVIOUS(ts))",
    }
    return compute_named(
        entities,
        "users",
        define_features(entities, "users", transforms),
        columns,
        scope="entity",
    )


SYNTHESIS_USER_EVENTS_SQL = f"""
with activity as (
    select user_id, event_type, if(isfinite(value), value, null) as value, hour(ts)::int as hour,
        isodow(ts) > 5 as is_weekend,
        (epoch_us(ts) - lag(epoch_us(ts)) over (partition by user_id order by ts)) / 1e6 as gap
    from events where user_id is not null)
select user_id, count(*) as event_count, avg(value) as mean_value, max(value) as max_value, mode_event_type,
    count(distinct event_type) as num_unique_event_type, mode_hour,
    avg(if(is_weekend, 1, 0)) as percent_true_is_weekend,
    avg(gap) as mean_time_since_previous, max(gap) as max_time_since_previous
from activity left join {mode_sql("activity", "user_id", "event_type")} using (user_id)
left join {mode_sql("activity", "user_id", "hour")} using (user_id) group by all"""


def feature_request_any_primitives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute features for the selected customers from JSON documents, then write the matrix and its definitions.

    The request combines non-default built-in primitives, parameterized primitives and custom primitives.
    """
    result = write_feature_records(
        read_table(spark, data_dir, "loan_documents"),
        f"{create_scratch_folder(spark, 'request')}/answer",
        transforms=[
            "weekday",
            "is_weekend",
            transform("diff").on("loans"),
            COST_RATE.on("loans"),
        ],
        aggregations=[
            "sum",
            "std",
            "entropy",
            "num_true",
            aggregation("count_greater_than", threshold=100),
            GINI,
        ],
        customers=read_table(spark, data_dir, "selected_customers"),
    )
    return with_plain_names(result.matrix)


def synthesis_full_catalogue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute about 30,000 features per customer, packed into one array per type, and write their definitions."""
    matrix = build_full_catalogue_matrix(
        read_table(spark, data_dir, "loans"),
        read_table(spark, data_dir, "holiday_calendar"),
    )
    write_json_records(
        matrix.describe(), f"{create_scratch_folder(spark, 'catalogue')}/definitions"
    )
    return matrix.rows


def build_full_catalogue_matrix(loans: DataFrame, calendar: DataFrame) -> PackedMatrix:
    """Build a feature matrix from every applicable built-in primitive, stacked to depth 2.

    Customers have no time index, so order-dependent transforms apply to loans only. Numeric scalar operands are set
    to 12 (months per year), since their defaults would leave the input unchanged.
    """
    transforms = []
    for primitive in map(as_of_end, TRANSFORMS.values()):
        if "value" in primitive.parameters and primitive.inputs == (NUMERIC,):
            primitive = primitive.using(value=12)
        is_order_dependent = isinstance(primitive, OrderedTransform | DecayTransform)
        transforms.append(primitive.on("loans") if is_order_dependent else primitive)
    entities = build_loan_entity_set(loans)
    features = define_features(
        entities, "customers", transforms, map(as_of_end, AGGREGATIONS.values())
    )
    return compute_packed(entities, "customers", features, calendar=calendar)


def as_of_end(primitive: Transform | Aggregation) -> Transform | Aggregation:
    """Measure elapsed time at ``LOAN_BOOK_END_DATE``, not now. Unlike a run-level cutoff, this keeps undated loans."""
    return (
        primitive.using(cutoff=LOAN_BOOK_END_DATE)
        if "cutoff" in primitive.parameters
        else primitive
    )
