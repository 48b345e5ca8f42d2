"""Process a table of requests in a single batch job.

A request has a ``request_id``, an ``endpoint`` (``raw`` or ``engineer``), ``customer_ids`` (null means all customers),
and ``transform_names`` and ``aggregation_names`` (null means the defaults). Requests are independent of each other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanloom.functions.sql import with_sql_columns, literal, select
from loanloom.functions.times import SECONDS_PER_DAY
from loanloom.jobs.features import build_loan_entity_set
from loanloom.operators.joins import lookup_join, many_to_many_join
from loanloom.operators.validation import split_by_validity, with_violations
from loanloom.plans.features import Feature, define_features
from loanloom.plans.synthesis import compute_features, to_long
from loanloom.primitives import DEFAULT_AGGREGATIONS, DEFAULT_TRANSFORMS
from loanloom.schema import LOAN_FIELDS
from loanloom.workspace import materialize, shuffle_width

# The only default transform whose values depend on which other customers are selected.
_GAP_PRIMITIVE = "time_since_previous"
_ALL_CUSTOMERS = "everyone"


def answer_raw_requests(
    requests: DataFrame, loans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the loans selected by each ``raw`` request, split into valid loans and those with ``violations``."""
    raw_requests = requests.filter("endpoint = 'raw'").select(
        "request_id", "customer_ids"
    )
    selected = _join_requests_to_rows(
        raw_requests, with_violations(loans, LOAN_FIELDS), row_key="loan_id"
    )
    return split_by_validity(
        selected.select("request_id", *loans.columns, "violations"), LOAN_FIELDS
    )


def answer_feature_requests(
    requests: DataFrame, loans: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return a row per ``engineer`` request, customer and feature, and rejected requests with their ``unknown_names``.

    A request is rejected if it names a primitive outside the defaults. Features that depend only on a customer's own
    loans are computed once and shared by all requests.
    """
    transforms = literal(DEFAULT_TRANSFORMS)
    aggregations = literal(DEFAULT_AGGREGATIONS)
    validated = (
        requests.filter("endpoint = 'engineer'")
        .selectExpr(
            "request_id",
            "customer_ids",
            f"if(customer_ids is null, '{_ALL_CUSTOMERS}', string(request_id)) as selection",
            f"coalesce(transform_names, {transforms}) as transforms",
            f"coalesce(aggregation_names, {aggregations}) as aggregations",
        )
        .withColumn(
            "unknown_names",
            F.expr(
                f"array_union(array_except(transforms, {transforms}), array_except(aggregations, {aggregations}))"
            ),
        )
    )
    rejected = validated.filter("size(unknown_names) > 0").select(
        "request_id", "unknown_names"
    )
    valid = validated.filter("size(unknown_names) = 0")

    entities = build_loan_entity_set(loans)
    features = define_features(entities, "customers")
    gap_features = [
        feature for feature in features if _GAP_PRIMITIVE in _primitive_names(feature)
    ]
    shared = materialize(
        compute_features(
            entities, "customers", [f for f in features if f not in gap_features]
        )
    )

    flagged = valid.selectExpr(
        "request_id",
        "customer_ids",
        "selection",
        f"{_requested_flags_sql(features)} as wanted",
    )
    gaps = _compute_gap_features(
        valid.filter(f"array_contains(transforms, '{_GAP_PRIMITIVE}')"),
        loans,
        gap_features,
    )
    matrix = _join_requests_to_rows(flagged, shared, row_key="customer_id").join(
        gaps, ["selection", "customer_id"], "left"
    )

    names = literal([feature.name for feature in features])
    unpivoted = to_long(
        matrix.drop("selection"), ["request_id", "customer_id", "wanted"]
    )
    return (
        unpivoted.filter(
            f"element_at(wanted, int(array_position({names}, feature_name)))"
        ).drop("wanted"),
        rejected,
    )


def _join_requests_to_rows(
    requests: DataFrame, df: DataFrame, row_key: str
) -> DataFrame:
    """Join each request to its customers' rows, keeping all columns from both sides except ``customer_ids``.

    A request for all customers has no join key, so it is replicated to every shard of ``df`` instead.
    """
    matched = many_to_many_join(
        df, _explode_customer_ids(requests), ["customer_id"], row_key, "request_id"
    )

    num_shards = 4 * shuffle_width(df.sparkSession)
    unfiltered_requests = requests.filter("customer_ids is null").drop("customer_ids")
    replicated = unfiltered_requests.selectExpr(
        "*", f"explode(sequence(0L, {num_shards - 1}L)) as _shard"
    )
    sharded = df.selectExpr("*", f"pmod(xxhash64({row_key}), {num_shards}) as _shard")
    return matched.unionByName(
        lookup_join(sharded, replicated, ["_shard"], row_key=row_key).drop("_shard")
    )


def _explode_customer_ids(requests: DataFrame) -> DataFrame:
    """Explode ``customer_ids`` into one row per request and distinct ``customer_id``."""
    return requests.withColumn(
        "customer_id", F.explode(F.array_distinct("customer_ids"))
    ).drop("customer_ids")


def _compute_gap_features(
    requests: DataFrame, loans: DataFrame, features: list[Feature]
) -> DataFrame:
    """Compute the max, min and mean time since the selection's previous loan, per selection and customer.

    Only the first loan of a day can have a non-zero gap, so it is enough to find that loan's customer. This needs one
    row per customer and day, and avoids sorting each selection's loans.
    """
    daily = materialize(
        loans.filter("customer_id is not null and loan_date is not null")
        .groupBy("customer_id", "loan_date")
        .agg(F.min("loan_id").alias("first_loan_id"), F.count("*").alias("loans"))
    )
    requested_customers = _explode_customer_ids(
        requests.select("selection", "customer_ids")
    )
    selected = many_to_many_join(
        daily, requested_customers, ["customer_id"], "loan_date", "selection"
    )
    if not requests.filter("customer_ids is null").isEmpty():
        selected = selected.unionByName(
            daily.withColumn("selection", F.lit(_ALL_CUSTOMERS))
        )

    first_loans = selected.groupBy("selection", "loan_date").agg(
        F.min_by("customer_id", "first_loan_id").alias("customer_id")
    )
    prev_day = "lag(loan_date) over (partition by selection order by loan_date)"
    gaps = with_sql_columns(
        first_loans,
        {"gap": f"datediff(loan_date, {prev_day}) * {SECONDS_PER_DAY}L", "opened": "1"},
    )

    per_customer = (
        selected.unionByName(gaps, allowMissingColumns=True)
        .groupBy("selection", "customer_id")
        .agg(
            F.expr("sum(loans) - count(opened) as zeros"),
            *(
                F.expr(f"{function}(gap) as {function}_gap")
                for function in ("count", "sum", "min", "max")
            ),
        )
    )
    statistics = {
        "max": "coalesce(max_gap, if(zeros > 0, 0, null))",
        "min": "if(zeros > 0, 0, min_gap)",
        "mean": "try_divide(coalesce(sum_gap, 0), count_gap + zeros)",
    }
    feature_exprs = {
        feature.name: statistics[feature.primitive.name] for feature in features
    }
    return select(per_customer, ["selection", "customer_id"], feature_exprs)


def _requested_flags_sql(features: list[Feature]) -> str:
    """Build SQL for an array with one flag per feature, true if the request includes all of its primitives."""
    conditions = (
        " and ".join(
            f"array_contains(transforms || aggregations, '{name}')"
            for name in _primitive_names(feature)
        )
        for feature in features
    )
    return f"array({', '.join(condition or 'true' for condition in conditions)})"


def _primitive_names(feature: Feature) -> list[str]:
    if not feature.primitive:
        return []
    return [
        feature.primitive.name,
        *(
            name
            for dependency in feature.inputs
            for name in _primitive_names(dependency)
        ),
    ]
