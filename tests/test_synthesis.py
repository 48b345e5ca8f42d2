"""Tests for feature synthesis: feature definitions, names and computed values."""

from __future__ import annotations

import re
from datetime import date
from graphlib import CycleError
from itertools import combinations, groupby

import pytest

from loanloom import (
    Entity,
    EntitySet,
    Relationship,
    define_features,
    describe_features,
    synthesize,
)
from loanloom.jobs.features import (
    build_customer_feature_matrix,
    build_loan_entity_set,
    build_feature_matrix_at_cutoffs,
)
from loanloom.jobs.lending_primitives import GINI, LONGEST_DEFAULT_STREAK
from loanloom.operators import hot_keys
from loanloom.plans import synthesis, wide
from loanloom.plans.cutoffs import compute_at_cutoffs
from loanloom.primitives import (
    AGGREGATIONS,
    TRANSFORMS,
    UnknownPrimitiveError,
    aggregation,
    transform,
)
from loanloom.queries.common import JSON_LOANS_SQL
from loanloom.queries.evaluation import feature_screening
from loanloom.queries.synthesis import (
    DEFAULT_COLUMNS,
    feature_request_any_primitives,
    build_full_catalogue_matrix,
)
from loanloom.sources.tables import read_table
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    get_physical_plan,
    collect_rows,
    make_skewed_loans,
)


@pytest.fixture(scope="module")
def loans(spark):
    return frame(spark, make_skewed_loans(300), "loans")


def names(loans, *args, **kwargs):
    return [
        feature.name
        for feature in define_features(
            build_loan_entity_set(loans), "customers", *args, **kwargs
        )
    ]


def test_defaults_define_28_features_ordered_by_depth_and_name(loans):
    assert names(loans) == list(DEFAULT_COLUMNS.values())
    assert len(DEFAULT_COLUMNS) == 28


def test_accepts_empty_lists_and_unused_primitives_but_rejects_unknown_names(loans):
    assert names(loans, [], []) == ["annual_income"]
    assert names(loans, ["day_of_year", "and"], ["count", "count"]) == [
        "annual_income",
        "COUNT(loans)",
    ]
    with pytest.raises(UnknownPrimitiveError):
        names(loans, ["day_of_yaer"])


def test_commutative_primitives_use_each_input_pair_once(loans):
    binary_transforms = [
        transform(name).on("loans") for name in ("add_numeric", "subtract_numeric")
    ]
    assert names(loans, binary_transforms, ["max"])[3:] == [
        "MAX(loans.ADD_NUMERIC(amount, fee))",
        "MAX(loans.SUBTRACT_NUMERIC(amount, fee))",
        "MAX(loans.SUBTRACT_NUMERIC(fee, amount))",
    ]


def test_feature_names_include_non_default_parameters_and_output_indices(loans):
    feature_names = names(
        loans,
        [],
        [
            aggregation("count_less_than", threshold=5),
            "count_less_than",
            "n_most_common",
        ],
    )
    assert {
        "COUNT_LESS_THAN(loans.fee)",
        "COUNT_LESS_THAN(loans.fee, threshold=5)",
    } <= set(feature_names)
    assert feature_names[-3:] == [
        f"N_MOST_COMMON(loans.term)[{index}]" for index in range(3)
    ]


def test_feature_count_is_limited_only_by_max_depth(loans):
    shallow_names = names(loans, ["negate"], ["count"], max_depth=1)
    assert shallow_names == ["annual_income", "COUNT(loans)", "NEGATE(annual_income)"]
    assert len(names(loans, TRANSFORMS, AGGREGATIONS)) > 29_000


def test_describe_features_returns_definitions_as_dataframe(spark, loans):
    features = define_features(
        build_loan_entity_set(loans), "customers", ["year"], ["mode"]
    )
    assert collect_rows(describe_features(spark, features))[::3] == [
        (0, "annual_income", "numeric", 0, None, []),
        (
            3,
            "MODE(loans.YEAR(loan_date))",
            "ordinal",
            2,
            "mode",
            ["loans.YEAR(loan_date)"],
        ),
    ]


def test_empty_input_preserves_output_schema(loans):
    matrix = build_customer_feature_matrix(
        loans.filter("customer_id = 'nobody'")
    ).matrix
    assert matrix.dtypes == build_customer_feature_matrix(loans).matrix.dtypes
    assert matrix.isEmpty()


def test_entity_scope_computes_customers_independently(loans):
    request = (["time_since_previous", "cum_sum"], ["max"])
    customer_filter = "customer_id in ('pool', '1', '2')"
    subset_matrix = build_customer_feature_matrix(
        loans.filter(customer_filter), *request, scope="entity"
    ).matrix
    assert_same_rows(
        subset_matrix,
        build_customer_feature_matrix(
            loans.repartition(5), *request, scope="entity"
        ).matrix.filter(customer_filter),
    )


def test_default_plan_stays_in_jvm_and_pushes_down_filters(spark):
    loans = read_table(spark, get_data_dir("sf0.001"), "loans")
    plan = get_physical_plan(
        build_customer_feature_matrix(loans, cutoff=date(2022, 6, 30)).matrix
    )
    assert "LessThanOrEqual(loan_date,2022-06-30)" in plan
    assert not [
        node for node in ("Python", "Arrow", "Window", "Expand") if node in plan
    ]


@pytest.mark.parametrize("scope", ["table", "entity"])
def test_mixed_aggregations_use_one_shuffle_without_hot_keys(loans, scope):
    aggregations = [
        "mean",
        "mode",
        "median",
        "std",
        "first",
        "entropy",
        "count_above_mean",
    ]
    plan = get_physical_plan(
        build_customer_feature_matrix(loans, None, aggregations, scope=scope).matrix
    )
    assert plan.count(" Exchange ") == 1


def test_features_match_across_small_group_large_group_and_hot_key_paths(
    loans, monkeypatch
):
    transforms = ["year", "time_since_previous", transform("cum_max").on("loans")]
    request = (transforms, ["mode", "median", "n_most_common", LONGEST_DEFAULT_STREAK])
    small_group_matrix = build_customer_feature_matrix(
        loans, *request, scope="entity"
    ).matrix
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 1.0)
    monkeypatch.setattr(hot_keys, "MAX_GATHERED_ROWS", 1)
    split_matrix = build_customer_feature_matrix(loans, *request, scope="entity").matrix
    assert "Union" in get_physical_plan(
        split_matrix
    ) and "collect_list" not in get_physical_plan(split_matrix)
    assert split_matrix.dtypes == small_group_matrix.dtypes
    assert_same_rows(split_matrix, small_group_matrix)


def test_hot_key_handling_preserves_moments_at_cutoffs(spark, loans, monkeypatch):
    cutoff_rows = [
        (customer_id, cutoff_date)
        for customer_id in ("pool", "1")
        for cutoff_date in (date(2020, 3, 1), date(2021, 3, 14))
    ]
    cutoffs = frame(spark, cutoff_rows, "customer_id string, cutoff_date date")
    results = []
    for fraction in (0.0, 1.0):
        monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", fraction)
        assert bool(hot_keys.find_dominant_keys(loans, ["customer_id"])) == bool(
            fraction
        )
        results.append(
            collect_rows(
                build_feature_matrix_at_cutoffs(
                    loans, cutoffs, [], ["skew", "std", "trend", "var_pop"]
                ).matrix
            )
        )
    assert_same_rows(*results)


def test_batched_cutoffs_match_one_run_per_cutoff(spark, loans):
    running_aggregations = [
        name for name, primitive in AGGREGATIONS.items() if primitive.running
    ]
    request = (
        ["negate", transform("is_weekend").on("loans"), "time_since_previous"],
        running_aggregations,
    )
    cutoff_dates = [date(2020, 3, 1), date(2021, 3, 14)]
    cutoff_rows = [
        (customer_id, cutoff_date)
        for customer_id in ("pool", "1", "2", "pool")
        for cutoff_date in cutoff_dates
    ]
    edge_case_rows = [
        ("pool", None),
        ("unknown", cutoff_dates[0]),
        (None, cutoff_dates[0]),
    ]
    matrix, _ = build_feature_matrix_at_cutoffs(
        loans,
        frame(
            spark, cutoff_rows + edge_case_rows, "customer_id string, cutoff_date date"
        ),
        *request,
    )

    rows_by_cutoff = {
        cutoff_date: collect_rows(
            build_customer_feature_matrix(
                loans, *request, cutoff=cutoff_date or date(1, 1, 2)
            ).matrix
        )
        for cutoff_date in [*cutoff_dates, None]
    }
    features_by_key = {
        (row[0], cutoff_date): row[1:]
        for cutoff_date, rows in rows_by_cutoff.items()
        for row in rows
    }
    unmatched_defaults = [
        None if "income" in name else value
        for name, value in zip(matrix.columns[2:], features_by_key["pool", None])
    ]
    assert_same_rows(
        matrix,
        [
            (*key, *features_by_key.get(key, unmatched_defaults))
            for key in cutoff_rows + edge_case_rows
        ],
    )


@pytest.mark.parametrize("level", [0, 9_000_000_000, 2**63 - 10])
def test_moments_at_cutoff_are_shift_invariant_and_ignore_future_rows(spark, level):
    amounts = [None, level + 1, level + 1, level + 1, level + 5, -(2**63)]
    payments = [
        (1, date(2021, 1, day), amount) for day, amount in enumerate(amounts, 1)
    ]
    entities = EntitySet(
        [
            Entity("payers", frame(spark, [(1,)], "payer int"), "payer"),
            Entity(
                "payments",
                frame(spark, payments, "payer int, paid date, amount bigint"),
                time_index="paid",
            ),
        ],
        [Relationship("payers", "payments", "payer")],
    )
    features = define_features(
        entities, "payers", [], ["skew", "std", "trend", "var_pop"]
    )
    cutoffs = frame(
        spark, [payment[:2] for payment in payments[:5]], "payer int, cutoff date"
    )
    matrix = compute_at_cutoffs(entities, "payers", features, cutoffs, "cutoff")
    expected = [
        (None, None, None, None),
        (None, None, None, 0.0),
        (None, 0.0, None, 0.0),
        (0.0, 0.0, 0.0, 0.0),
        (2.0, 2.0, 1.2, 3.0),
    ]
    assert_same_rows(
        matrix, [(*payment[:2], *values) for payment, values in zip(payments, expected)]
    )


@pytest.mark.parametrize(
    "primitives",
    [([], ["median"]), (["percentile"], ["max"]), (["time_since"], ["max"])],
)
def test_batched_cutoffs_reject_unsupported_primitives(spark, loans, primitives):
    with pytest.raises(ValueError, match="per cutoff"):
        build_feature_matrix_at_cutoffs(
            loans, frame(spark, [], "cutoff_times"), *primitives
        )


def test_derived_customers_and_simple_aggregations_share_one_shuffle(loans):
    request = (["negate", "is_weekend"], ["count", "mean", "percent_true"])
    matrix = build_customer_feature_matrix(loans, *request).matrix
    assert get_physical_plan(matrix).count("Exchange") == 1

    derived_entities = build_loan_entity_set(loans)
    standalone_entities = EntitySet(
        [derived_entities["customers"], derived_entities["loans"]],
        derived_entities.relationships,
    )
    assert_same_rows(
        matrix, synthesize(standalone_entities, "customers", *request).matrix
    )


def test_custom_aggregations_match_brute_force(spark, loans):
    expected = []
    sorted_loans = sorted(
        (row for row in collect_rows(loans) if row[1] is not None),
        key=lambda row: row[1],
    )
    for customer_id, rows in (
        (key, list(group)) for key, group in groupby(sorted_loans, lambda row: row[1])
    ):
        abs_amounts = [abs(row[3]) for row in rows if row[3] is not None]
        gini = (
            sum(abs(a - b) for a, b in combinations(abs_amounts, 2))
            / (len(abs_amounts) * sum(abs_amounts))
            if sum(abs_amounts)
            else None
        )
        statuses = [
            status
            for *_, status in sorted((row[2], row[0], row[5]) for row in rows if row[2])
        ]
        streak = max(
            (len(list(run)) for status, run in groupby(statuses) if status == 1),
            default=0,
        )
        expected.append((customer_id, gini, streak))
    matrix = build_customer_feature_matrix(
        loans, ["absolute"], [GINI, LONGEST_DEFAULT_STREAK]
    ).matrix
    columns = [
        "`GINI(loans.ABSOLUTE(amount))`",
        "`LONGEST_DEFAULT_STREAK(loans.loan_status)`",
    ]
    assert_same_rows(matrix.select("customer_id", *columns), expected)


def test_three_level_hierarchy_handles_orphans_childless_parents_and_dotted_column_names(
    spark,
):
    lines = [(10, 2.0), (10, 2.0), (10, float("nan")), (13, 5.0), (99, 7.0)]
    entities = EntitySet(
        [
            Entity(
                "shops", frame(spark, [(1,), (2,), (3,)], "`shop no.` int"), "shop no."
            ),
            Entity(
                "orders",
                frame(
                    spark,
                    [(10, 1), (11, 1), (12, 2), (13, 9), (14, None)],
                    "id int, shop int",
                ),
                "id",
            ),
            Entity("lines", frame(spark, lines, "id int, `a.b` double")),
        ],
        [
            Relationship("shops", "orders", "shop"),
            Relationship("orders", "lines", "id"),
        ],
    )
    matrix = synthesize(entities, "shops", [], ["count", "sum", "median"]).matrix
    columns = [
        "shop no.",
        "COUNT(orders)",
        "COUNT(lines)",
        "SUM(lines.a.b)",
        "MEDIAN(orders.SUM(lines.a.b))",
    ]
    expected = [(1, 2, 3, 4.0, 2.0), (2, 1, 0, 0.0, 0.0), (3, 0, 0, 0.0, None)]
    assert_same_rows(matrix.select(*(f"`{name}`" for name in columns)), expected)


def test_multiple_relationships_to_same_table_are_disambiguated_by_foreign_key(spark):
    payments = frame(spark, [(1, 2), (1, 2), (2, 3)], "payer int, payee int")
    entities = EntitySet(
        [
            Entity("people", frame(spark, [(1,), (2,)], "id int"), "id"),
            Entity("payments", payments),
        ],
        [
            Relationship("people", "payments", "payer"),
            Relationship("people", "payments", "payee"),
        ],
    )
    matrix = synthesize(entities, "people", [], ["count"]).matrix
    assert matrix.columns == ["id", "COUNT(payments[payee])", "COUNT(payments[payer])"]
    assert_same_rows(matrix, [(1, 0, 2), (2, 2, 1)])


def test_rejects_invalid_entity_sets(spark):
    df = frame(spark, [], "id int, other int")
    with pytest.raises(ValueError, match="no column when"):
        Entity("a", df, "id", time_index="when")
    with pytest.raises(ValueError, match="needs a key"):
        EntitySet([Entity("a", df), Entity("b", df)], [Relationship("a", "b", "other")])
    with pytest.raises(CycleError):
        EntitySet([Entity("a", df, "id")], [Relationship("a", "a", "other")])


def test_column_slicing_preserves_schema_values_and_row_order(loans, monkeypatch):
    request = (
        ["negate", "year", "month"],
        ["count", "sum", "median", "trend", "n_most_common"],
    )
    unsliced = build_customer_feature_matrix(
        loans, *request, cutoff=date(2020, 6, 1), sort=True
    ).matrix
    monkeypatch.setattr(synthesis, "SLICE_WIDTH", 8)
    monkeypatch.setattr(wide, "MIN_STACKED_COLUMNS", 2)
    sliced = build_customer_feature_matrix(
        loans, *request, cutoff=date(2020, 6, 1), sort=True
    ).matrix
    assert sliced.dtypes == unsliced.dtypes
    sliced, unsliced = collect_rows(sliced), collect_rows(unsliced)
    assert_same_rows(sliced, unsliced)
    assert [row[0] for row in sliced] == [row[0] for row in unsliced]


def test_stacked_columns_are_not_exploded_without_hot_keys(loans, monkeypatch):
    request = (["negate", "absolute"], ["std", "median", "count_above_mean"])
    plans = []
    original_materialize = wide.materialize
    expected = collect_rows(build_customer_feature_matrix(loans, *request).matrix)
    monkeypatch.setattr(hot_keys, "SAMPLE_FRACTION", 0.0)
    monkeypatch.setattr(synthesis, "SLICE_WIDTH", 8)
    monkeypatch.setattr(wide, "MIN_STACKED_COLUMNS", 2)
    monkeypatch.setattr(
        wide,
        "materialize",
        lambda df: plans.append(get_physical_plan(df)) or original_materialize(df),
    )
    assert_same_rows(build_customer_feature_matrix(loans, *request).matrix, expected)
    assert plans and not any("posexplode" in plan for plan in plans)


def test_arbitrary_primitives_on_json_documents_match_duckdb(spark):
    matrix = feature_request_any_primitives(spark, get_data_dir("sf0.001"))
    columns = [
        "sum_loans_amount",
        "sum_loans_diff_fee",
        "num_true_loans_is_weekend_loan_date",
    ]
    reference_sql = f"""
        with {JSON_LOANS_SQL}, chosen as (
            select *, if(loan_date is null, null,
                fee - lag(fee) over (order by loan_date, document_id, entry_position, loan_position)) as change
            from json_accepted where customer_id in (select customer_id from selected_customers))
        select customer_id, coalesce(sum(amount), 0), coalesce(sum(change), 0), count(*) filter (isodow(loan_date) > 5),
            count(*) filter (fee > 100)
        from chosen group by all"""
    actual = matrix.select(
        "customer_id", *columns, "count_greater_than_loans_fee_threshold_100"
    )
    assert_same_rows(
        actual,
        connect_duckdb(get_data_dir("sf0.001")).execute(reference_sql).fetchall(),
    )
    assert "gini_loans_cost_rate_fee_amount_term" in matrix.columns


def test_full_catalogue_covers_applicable_primitives_and_matches_duckdb(spark):
    matrix = build_full_catalogue_matrix(
        *(
            read_table(spark, get_data_dir("sf0.001"), name)
            for name in ("loans", "holiday_calendar")
        )
    )
    element_by_feature = dict(
        collect_rows(matrix.describe().select("feature_name", "element"))
    )
    assert len(element_by_feature) == len(set(element_by_feature.values())) == 29_549
    # Only transforms with boolean inputs are unused, because the loans table has no boolean columns.
    unused_primitives = {*TRANSFORMS, *AGGREGATIONS} - set(
        re.findall(r"(\w+)\(", " ".join(element_by_feature).lower())
    )
    assert unused_primitives <= {
        "and",
        "or",
        "not",
        "multiply_boolean",
        "multiply_numeric_boolean",
    }

    sql_by_feature = {
        "MEDIAN(loans.SUBTRACT_NUMERIC(amount, fee))": "median(amount - fee)",
        "STD(loans.SINE(fee))": "stddev_samp(sin(fee))",
        "NUM_UNIQUE(loans.WEEK(loan_date))": "count(distinct week(loan_date))",
        "NUM_TRUE(loans.IS_FEDERAL_HOLIDAY(loan_date))": (
            "count(*) filter (loan_date in (select holiday_date from holiday_calendar where is_federal))"
        ),
        "LAST(loans.NEGATE(amount))": "last(-amount order by loan_date, loan_id) filter (loan_date is not null)",
        "MAX(loans.CUM_COUNT(term))": "max(position) filter (loan_date is not null)",
        "NEGATE(MAX(loans.fee))": "-max(fee)",
        "SQUARE_ROOT(MIN(loans.amount))": "sqrt(if(min(amount) < 0, null, min(amount)))",
        "DIVIDE_NUMERIC(SUM(loans.fee), MEAN(loans.amount))": "coalesce(sum(fee), 0) / nullif(avg(amount), 0)",
        "SUBTRACT_NUMERIC(annual_income, MAX(loans.amount))": "first(annual_income order by loan_id) - max(amount)",
        "SUBTRACT_NUMERIC(MAX(loans.amount), annual_income)": "max(amount) - first(annual_income order by loan_id)",
        "GREATER_THAN(COUNT(loans), NUM_UNIQUE(loans.term))": "count(*) > count(distinct term)",
        "EQUAL(MAX(loans.fee), MIN(loans.fee))": "max(fee) = min(fee)",
        "LESS_THAN(MIN_DATE(loans.loan_date), MAX_DATE(loans.loan_date))": "min(loan_date) < max(loan_date)",
    }
    reference_sql = f"""
        select customer_id, {", ".join(sql_by_feature.values())}
        from (select *, row_number() over (order by loan_date, loan_id) as position
            from loans where customer_id is not null)
        group by customer_id"""
    assert_same_rows(
        matrix.select(*sql_by_feature),
        connect_duckdb(get_data_dir("sf0.001")).execute(reference_sql).fetchall(),
    )
    array_sizes = matrix.rows.selectExpr(
        *(f"size({name})" for name in matrix.arrays)
    ).distinct()
    assert collect_rows(array_sizes) == [tuple(map(len, matrix.arrays.values()))]


def test_screening_covers_default_features_and_all_aggregations(spark):
    stats_by_feature = {
        name: tuple(stats)
        for name, *stats in collect_rows(
            feature_screening(spark, get_data_dir("sf0.001"))
        )
    }
    assert stats_by_feature.keys() >= set(DEFAULT_COLUMNS.values())
    assert {name.partition("(")[0].lower() for name in stats_by_feature} >= set(
        AGGREGATIONS
    )
    [(expected_null_fraction,)] = (
        connect_duckdb(get_data_dir("sf0.001"))
        .execute(
            """select avg(few::int)
        from (select count(amount) < 3 as few from loans where customer_id is not null group by customer_id)"""
        )
        .fetchall()
    )
    assert stats_by_feature["SKEW(loans.amount)"] == (
        pytest.approx(expected_null_fraction),
        False,
    )
    assert stats_by_feature["COUNT(loans)"] == (0.0, False)
