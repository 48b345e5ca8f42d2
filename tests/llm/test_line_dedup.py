"""Tests that the edit-distance join removes exactly the same lines as a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from itertools import combinations, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanloom.llm.batches import splitmix64
from loanloom.llm.edit_bounds import BigramCounts, edit_distance_lower_bounds
from loanloom.llm.edit_distance import pairs_within_edits, within_edits
from loanloom.llm.key_filter import REGION_SHIFT, KeyFilter
from loanloom.llm.line_dedup import deduplicate_lines
from loanloom.llm.segments import EditLimit, Segmenter, encode_symbols
from loanloom.workspace import materialize
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    brute_force_components,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    return row[-1]


def apply_random_edits(line, rng, n_edits):
    for _ in range(n_edits):
        position = rng.randint(0, len(line))
        line = (
            line[:position]
            + rng.choice(["", "a", "b"])
            + line[position + rng.randint(0, 1) :]
        )
    return line


def test_banded_distance_matches_levenshtein_on_all_short_strings():
    strings = [
        "".join(letters) for size in range(7) for letters in product("ab", repeat=size)
    ]
    for left, right in product(strings, repeat=2):
        distance = levenshtein(left, right)
        assert [within_edits(left, right, limit) for limit in range(4)] == [
            distance <= limit for limit in range(4)
        ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.text("abé😀", max_size=90),
    st.randoms(use_true_random=True),
    st.integers(0, 8),
    st.integers(0, 6),
)
def test_banded_distance_matches_levenshtein_on_edited_strings(
    line, rng, n_edits, limit
):
    edited = apply_random_edits(line, rng, n_edits)
    assert within_edits(line, edited, limit) == (levenshtein(line, edited) <= limit)


def test_batched_distance_check_is_exact_at_edit_limit():
    rng, cases = random.Random(0), []
    for _ in range(400):
        line = "".join(rng.choices("ab c", k=rng.randint(1, 900)))
        start = rng.choice([0, 0, rng.randint(0, 40)])
        edited = apply_random_edits(
            line[start:] + "x" * rng.randint(0, start), rng, rng.randint(0, 150)
        )
        distance = duckdb.execute(
            "select levenshtein($1, $2)", [line, edited]
        ).fetchone()[0]
        cases += [
            ((line, edited), limit, distance <= limit)
            for limit in range(max(distance - 1, 0), distance + 2)
        ]
    pairs, limits, expected = zip(*cases)
    assert tuple(pairs_within_edits(pairs, limits)) == expected


def test_lower_bound_is_tight_and_never_exceeds_edit_distance():
    rng, pairs = random.Random(0), []
    for length in [*range(1, 140), *range(140, 400, 7)]:
        line = "".join(rng.choices(rng.choice(["ab c", "abcdefghij é😀\0"]), k=length))
        start = rng.choice([0, 0, rng.randint(0, 20)])
        edited = apply_random_edits(
            line[start:] + "x" * rng.randint(0, start), rng, rng.randint(0, length // 6)
        )
        distance = levenshtein(line, edited)
        pairs += [(line, edited, distance), (edited, line, distance)]
    left_lines, right_lines, distances = zip(*pairs)
    for slack in (0, 1, 30):
        bounds = edit_distance_lower_bounds(
            left_lines, right_lines, np.array(distances) + slack
        )
        assert (bounds <= distances).all() and bounds.sum() > 0.7 * sum(distances)
    assert all(
        edit_distance_lower_bounds([left], [right], np.array([n_edits]))[0] <= n_edits
        for left, right, n_edits in pairs
    )


def test_bigram_filter_keeps_pairs_at_edit_limit_and_drops_unrelated_lines():
    rng, lines, distances = random.Random(0), [], []
    for length in [*range(30, 200), 600, 700]:
        line = "".join(
            rng.choices(["a", "ab c", "abcdefghij éĩ😀\0"][length % 3], k=length)
        )
        lines += [line, apply_random_edits(line, rng, rng.randint(0, 6))]
        distances.append(levenshtein(*lines[-2:]))
    left = np.arange(0, len(lines), 2)
    assert len(
        BigramCounts(pa.array(lines)).close_pairs(left, left + 1, np.array(distances))
    ) == len(left)
    unrelated_counts = BigramCounts(
        pa.array([generate_text(seed, 200)[:400] for seed in range(len(lines))])
    )
    assert (
        len(unrelated_counts.close_pairs(left, left + 1, np.full(len(left), 20))) == 0
    )


@settings(deadline=None, database=None)
@given(st.lists(st.text("a\0é€😀", max_size=90), max_size=6), st.integers(0, 2))
def test_encodes_one_symbol_per_code_point(lines, start):
    symbols, offsets = encode_symbols(pa.array(lines, pa.string())[start:])
    assert symbols.tolist() == [
        char.encode()[-1] for line in lines[start:] for char in line
    ]
    assert offsets.tolist() == np.cumsum([0, *map(len, lines[start:])]).tolist()


def test_probes_for_one_position_span_narrow_filter_range():
    key_spans = []

    def record_key_span(keys):
        key_spans.append(np.ptp(keys) / 2**REGION_SHIFT)
        return np.zeros(len(keys), bool)

    segmenter = Segmenter(EditLimit(2, 5, 30))
    lines = [generate_text(seed, 200)[:500] for seed in range(2_000)]
    segmenter.entries(lines, record_key_span)
    assert max(key_spans) < 0.25
    bucket_counts = np.bincount(
        (segmenter.segment_keys(lines) >> REGION_SHIFT - 4 & 15).astype(np.int64),
        minlength=16,
    )
    assert bucket_counts.min() > 0.8 * bucket_counts.mean()


@pytest.mark.parametrize(
    "limit", [EditLimit(2, 5, 30), EditLimit(3, 0, 12), EditLimit(0, 20, 5)]
)
def test_lines_at_edit_limit_share_a_join_key(limit):
    rng = random.Random(0)
    segmenter = Segmenter(limit)
    for length in [*range(limit.min_chars, 500), *range(500, 4_000, 37)]:
        line = "".join(chr(rng.randrange(0x4E00, 0x9FFF)) for _ in range(length))
        n_edits = int(limit.at(np.array(length)))
        segment_keys = segmenter.segment_keys([line])
        # Worst case: evenly spaced edits alter the most segments; deletions before insertions shift the rest furthest.
        n_deletions = rng.randint(0, n_edits // 2)
        n_insertions = rng.randint(n_deletions, n_edits - n_deletions)
        edit_ops = (
            ["-"] * n_deletions
            + ["="] * (n_edits - n_deletions - n_insertions)
            + ["+"] * n_insertions
        )
        edited = list(line)
        for segment, op in zip(
            sorted(rng.sample(range(n_edits + 1), n_edits)),
            edit_ops[:: rng.choice([1, -1])],
        ):
            position = (2 * segment + 1) * (length // (n_edits + 1)) // 2
            edited[position] = {"-": "", "=": "x", "+": "x" + line[position]}[op]
        line_indices, entries = segmenter.entries(
            [line, "".join(edited)], lambda keys: np.ones(len(keys), bool)
        )
        assert set(entries[(line_indices == 0) & (entries & 1 == 0)]) == set(
            segment_keys.view(np.int64) << 1
        )
        assert set(entries[line_indices == 1] & ~1) & set(
            segment_keys.view(np.int64) << 1
        )


def test_removes_long_line_with_few_replaced_words(spark):
    def replace_words(step):
        return " ".join(
            "other" if index % step == 3 else word
            for index, word in enumerate(generate_text(0, 120).split())
        )

    result_df = deduplicate_lines(
        documents(
            spark,
            make_numbered_rows(
                [generate_text(0, 120), replace_words(40), replace_words(4)]
            ),
        )
    )
    expected = [
        (0, generate_text(0, 120), []),
        (1, "", [(0, 0, 0)]),
        (2, replace_words(4), []),
    ]
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines").collect(), expected
    )


@pytest.mark.parametrize(("n_originals", "n_copies"), [(100, 3), (2, 150)])
def test_near_duplicates_are_not_materialized_per_shared_segment(
    spark, monkeypatch, n_originals, n_copies
):
    materialized_dfs = []

    def materialize_spy(rows):
        materialized_dfs.append(materialize(rows))
        return materialized_dfs[-1]

    monkeypatch.setattr("loanloom.llm.line_dedup.materialize", materialize_spy)
    texts = [
        f"{copy:03} {generate_text(line, 200)}"
        for copy in range(n_copies)
        for line in range(n_originals)
    ]
    result_df = deduplicate_lines(documents(spark, make_numbered_rows(texts)))
    expected = [
        (doc_id, text if doc_id < n_originals else "")
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(result_df.select("doc_id", "text"), expected)
    assert max(df.count() for df in materialized_dfs) < 10 * len(texts)


def test_finds_all_duplicates_with_hot_keys_and_invalid_utf8(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.line_dedup._CROWD", 3)
    monkeypatch.setattr("loanloom.llm.line_dedup.FILTER_CAPACITY", 100)
    # The invalid UTF-8 bytes are synthetic test data.
    lines = [
        generate_text(n_words, n_words).encode() + b"\xf0 \xe2\x82 \xff"
        for n_words in range(10, 80)
    ]
    copies = [(n, copy) for n in range(len(lines)) for copy in range(1 + n % 7)]
    rows = [(10 * n + copy, b"%d" % copy + lines[n]) for n, copy in copies]
    docs_df = spark.createDataFrame(rows, "doc_id bigint, text binary").selectExpr(
        "doc_id", "string(text) as text"
    )
    expected = [(10 * n + copy, [(0, 10 * n, 0)] if copy else []) for n, copy in copies]
    assert_same_rows(
        deduplicate_lines(docs_df).select("doc_id", "removed_lines").collect(), expected
    )


def test_deduplicates_all_line_lengths_with_partitioning_and_saturated_filters(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.llm.line_dedup.FILTER_CAPACITY", 100)
    monkeypatch.setattr("loanloom.llm.key_filter.FILTER_CAPACITY", 100)
    rng = random.Random(0)
    lines = [generate_text(n_words, n_words) for n_words in range(10, 300)]
    texts = [
        "\n".join(lines),
        "\n".join(apply_random_edits(line, rng, len(line) // 20) for line in lines),
        generate_text("alone"),
    ]
    result_df = deduplicate_lines(documents(spark, make_numbered_rows(texts)))
    assert_same_rows(
        result_df.select("doc_id", "text"), [(0, texts[0]), (1, ""), (2, texts[2])]
    )


def test_scans_input_once_to_split_and_once_to_rewrite_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr("loanloom.llm.line_dedup.FILTER_CAPACITY", 100)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    lines = [generate_text(n_words, n_words) for n_words in range(10, 100)]
    docs_df = documents(
        spark, make_numbered_rows(lines + [f"{line}!" for line in lines])
    ).select("doc_id", "text")
    result = (
        deduplicate_lines(docs_df.mapInArrow(count_rows, docs_df.schema))
        .select("doc_id", "text")
        .collect()
    )
    assert_same_rows(result, list(enumerate(lines + [""] * len(lines))))
    assert rows_read.value == 2 * len(result)


def test_key_filter_false_positive_rate_stays_low_beyond_capacity(spark, monkeypatch):
    monkeypatch.setattr("loanloom.llm.key_filter.FILTER_CAPACITY", 300_000)

    def make_keys(ids, regions):
        return (
            splitmix64(ids.astype(np.uint64)) >> 64 - REGION_SHIFT
            | np.uint64(regions) << REGION_SHIFT
        )

    def extract_keys(batches):
        return (
            np.sort(make_keys(ids, ids // 300_000))
            for ids in (batch["id"].to_numpy() for batch in batches)
        )

    may_contain = KeyFilter(
        spark.range(1_800_000), extract_keys, np.array([300_000] * 6 + [0])
    ).reader()
    for region, inserted_ids in enumerate(np.arange(1_800_000).reshape(6, -1)):
        assert may_contain(make_keys(inserted_ids, region)).all()
        assert may_contain(make_keys(~inserted_ids, region)).mean() < 0.01
    assert not may_contain(make_keys(np.arange(1_000), 6)).any()


@pytest.mark.parametrize("edit_percent", [0, 5])
@pytest.mark.parametrize(("max_edits", "block_rows"), [(2, 1024), (3, 8)])
def test_removed_lines_match_brute_force(
    spark, configure, max_edits, block_rows, edit_percent
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 37)
    rng = random.Random(max_edits)
    base_lines = [
        "".join(rng.choices("abc ", k=size))
        for size in (5, 11, 12, 13, 14, 40, 40, 41, 90, 300) * 3
    ]
    sampled_lines = (
        rng.choice([base_lines[5], *rng.sample(base_lines, 2)]) for _ in range(600)
    )
    lines = [
        apply_random_edits(base_line, rng, rng.randint(0, 6))
        for base_line in sampled_lines
    ]
    texts = [lines[start : start + 6] + ["", " "] for start in range(0, len(lines), 6)]

    long_lines = sorted({line for line in lines if len(line) >= 12})
    limit = "greatest($2, least(length(a), length(b)) * $3 // 100)"
    sql = f"select a, b from unnest($1) x(a), unnest($1) y(b) where a < b and levenshtein(a, b) <= {limit}"
    components = brute_force_components(
        lines, duckdb.execute(sql, [long_lines, max_edits, edit_percent]).fetchall()
    )
    assert max(map(len, components.values())) > 20

    first_seen, expected = {}, []
    for doc_id, text in enumerate(texts):
        canonical_positions = [
            first_seen.setdefault(components.get(line, (doc_id, n)), (doc_id, n))
            for n, line in enumerate(text)
        ]
        expected_text = "\n".join(
            line for n, line in enumerate(text) if canonical_positions[n] == (doc_id, n)
        )
        expected.append(
            (
                doc_id,
                expected_text,
                [
                    (n, *position)
                    for n, position in enumerate(canonical_positions)
                    if position != (doc_id, n)
                ],
            )
        )
    docs_df = documents(spark, make_numbered_rows(map("\n".join, texts)))
    result_df = deduplicate_lines(docs_df, max_edits, 12, block_rows, edit_percent)
    assert_same_rows(
        result_df.select("doc_id", "text", "removed_lines").collect(), expected
    )


@pytest.mark.parametrize(("edit_percent", "also_changed"), [(0, {}), (5, {2: ""})])
def test_preserves_edge_case_rows_and_counts_edits_in_code_points(
    spark, edit_percent, also_changed
):
    line = generate_text("a very long line", 20_000)
    texts = [
        line,
        f"😀{line[1:]}é\nown",
        f"xyz{line}xyz",
        "short one\nshort two\nshort one",
    ]
    assert not any(within_edits(*pair, 1) for pair in combinations(texts, 2))
    docs_df = documents(spark, make_numbered_rows(texts) + make_edge_case_rows())
    result_df = deduplicate_lines(docs_df, edit_percent=edit_percent).drop(
        "removed_lines"
    )

    changed_texts = {1: "own", 3: "short one\nshort two"} | also_changed
    expected = [
        (row[0], changed_texts.get(row[0], row[1]), *row[2:], *CONFLICTING_COLUMNS)
        for row in make_numbered_rows(texts) + make_edge_case_rows()
    ]
    assert_same_rows(result_df, expected)


def test_empty_input_returns_no_rows(spark):
    assert collect_rows(deduplicate_lines(documents(spark, []))) == []
