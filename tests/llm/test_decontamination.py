"""Tests that the prefix-filtered decontamination join matches a brute-force n-gram search."""

from __future__ import annotations

import hashlib
import math
import re

import pytest

from loanloom.llm import bloom
from loanloom.llm.decontamination import drop_contaminated, find_contamination
from loanloom.llm.queries import benchmark_contamination
from loanloom.operators import joins
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    ascii_lower,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    frame,
    collect_rows,
)

BENCHMARK_WORDS = generate_text("item", 25).split()
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:16])),
    (2, "two, Words"),
    (3, "ONE"),
    (4, "a b c d e"),
    (5, "x " * 12),
    (6, "averyveryLONG1wordwithanend"),
    (None, "nameless item"),
    (7, None),
    (8, "?!"),
]
TEXTS = [
    f"{generate_text(1)} {' -- '.join(BENCHMARK_WORDS).replace('k', 'K')} {generate_text(2)}",
    " ".join(BENCHMARK_WORDS[:9]),
    " ".join(BENCHMARK_WORDS[9:19]),
    " ".join([*BENCHMARK_WORDS[:10], "gap", "gap", *BENCHMARK_WORDS[15:]]),
    " ".join([*BENCHMARK_WORDS[:9], "changed", *BENCHMARK_WORDS[10:14]]),
    "x " * 500,
    "a b c d",
    "e a_b_c_d_e Nameless item",
    "averyveryLONG2wordwithanend",
]


def tokens(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def build_ngram_index(items):
    ngram_index = {}
    for item_id, text in items:
        words = tokens(text)
        for start in range(max(len(words) - 9, 1) if words else 0):
            ngram_index.setdefault(tuple(words[start : start + 10]), set()).add(item_id)
    return ngram_index


def brute_force_contamination(text, ngram_index):
    words = tokens(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if matched_ids := ngram_index.get(tuple(words[start : start + length])):
                hit_positions |= set(range(start, start + length))
                item_ids |= matched_ids - {None}
    return len(words), len(hit_positions), sorted(map(str, item_ids))


def benchmark(spark, items=BENCHMARK_ITEMS):
    return frame(spark, items, "item_id bigint, text string")


@pytest.mark.parametrize(
    "crowded", [False, True], ids=["small benchmark", "full filter and no broadcast"]
)
def test_contamination_matches_brute_force(spark, monkeypatch, crowded):
    if crowded:
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
        monkeypatch.setattr(bloom, "MAX_SLOT_BITS", 0)
    rows = make_numbered_rows(TEXTS) + make_edge_case_rows()
    result_df = find_contamination(documents(spark, rows), benchmark(spark))
    expected = [
        (row[0], *brute_force_contamination(row[1], build_ngram_index(BENCHMARK_ITEMS)))
        for row in rows
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )
    assert result_df.filter("doc_id = 3").first().spans == [(0, 10), (12, 22)]


def test_lower_containment_threshold_matches_edited_windows(spark):
    def find_hit_positions(words):
        return {
            position
            for window in build_ngram_index(BENCHMARK_ITEMS[:1])
            for start in range(len(words) - 9)
            if sum(
                tuple(words[start + i : start + i + 3]) == window[i : i + 3]
                for i in range(8)
            )
            >= math.ceil(0.6 * 8)
            for position in range(start, start + 10)
        }

    result_df = find_contamination(
        documents(spark, make_numbered_rows(TEXTS)),
        benchmark(spark, BENCHMARK_ITEMS[:1]),
        min_containment=0.6,
    )
    expected = [
        (index, len(find_hit_positions(tokens(text))))
        for index, text in enumerate(TEXTS)
    ]
    assert expected[4] == (4, 14)
    assert_same_rows(result_df.select("doc_id", "n_hit"), expected)


def test_drops_only_contaminated_rows_when_ids_are_duplicated(spark):
    rows = [
        (doc_id, text, None, None, None)
        for doc_id in (1, None)
        for text in (TEXTS[0], "clean", None)
    ]
    clean_df = drop_contaminated(documents(spark, rows), benchmark(spark))
    assert_same_rows(
        clean_df, [row + CONFLICTING_COLUMNS for row in rows if row[1] != TEXTS[0]]
    )


def test_empty_benchmark_has_no_matches(spark):
    result_df = find_contamination(
        documents(spark, make_numbered_rows(["a b"])), benchmark(spark, [])
    )
    assert collect_rows(result_df.drop("document")) == [(0, 2, 0, [], [])]


def test_contamination_report_matches_brute_force(spark):
    conn = connect_duckdb(get_data_dir("sf0.01"))
    ngram_index = build_ngram_index(
        conn.execute("select item_id, text from benchmark").fetchall()
    )
    expected = []
    for doc_id, text in conn.execute("select doc_id, text from documents").fetchall():
        n_words, n_hit, item_ids = brute_force_contamination(text, ngram_index)
        expected.append(
            (
                doc_id,
                n_words,
                n_hit,
                len(item_ids),
                hashlib.sha256(",".join(item_ids).encode()).hexdigest(),
                n_hit > 0,
            )
        )
    assert any(row[-1] for row in expected)
    assert_same_rows(benchmark_contamination(spark, get_data_dir("sf0.01")), expected)
