"""Tests for quality metrics, line filtering and document filtering."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loanloom.functions.sql import quote_columns
from loanloom.llm.quality import (
    LINE_RULES,
    QualityRules,
    assess_quality,
    clean_documents,
)
from loanloom.llm.queries import quality_report
from loanloom.sources.tables import read_table
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    generate_text,
    split_words,
)
from tests.support import (
    assert_same_rows,
    get_data_dir,
    get_physical_plan,
    collect_rows,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
# Synthetic lines mapped to the rule they violate, or None if they pass.
LINE_CASES = {
    "Home | News | Sport | Contact.": "navigation",
    "« Read more...": "navigation",
    "This site USES COOKIES.": "boilerplate",
    "a line in which no sentence ends": "punctuation",
    "BUY!! NOW!! CHEAP$$$ PILLS!!": "punctuation",
    'She said "it is so."': None,
    "日本語の文です。": None,
    "You can read more in the appendix, if x > 3.": None,
    f"{generate_text('a paragraph')} It discusses a privacy policy.": None,
    " ": None,
}


def compute_reference_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_word_count = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


def test_metrics_match_reference_implementation(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "A ", "ab", "\n", "\r\n", "\t", "#|<", "😀 ", " "]
    texts = ["".join(rng.choices(fragments, k=size)) for size in range(300)]
    unique_words = [f"w{index}" for index in range(75)]
    boundary_cases = [
        unique_words[:49],
        unique_words[:50],
        unique_words + unique_words[:25],
        unique_words[:74] + unique_words[:26],
        ["a"] * 3,
        ["a"] * 4,
    ]
    rows = (
        make_numbered_rows([*texts, *map(" ".join, boundary_cases)])
        + make_edge_case_rows()
    )
    assessed_df = assess_quality(documents(spark, rows))
    assert not [
        node
        for node in ("Exchange", "Python", "Arrow")
        if node in get_physical_plan(assessed_df)
    ]
    assert_same_rows(
        assessed_df.select("doc_id", *METRIC_COLUMNS),
        [(row[0], *compute_reference_metrics(row[1])) for row in rows],
    )


def test_counts_violations_per_line_rule(spark):
    assessed_df = assess_quality(documents(spark, make_numbered_rows(LINE_CASES)))
    expected = [
        (line, *(int(rule == violated_rule) for rule in LINE_RULES))
        for line, violated_rule in LINE_CASES.items()
    ]
    assert_same_rows(
        assessed_df.select("text", *(f"n_{rule}_lines" for rule in LINE_RULES)),
        expected,
    )


def test_drops_documents_when_removed_text_exceeds_threshold(spark):
    body = "x" * 59 + "."
    rows = make_numbered_rows(
        [f"{'y' * 40}\n{body}\n", f"{'y' * 41}\n{body}", None, ""]
    )
    docs_df = documents(spark, rows).withColumn("kept", F.lit("the caller's"))
    rules = QualityRules(min_words=1, navigation_phrases=())
    assert collect_rows(clean_documents(docs_df, rules)) == [
        (0, f"{body}\n", *rows[0][2:], *CONFLICTING_COLUMNS, "the caller's")
    ]
    assert collect_rows(clean_documents(documents(spark, []))) == []


def test_filter_decisions_match_quality_labels(spark):
    labelled_df = quality_report(spark, get_data_dir("sf0.01")).join(
        read_table(spark, get_data_dir("sf0.01"), "labels"), "doc_id"
    )
    pass_rates = dict(
        collect_rows(
            labelled_df.filter("n_words >= 50")
            .groupBy("quality")
            .agg(F.expr("avg(int(kept))"))
        )
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.05


@pytest.mark.parametrize("operator", [assess_quality, clean_documents])
def test_column_pruning_preserves_results(spark, tmp_path, operator):
    documents(spark, make_numbered_rows([generate_text(0), None])).write.parquet(
        str(tmp_path / "docs")
    )
    result_df = operator(spark.read.parquet(str(tmp_path / "docs")))
    full_rows = collect_rows(result_df)
    columns = quote_columns(result_df.columns)
    for column_slice in (
        slice(1),
        slice(3),
        slice(1, None),
        slice(0, None, 2),
        slice(None, None, -3),
    ):
        assert_same_rows(
            result_df.select(columns[column_slice]),
            [row[column_slice] for row in full_rows],
        )
