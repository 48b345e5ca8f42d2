"""Language model tests: exact token counts, normalized probabilities and improvement over the unigram baseline."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from loanloom.llm.language_model import (
    MAX_LISTED_BYTES,
    SUFFIX_CLASSES,
    ModelOptions,
    load_language_model,
    save_language_model,
    score_documents,
    train_language_model,
)
from loanloom.llm.log_bilinear import LogBilinear
from loanloom.llm.queries import language_model_scores
from tests.llm.corpora import (
    ascii_lower,
    documents,
    make_numbered_rows,
    make_edge_case_rows,
    split_words,
)
from tests.support import (
    assert_same_rows,
    connect_duckdb,
    get_data_dir,
    get_physical_plan,
    collect_rows,
)

PRIOR = np.array([0.5, 0.2, 0.2, 0.1])


def compute_reference_scores(training_rows, rows):
    def tokenize(text):
        return [*split_words(ascii_lower(text)), " end"]

    counts = Counter(token for row in training_rows for token in tokenize(row[1]))
    smoothed_total = counts.total() + len(counts) + 1
    return [
        (
            row[0],
            len(frequencies),
            sum(map(bool, frequencies)),
            sum(math.log10((count + 1) / smoothed_total) for count in frequencies),
        )
        for row in rows
        for frequencies in [[counts[token] for token in tokenize(row[1])]]
    ]


def test_symbol_probabilities_sum_to_one():
    network = LogBilinear(
        PRIOR, 2, 3, 20 * LogBilinear.initial_parameters(4, 2, 3, seed=1)
    )
    trigrams = np.array(list(np.ndindex(4, 4, 4)))
    probabilities = np.exp(
        network.log_probabilities(trigrams[:, :2], trigrams[:, 2])
    ).reshape(16, 4)
    assert probabilities.sum(axis=1) == pytest.approx(1, abs=1e-4)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    contexts, targets, noise = (
        rng.integers(4, size=shape) for shape in [(6, 2), 6, (2, 5)]
    )

    def nce_log_likelihood(flat_params):
        input_embeddings, context_weights, output_embeddings, bias = np.split(
            flat_params, [12, 30, 42]
        )
        predicted = input_embeddings.reshape(4, 3)[contexts].reshape(
            6, 6
        ) @ context_weights.reshape(6, 3)
        scores = np.exp(predicted @ output_embeddings.reshape(4, 3).T + bias) * PRIOR
        p_real = scores / (scores + 5 * PRIOR)
        return sum(
            np.log(p_real[row, targets[row]])
            + np.log(1 - p_real[row, noise[row // 3]]).sum()
            for row in range(6)
        )

    params = rng.normal(0, 0.5, 46)
    expected = [
        (nce_log_likelihood(params + step) - nce_log_likelihood(params - step)) / 2e-6
        for step in 1e-6 * np.eye(46)
    ]
    gradients = LogBilinear(PRIOR, 2, 3, params).gradients(contexts, targets, noise)
    assert np.concatenate(
        [gradient.ravel() for gradient in gradients]
    ) == pytest.approx(expected, abs=1e-4)


def test_model_learns_word_order(spark):
    rng = random.Random(0)
    texts = [
        [f"w{(start + step) % 20}" for step in range(60)]
        for start in rng.choices(range(20), k=3_000)
    ]
    model = train_language_model(
        documents(spark, make_numbered_rows(map(" ".join, texts))),
        ModelOptions(context=3),
    )
    assert model.symbol_mass.sum() == model.n_tokens + model.n_types + SUFFIX_CLASSES

    eval_texts = [texts[0][:45], rng.sample(texts[0][:45], 45)]
    scored_df = score_documents(
        documents(spark, make_numbered_rows(map(" ".join, eval_texts))), model
    )
    ordered, shuffled = scored_df.sort("doc_id").collect()
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.perplexity < 2 and shuffled.perplexity > 20


@pytest.mark.parametrize(
    "training", [make_edge_case_rows()[2:9], []], ids=["odd rows", "nothing"]
)
def test_counts_are_exact_beyond_listed_words_limit(spark, training):
    model = train_language_model(
        documents(spark, training), ModelOptions(symbol_words=20, listed_words=50)
    )
    scored_df = score_documents(documents(spark, make_edge_case_rows()), model)
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        compute_reference_scores(training, make_edge_case_rows()),
    )
    scores = collect_rows(scored_df.select("n_tokens", "score"))
    assert all(-math.inf < score < 0 for _, score in scores)
    assert np.ptp([score for n_tokens, score in scores if n_tokens == 1]) < 1e-5
    assert collect_rows(score_documents(documents(spark, []), model)) == []


def test_skewed_unlisted_word_is_salted_and_counted(spark):
    rows = make_numbered_rows(
        f"{'x' * (MAX_LISTED_BYTES + 1)} w{index}" for index in range(3_000)
    )
    scored_df = score_documents(
        documents(spark, rows), train_language_model(documents(spark, rows[:2_000]))
    )
    assert "CASE WHEN" in get_physical_plan(scored_df)
    assert_same_rows(
        scored_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        compute_reference_scores(rows[:2_000], rows),
    )


@pytest.mark.parametrize(
    "training", [make_edge_case_rows(), []], ids=["odd rows", "nothing"]
)
def test_save_load_round_trip_preserves_scores(spark, tmp_path, training):
    model = train_language_model(
        documents(spark, training),
        ModelOptions(symbol_words=20, listed_words=50, context=3),
    )
    path = str(tmp_path / "model")
    docs_df = documents(spark, make_edge_case_rows())
    save_language_model(model, path)
    assert_same_rows(
        score_documents(docs_df, load_language_model(spark, path)),
        score_documents(docs_df, model),
    )
    with pytest.raises(FileExistsError):
        save_language_model(model, path)


def test_model_outperforms_unigram_baseline_on_held_out_documents(spark):
    rows = (
        connect_duckdb(get_data_dir("sf0.01"))
        .execute("select doc_id, text from documents")
        .fetchall()
    )
    training_rows = [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2]
    report_df = language_model_scores(spark, get_data_dir("sf0.01"))
    assert_same_rows(
        report_df.select("doc_id", "n_tokens", "n_known", "base_score"),
        compute_reference_scores(training_rows, rows),
    )

    held_out = report_df.filter("held_out").collect()
    assert len(held_out) == len(rows) - len(training_rows)
    assert {row.train_tokens for row in held_out} == {
        sum(len(split_words(text)) + 1 for _, text in training_rows)
    }
    assert sum(row.score > row.base_score for row in held_out) > 0.9 * len(held_out)
