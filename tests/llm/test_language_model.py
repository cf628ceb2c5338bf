"""Tests for masked pseudo-likelihood scoring."""

import math
import random

import numpy as np
import pytest

from fraudlens.llm import queries
from fraudlens.llm.language_model import LanguageModelParams, fit_language_model
from fraudlens.llm.window_network import NetworkShape, WindowNetwork
from tests.llm.support import (
    collect_by_doc_id,
    documents,
    sort_rows,
    edge_case_documents,
)
from tests.support import rows

WORDS = [f"{prefix}{n}" for prefix in ("open", "shut") for n in range(6)]


def make_paired_word_text(rng):
    """Generate word pairs in which each word is predictable only from the other in its pair."""
    return " ".join(f"open{n} shut{n}" for n in rng.choices(range(6), k=20))


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(11)
    docs = documents(spark, [make_paired_word_text(rng) for _ in range(900)])
    return fit_language_model(docs, LanguageModelParams(batch_tokens=32))


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    shape = NetworkShape(5, 4, 3, 6, 4)
    weights = rng.normal(0, 0.5, len(shape.initial_weights(np.ones(4), 0)))
    windows = rng.integers(5, size=(30, 4))
    classes = rng.integers(4, size=30)

    def loss(delta):
        return (
            -WindowNetwork(shape, weights + delta)
            .log_probabilities(windows, classes)
            .mean()
        )

    numerical_gradient = [
        (loss(step) - loss(-step)) / 0.02 for step in 0.01 * np.eye(len(weights))
    ]
    gradient = WindowNetwork(shape, weights).gradient(windows, classes)
    assert gradient == pytest.approx(numerical_gradient, abs=1e-3)


def test_held_out_tokens_are_predicted_from_bidirectional_context(spark, model):
    rng = random.Random(12)
    text = make_paired_word_text(rng)
    shuffled = " ".join(rng.sample(text.split(), 40))
    perplexity = collect_by_doc_id(
        model.score(documents(spark, [text, shuffled])), "perplexity"
    )
    # A unidirectional model could not reach a perplexity below sqrt(6).
    assert perplexity[0] < 1.3 and perplexity[1] > 12


def test_masked_token_probabilities_sum_to_at_most_one(spark):
    docs = documents(spark, [" ".join(WORDS[:n]) for n in range(1, 13)] * 2_000)
    params = LanguageModelParams(
        vocabulary=8, input_words=4, word_classes=2, shape_classes=2
    )
    log_probs = collect_by_doc_id(
        fit_language_model(docs, params).score(documents(spark, WORDS)),
        "log_likelihood",
    )
    # The remaining probability mass is reserved for words not seen in the corpus.
    assert 0.5 < sum(map(math.exp, log_probs.values())) <= 1


def test_words_are_scored_by_frequency_regardless_of_vocabulary_size(spark):
    corpus = documents(spark, [" ".join(WORDS[:n]) for n in range(1, 13)])
    duplicate = (20, " ".join(WORDS * 2 + ["unseen"]))
    docs = documents(
        spark,
        [*WORDS, duplicate, duplicate, (20, WORDS[5]), (None, WORDS[6]), (None, "")],
    )

    def fit_and_score(vocab_size):
        params = LanguageModelParams(
            vocabulary=vocab_size,
            input_words=2,
            word_classes=1,
            shape_classes=1,
            syncs=1,
        )
        return [row[2] for row in rows(fit_language_model(corpus, params).score(docs))]

    actual = fit_and_score(2)
    # All words except the first share a class, with counts ranging from 11 down to 1.
    assert np.exp(np.array(actual[1:12]) - actual[11]) == pytest.approx(
        np.arange(11, 0, -1)
    )
    assert actual == pytest.approx(fit_and_score(len(WORDS)))


def test_edge_cases_are_scored_on_all_tokens_independently_of_other_rows(spark, model):
    edge_cases = edge_case_documents()
    actual = rows(model.score(documents(spark, edge_cases)))
    token_counts = [(n, len((text or "").encode().split())) for n, text in edge_cases]
    assert [row[:2] for row in actual] == sort_rows(token_counts)
    for _, n_tokens, log_prob, perplexity in actual:
        assert (
            -math.inf < log_prob < 0
            if n_tokens
            else (log_prob, perplexity) == (0, None)
        )
    reordered = rows(model.score(documents(spark, edge_cases[::-1], partitions=1)))
    assert [row[2] for row in reordered] == pytest.approx(
        [row[2] for row in actual], rel=1e-5
    )


@pytest.mark.parametrize("corpus", [[], [None, " "], edge_case_documents()])
def test_model_fit_on_degenerate_corpus_scores_unseen_words(spark, corpus):
    model = fit_language_model(documents(spark, corpus), LanguageModelParams(syncs=1))
    assert (
        1
        < collect_by_doc_id(
            model.score(documents(spark, ["never seen"])), "perplexity"
        )[0]
        < math.inf
    )
    assert model.score(documents(spark, [])).count() == 0


def test_query_scores_every_document(spark, small_data_dir):
    texts = collect_by_doc_id(
        spark.read.parquet(f"{small_data_dir}/documents.parquet"), "text"
    )
    scored = queries.pseudo_likelihoods(spark, small_data_dir).filter(
        "log_likelihood < 0"
    )
    assert collect_by_doc_id(scored, "n_tokens") == {
        n: len(text.encode().split()) for n, text in texts.items()
    }
