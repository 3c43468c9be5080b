"""Numerical checks of the window network, and tests of the trained model on held-out synthetic sentences."""

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from linkledger.llm.masked_lm import (
    TrainingConfig,
    score_documents,
    tokenize,
    train_masked_model,
)
from linkledger.llm.window_network import WindowNetwork
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, collect_sorted, generate_prose


def generate_sentences(seed, count):
    """Generate three-word sentences in which any one word determines the other two."""
    rng = random.Random(seed)
    return " ".join("a{0} b{0} c{0}.".format(rng.randrange(8)) for _ in range(count))


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(
        spark, [generate_sentences(seed, 50) for seed in range(200)] + EDGE_CASE_TEXTS
    )
    return train_masked_model(
        docs, TrainingConfig(vocabulary_size=26, mask_rate=0.5, batch_size=64)
    )


def test_probabilities_sum_to_one_and_gradient_matches_finite_differences():
    network = WindowNetwork(9, 1, 2, 3)
    rng = np.random.default_rng(1)
    weights = rng.normal(size=len(network.initial_weights(np.ones(9), 0)))
    assert np.exp(
        network.log_probabilities(weights, np.tile([3, 9], (9, 1)), np.arange(9))
    ).sum() == pytest.approx(1)
    examples = rng.integers(10, size=(20, 2)), rng.integers(9, size=20)

    def loss(step):
        return -network.log_probabilities(weights + step, *examples).sum()

    numerical_gradient = [
        (loss(step) - loss(-step)) / 2e-6 for step in np.eye(len(weights)) * 1e-6
    ]
    assert network.gradient(weights, *examples) == pytest.approx(
        numerical_gradient, abs=1e-5
    )


@pytest.mark.parametrize("scale", [1, 30, 1000])
def test_probabilities_are_numerically_stable_with_large_weights(scale):
    network = WindowNetwork(1600, 1, 2, 3)
    n_weights = len(network.initial_weights(np.ones(1600), 0))
    weights = np.random.default_rng(1).normal(0, scale, n_weights).astype(np.float32)
    log_probs = network.log_probabilities(
        weights, np.tile([3, 9], (1600, 1)), np.arange(1600)
    )
    assert np.isfinite(log_probs).all() and np.exp(log_probs).sum() == pytest.approx(
        1, abs=1e-4
    )


def test_tokenize_splits_into_words_and_single_symbols():
    rng = random.Random(1)
    texts = [
        "".join(rng.choices("aB7é .,\n—漢😀", k=rng.randrange(12))) for _ in range(300)
    ]
    tokens, offsets = tokenize(pa.array(texts))
    actual = [
        [token.decode() for token in tokens[start:end].to_pylist()]
        for start, end in zip(offsets, offsets[1:])
    ]
    assert actual == [re.findall(r"[a-z0-9é]+|\S", text.lower()) for text in texts]


def test_prediction_uses_bidirectional_context_and_masks_target_token(model):
    _, _, log_probs = model.predictor.token_log_probabilities(
        pa.array(["a1 b1 c1.", "a2 b1 c1.", "a1 b1 c2."])
    )
    correct, wrong_start, wrong_end = np.exp(log_probs).reshape(3, 4)
    assert (
        min(correct[0], correct[2]) > 0.5 and max(wrong_start[0], wrong_end[2]) < 0.05
    )


def test_held_out_text_scores_above_shuffled_words_and_gibberish(spark, model):
    text = generate_sentences(999, 50)
    shuffled_text = " ".join(random.Random(1).sample(text.split(), 150))
    fluent, shuffled, gibberish = collect_sorted(
        score_documents(documents(spark, [text, shuffled_text, "zq xxjk"]), model)
    )
    assert (
        -0.3 < fluent.mean_log_probability
        and gibberish.mean_log_probability < shuffled.mean_log_probability < -2
    )
    assert (fluent.n_tokens, fluent.n_unknown, gibberish.n_unknown) == (200, 0, 2)


def test_scores_sum_over_full_text_independently_of_other_rows(spark, model):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_sentences(1, 120_000),
        "y" * 100_000,
        "a1 b1",
        "a1 b1",
    ]
    rows = collect_sorted(
        score_documents(documents(spark, texts, n_tokens="old", _found="mine"), model)
    )
    for row, text in zip(rows, texts, strict=True):
        _, _, log_probs = model.predictor.token_log_probabilities(
            pa.array([text or ""])
        )
        assert (row.n_tokens, row.pseudo_log_likelihood) == (
            len(log_probs),
            pytest.approx(log_probs.sum(), rel=1e-4),
        )
        assert (row.mean_log_probability is None) == (row.n_tokens == 0) and row[
            "_found"
        ] == "mine"


def test_out_of_vocabulary_tokens_are_scored_by_corpus_frequency(spark):
    corpus = [
        *(generate_prose(seed, 200) for seed in range(20)),
        *["wxyz"] * 3,
        "zyxw",
        *["q" * 70] * 2,
        *EDGE_CASE_TEXTS,
    ]
    trained = train_masked_model(
        documents(spark, corpus),
        TrainingConfig(vocabulary_size=30, rounds=1, max_held_tokens=500),
    )
    assert (
        len(trained.rare_tokens.held) > 50 and trained.rare_tokens.joined.count() > 50
    )
    predictor = trained.predictor

    def get_oov_tokens(text):
        tokens = tokenize(pa.array([text or ""]))[0].to_pylist()
        return [token for token in tokens if token not in predictor.vocabulary]

    counts = Counter(token for text in corpus for token in get_oov_tokens(text))
    repeat_counts = Counter(
        {token: count - 1 for token, count in counts.items() if len(token) <= 64}
    )
    n_novel = counts.total() - repeat_counts.total()

    def expected_score(text):
        total = predictor.token_log_probabilities(pa.array([text or ""]))[2].sum()
        for token in get_oov_tokens(text):
            (spelling_log_prob,) = predictor.spelling(pa.array([token]))
            total += (
                np.log(
                    (repeat_counts[token] + (n_novel + 1) * np.exp(spelling_log_prob))
                    / (counts.total() + 1)
                )
                - spelling_log_prob
            )
        return total

    texts = ["wxyz", "zyxw", "xwzy", generate_prose(99, 500), *corpus]
    scores = [
        row.pseudo_log_likelihood
        for row in collect_sorted(score_documents(documents(spark, texts), trained))
    ]
    assert scores == pytest.approx([expected_score(text) for text in texts], rel=1e-5)
    seen_often, seen_once, unseen, held_out = scores[:4]
    assert seen_often > seen_once + 5 and seen_once == pytest.approx(unseen)
    assert (
        held_out
        > predictor.token_log_probabilities(pa.array([texts[3]]))[2].sum() + 500
    )


def test_model_trained_on_empty_corpus_falls_back_to_byte_probabilities(spark):
    untrained = train_masked_model(documents(spark, []), TrainingConfig(rounds=1))
    (row,) = score_documents(documents(spark, ["ab"]), untrained).collect()
    assert row.pseudo_log_likelihood == pytest.approx(-3 * np.log(256))
    assert score_documents(documents(spark, []), untrained).collect() == []
