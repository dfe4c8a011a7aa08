"""Tests for the n-gram automaton on synthetic texts, checked against the interpolation formula it implements."""

import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchflow.llm import language_model
from merchflow.llm.language_model import score_texts
from tests.comparing import assert_same_rows
from tests.llm.corpus import create_documents_df, generate_text, spaced_words

END_TOKEN = " "


def compute_reference_scores(
    rows: list[tuple], order: int, weights: np.ndarray
) -> list[tuple]:
    sequences = [(END_TOKEN, *spaced_words(text), END_TOKEN) for _, text, _ in rows]
    ngram_counts = Counter(
        tokens[end - length : end]
        for tokens, row in zip(sequences, rows)
        if row[2]
        for end in range(2, len(tokens) + 1)
        for length in range(1, min(order, end) + 1)
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    smoothed_total = sum(unigram_counts) + 0.5 * (len(unigram_counts) + 1)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.5) / smoothed_total
        context_count = ngram_counts[ngram[:-1]]
        weight = weights[len(ngram), context_count.bit_length()]
        return weight * ngram_counts[ngram] / max(context_count, 1) + (
            1 - weight
        ) * compute_probability(ngram[1:])

    def compute_log_likelihood(tokens: tuple, length: int) -> float:
        return math.fsum(
            math.log10(compute_probability(tokens[max(end - length, 0) : end]))
            for end in range(2, len(tokens) + 1)
        )

    def count_known_tokens(tokens: tuple) -> int:
        return sum((word,) in ngram_counts for word in tokens[1:])

    return [
        (
            doc_id,
            bool(is_training),
            len(tokens) - 1,
            count_known_tokens(tokens),
            compute_log_likelihood(tokens, 1),
            compute_log_likelihood(tokens, order),
            sum(unigram_counts),
        )
        for (doc_id, _, is_training), tokens in zip(rows, sequences)
    ]


def score_rows(spark, rows, **options):
    return score_texts(
        create_documents_df(spark, rows, "training boolean"),
        F.col("training"),
        **options,
    )


@pytest.mark.parametrize("order", [2, 3, 4])
def test_automaton_scores_match_interpolated_probabilities(spark, monkeypatch, order):
    weights = np.random.default_rng(1).uniform(0.1, 0.9, (order + 1, 64)) * (
        np.arange(64) > 0
    )
    monkeypatch.setattr(language_model, "_fit_weights", lambda *_: weights)
    rng = random.Random(order)
    texts = [
        " ".join(rng.choices([*"aAbcÉé", str(doc_id)], k=rng.randrange(9)))
        for doc_id in range(90)
    ]
    rows = [
        (doc_id, text, doc_id % 4 > 0)
        for doc_id, text in enumerate(
            [*texts, None, "\t\n", generate_text(1, 3_000), generate_text(2, 900)]
        )
    ]
    rows += [rows[5], (None, "a b", None)]
    assert_same_rows(
        score_rows(spark, rows, order=order, shard_ngrams=500),
        compute_reference_scores(rows, order, weights),
    )


def test_fitted_weights_favour_word_order_seen_in_training(spark):
    rng = random.Random(3)
    phrases = [generate_text(seed, 4) for seed in range(20)]
    texts = [" ".join(rng.choices(phrases, k=12)) for _ in range(61)]
    shuffled_text = " ".join(rng.sample(texts[0].split(), 48))
    rows = [
        (-1, shuffled_text, False),
        *((doc_id, text, doc_id > 0) for doc_id, text in enumerate(texts)),
    ]
    result_df = score_rows(spark, rows)
    shuffled_row, held_out_row = result_df.orderBy("doc_id").take(2)
    assert (
        shuffled_row.score
        < shuffled_row.unigram_score
        == pytest.approx(held_out_row.unigram_score)
    )
    assert held_out_row.score > held_out_row.unigram_score / 3
    assert_same_rows(
        result_df,
        score_texts(
            create_documents_df(spark, rows, "score boolean").coalesce(1),
            F.col("score"),
        ),
    )


def test_text_probabilities_sum_to_one(spark):
    possible_texts = [
        " ".join(words)
        for num_words in range(11)
        for words in product(["a", "unseen"], repeat=num_words)
    ]
    rows = [
        *[(0, "", True)] * 20,
        *[(0, "a", True)] * 9,
        (0, "a a", True),
        *((1, text, False) for text in possible_texts),
    ]
    [total] = (
        score_rows(spark, rows)
        .where("NOT is_training")
        .agg(F.sum(F.pow(10, "score")))
        .first()
    )
    assert total == pytest.approx(1, abs=1e-5)


def test_handles_empty_training_set_and_empty_input(spark):
    assert_same_rows(
        score_rows(spark, [(1, "a b", False)]), [(1, False, 3, 0, 0.0, 0.0, 0)]
    )
    assert score_rows(spark, []).isEmpty()
