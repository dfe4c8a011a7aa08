"""Tests for language identification on synthetic languages."""

from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchflow.llm.language import (
    decode_language_spans,
    identify_languages,
    fit_language_profiles,
)
from tests.llm.corpus import SYLLABLES, create_documents_df, generate_text


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(seed, 200, language), language)
        for seed in range(3)
        for language in SYLLABLES
    ]
    invalid_rows = [
        (None, None, "north"),
        (7, generate_text(7, 50), None),
        (8, "12 34", "digits"),
    ]
    return fit_language_profiles(
        create_documents_df(spark, rows + invalid_rows, "lang string")
    )


def identify(spark, profiles, texts):
    return (
        identify_languages(create_documents_df(spark, enumerate(texts)), profiles)
        .orderBy("doc_id")
        .collect()
    )


@pytest.mark.parametrize("lane_words", [1, 2, 3, 100])
def test_decoded_spans_match_brute_force_best_path(lane_words):
    rng = np.random.default_rng(1)
    bounds = np.array([0, 0, 1, 7, 7, 12, 16])
    for _ in range(20):
        scores = rng.normal(size=(16, 3)) * 2
        scores[rng.integers(16, size=4), 0] = -np.inf
        span_starts, languages = decode_language_spans(scores, bounds, 1.5, lane_words)
        decoded_path = np.repeat(languages, np.diff(span_starts, append=16))
        for start, end in pairwise(bounds):
            path_scores = {
                path: scores[range(start, end), path].sum()
                - 1.5 * sum(a != b for a, b in pairwise(path))
                for path in product(range(3), repeat=end - start)
            }
            assert tuple(decoded_path[start:end]) == max(
                path_scores, key=path_scores.get
            )


def test_chunked_decoding_matches_unchunked_when_paths_converge_slowly():
    scores = np.random.default_rng(2).normal(size=(6_000, 4))
    bounds = np.array([0, 10, 4_500, 6_000])
    chunked, unchunked = (
        decode_language_spans(scores, bounds, 25.0, lane_words)
        for lane_words in (7, 6_000)
    )
    assert len(chunked[0]) > 3 and np.array_equal(chunked, unchunked)


def test_mixed_text_is_split_into_spans_and_labelled_with_dominant_language(
    spark, profiles
):
    segments = [
        (generate_text(10, 12, "south"), "south"),
        (generate_text(11, 60, "north"), "north"),
        (generate_text(12, 1, "east"), "east"),
    ]
    [row] = identify(spark, profiles, [" — 42 ".join(text for text, _ in segments)])
    assert [
        (row.text[span.start : span.end], span.language) for span in row.language_spans
    ] == segments
    letter_counts = [sum(map(str.isalpha, text)) for text, _ in segments]
    assert (row.language, row.language_score) == (
        "north",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )


def test_short_foreign_word_does_not_switch_language(spark, profiles):
    [row] = identify(
        spark, profiles, [f"{generate_text(1, 9).upper()} la {generate_text(2, 9)}"]
    )
    assert [span.language for span in row.language_spans] == ["north"]


def test_long_text_is_not_truncated(spark, profiles):
    [row] = identify(
        spark,
        profiles,
        [f"{generate_text(1, 10_000)} {generate_text(2, 30_000, 'south')}"],
    )
    assert (row.language, row.language_spans[-1].end) == ("south", len(row.text))


def test_text_without_letters_or_in_unknown_script_scores_zero(spark, profiles):
    *non_alpha_rows, greek_row = identify(
        spark, profiles, [None, "", " \n", "12 + 3 € ²", "λόγος"]
    )
    assert [row[2:] for row in non_alpha_rows] == [("und", 0.0, [])] * 4
    assert (greek_row.language, greek_row.language_score) == (
        profiles.languages[0],
        0.0,
    )
    assert sorted(profiles.languages) == sorted(SYLLABLES)


def test_ties_are_broken_deterministically(spark):
    identical_profiles = fit_language_profiles(
        create_documents_df(spark, [(1, "abc", "y"), (2, "abc", "x")], "lang string")
    )
    assert [
        row[2:4] for row in identify(spark, identical_profiles, ["abc", "abc"])
    ] == [("x", pytest.approx(0.5))] * 2


def test_language_is_undetermined_without_training_data(spark):
    empty_df = create_documents_df(spark, [], "lang string")
    empty_profiles = fit_language_profiles(empty_df)
    assert identify(spark, empty_profiles, ["some words"])[0][2:4] == ("und", 0.0)
    assert identify_languages(empty_df, empty_profiles).isEmpty()


def test_overwrites_output_columns_and_preserves_others(spark, profiles):
    docs_df = create_documents_df(spark, [(None, generate_text(1, 9))]).withColumns(
        {"language": F.lit(1), "result": F.lit(2)}
    )
    assert identify_languages(docs_df, profiles).first()[2:4] == ("north", 2)
