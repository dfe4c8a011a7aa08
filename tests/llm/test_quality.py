"""Tests for k-nearest-neighbour quality scoring on synthetic prose and spam."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from merchflow.llm.quality import (
    QualityModel,
    fit_quality_model,
    fit_latent_projection,
    score_quality,
)
from merchflow.session import create_small_df
from tests.llm.corpus import create_documents_df, generate_text


def generate_spam(seed: int, num_words: int) -> str:
    return generate_text(seed, num_words).upper().replace(" ", "!! ")


def labels(spark, rows):
    return create_small_df(spark, rows, "doc_id bigint, quality int")


def scores(spark, model, texts, **options) -> list[float]:
    df = create_documents_df(spark, enumerate(texts)).withColumn(
        "quality_score", F.lit("replaced")
    )
    return [
        row.quality_score
        for row in score_quality(df, model, **options).orderBy("doc_id").collect()
    ]


@pytest.fixture(scope="module")
def model(spark):
    df = create_documents_df(
        spark,
        [
            (
                doc_id,
                generate_text(doc_id, 80) if doc_id % 3 else generate_spam(doc_id, 80),
            )
            for doc_id in range(200)
        ],
    )
    return fit_quality_model(
        df,
        labels(spark, [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(200)]),
        sample_size=90,
    )


def test_vote_matches_brute_force_knn():
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(340, 8))
    train_labels = rng.integers(2, size=300)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    train_vectors = vectors[:300]
    queries = vectors[300:]
    nearest = [
        sorted(zip(train_vectors @ query, train_labels))[-7:] for query in queries
    ]
    expected = [
        sum(cosine * label for cosine, label in neighbours)
        / sum(cosine for cosine, _ in neighbours)
        for neighbours in nearest
    ]
    assert QualityModel(np.eye(8), train_vectors, train_labels).vote(
        queries, 7
    ) == pytest.approx(expected)


def test_projection_spans_all_documents_regardless_of_partitioning(spark):
    df = create_documents_df(
        spark, [(doc_id, generate_text(doc_id, 30)) for doc_id in range(12)]
    )
    projection = fit_latent_projection(df)
    assert (
        projection.shape[1] == 12
        and (projection == fit_latent_projection(df.coalesce(1))).all()
    )


def test_model_fitted_on_bounded_sample_classifies_unseen_texts(spark, model):
    prose_score, spam_score, duplicate_score = scores(
        spark,
        model,
        [generate_text(900, 50), generate_spam(901, 300), generate_text(900, 50)],
    )
    assert (
        len(model.vectors) == 90
        and prose_score == duplicate_score > 0.9
        and spam_score < 0.1
    )


def test_long_text_is_scored_without_truncation(spark, model):
    assert (
        scores(
            spark, model, [f"{generate_text(1, 3_000)} {generate_spam(2, 200_000)}"]
        )[0]
        < 0.1
    )


def test_null_or_blank_text_scores_mean_label(spark, model):
    assert scores(spark, model, [None, "", " \n"]) == pytest.approx(
        [model.labels.mean()] * 3, abs=0.01
    )


def test_vote_includes_tied_neighbours_and_ignores_invalid_labels(spark):
    documents_df = create_documents_df(
        spark,
        [*((doc_id, "same words") for doc_id in (1, 1, 2, 3, 4, 5, None)), (6, None)],
        "",
    )
    labels_df = labels(
        spark,
        [
            (1, 1),
            (1, 1),
            (2, 0),
            (3, 0),
            (3, 1),
            (4, None),
            (5, 7),
            (6, 1),
            (None, 1),
            (99, 1),
        ],
    )
    model = fit_quality_model(documents_df.withColumn("label", F.lit(0)), labels_df)
    assert scores(spark, model, ["same words"], neighbours=1) == pytest.approx([0.5])
    assert model.labels.tolist() == [1, 0, 0.5]


def test_handles_empty_labels_or_documents(spark, model):
    untrained_model = fit_quality_model(
        create_documents_df(spark, [(1, "a")]), labels(spark, [])
    )
    assert scores(spark, untrained_model, ["a", None]) == [0.5, 0.5]
    assert scores(spark, model, []) == []
