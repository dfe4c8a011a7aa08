"""Tests for the corpus jobs on sample tables, using reference SQL where possible and held-out rows otherwise."""

import duckdb
import pytest
from pyspark.sql import functions as F

from merchflow.llm import jobs
from merchflow.statements import load_job_sql
from tests.comparing import assert_same_rows


@pytest.mark.parametrize(
    "job", [jobs.archived_pages, jobs.benchmark_contamination, jobs.nearest_embeddings]
)
def test_job_matches_reference_sql(spark, sample_sources, job):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark", "pages", "embeddings"):
            connection.read_parquet(f"{sample_sources}/{name}.parquet").create_view(
                name
            )
        expected = connection.sql(load_job_sql(job)).to_arrow_table()
    actual = job(spark, sample_sources).toArrow()
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_same_rows(actual, expected)


def test_language_detection_accuracy_on_held_out_documents(spark, sample_sources):
    ground_truth_df = jobs.read_table(spark, sample_sources, "documents")
    predictions_df = jobs.detect_document_languages(spark, sample_sources).join(
        ground_truth_df, "doc_id"
    )
    assert (
        predictions_df.where("held_out")
        .selectExpr("avg(int(lang_pred = lang))")
        .first()[0]
        > 0.97
    )


def test_language_model_beats_unigram_baseline_on_held_out_documents(
    spark, sample_sources
):
    held_out_df = jobs.score_document_likelihoods(spark, sample_sources).where(
        "held_out"
    )
    gain_per_token, improved_fraction = held_out_df.selectExpr(
        "sum(score - base_score) / sum(n_tokens)", "avg(int(score > base_score))"
    ).first()
    assert gain_per_token > 0.1 and improved_fraction > 0.8


def test_quality_classifier_per_class_recall_on_held_out_documents(
    spark, sample_sources
):
    ground_truth_df = jobs.read_table(spark, sample_sources, "labels")
    predictions_df = jobs.score_document_quality(spark, sample_sources).join(
        ground_truth_df, "doc_id"
    )
    recalls = dict(
        predictions_df.where("held_out")
        .groupBy("quality")
        .agg(F.expr("avg(int(predicted = quality))"))
        .collect()
    )
    assert recalls[0] > 0.75 and recalls[1] > 0.95


def test_each_source_is_within_half_a_document_of_target_size(spark, sample_sources):
    by_source = jobs.build_source_mix(spark, sample_sources).groupBy(
        "source", "source_size", "target"
    )
    source_stats = by_source.agg(
        F.sum("taken").alias("taken"), F.max("size").alias("largest")
    ).collect()
    assert sum(row.target for row in source_stats) == pytest.approx(
        1.5 * sum(row.source_size for row in source_stats)
    )
    assert all(
        abs(row.taken - row.target) <= row.largest / 2 + 1 for row in source_stats
    )


def test_duplicates_share_a_cluster_and_text_is_removed_from_later_copies(
    spark, sample_sources
):
    long_docs_df = jobs.read_table(spark, sample_sources, "documents").where(
        "n_chars > 1000"
    )
    duplicate_groups = [
        sorted(ids)
        for _, ids in long_docs_df.groupBy("text")
        .agg(F.collect_list("doc_id"))
        .collect()
        if ids[1:]
    ]
    clusters = {
        row.doc_id: row[1:]
        for row in jobs.find_near_duplicate_documents(spark, sample_sources).collect()
    }
    deduplicated = {
        row.doc_id: row
        for row in jobs.deduplicate_document_passages(spark, sample_sources).collect()
    }
    assert (
        duplicate_groups
        and len(clusters) == len(deduplicated)
        and {len(fingerprint) for fingerprint, _ in clusters.values()} == {16}
    )
    for first_id, *duplicate_ids in duplicate_groups:
        assert all(clusters[doc_id] == clusters[first_id] for doc_id in duplicate_ids)
        assert all(
            deduplicated[doc_id].removed_chars > 3 * len(deduplicated[doc_id].text)
            for doc_id in duplicate_ids
        )
