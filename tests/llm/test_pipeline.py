"""Tests for the corpus pipeline on synthetic documents, each designed to exercise one stage."""

from functools import partial

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from merchflow.session import create_small_df
from tests.comparing import sort_rows
from tests.llm.corpus import create_documents_df, generate_text

COLUMNS = "lang string, source string, n_chars bigint"
PASSAGE = generate_text(50, 80)
ITEM = generate_text(51, 12)


def run(spark, folder, docs_df) -> dict:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_small_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    corpus_pipeline.run(spark, str(folder), f"{folder}/output")
    return {
        name: spark.read.parquet(f"{folder}/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    }


def test_each_stage_removes_only_the_expected_documents(spark, tmp_path):
    texts = {doc_id: generate_text(doc_id, 100) for doc_id in (1, 2, 3, 4, 5)} | {
        6: generate_text(6, 60_000),
        None: generate_text(7, 100),
    }
    texts |= {10: None, 11: "", 12: "1234", 13: "λόγος"}
    texts |= {20: texts[1], 21: f"{texts[6]} orn", 40: f"{texts[5][:99]} {ITEM}"}
    texts |= {2: f"{texts[2]}\n{PASSAGE}", 3: f"{PASSAGE}\n{texts[3]}", 30: PASSAGE}
    labels = {1: "north", 2: "north"}
    rows = [
        (doc_id, text, labels.get(doc_id), doc_id and f"s{doc_id % 2}", len(text or ""))
        for doc_id, text in texts.items()
    ]
    colliding_columns = dict.fromkeys(
        ["row", "language", "fingerprint", "handle", "kept_text", "n_hit", "copies"],
        F.lit("own"),
    )
    docs_df = create_documents_df(spark, [*rows, rows[3]], COLUMNS).withColumns(
        colliding_columns
    )
    *filtered_dfs, mixed_df = run(spark, tmp_path, docs_df).values()

    removed_ids_by_stage = [{10, 11, 12, 13}, {20, 21}, {30}, {40}]
    for stage_number, stage_df in enumerate(filtered_dfs, 1):
        assert stage_df.dtypes == docs_df.dtypes
        assert {row.doc_id for row in stage_df.collect()} == texts.keys() - set().union(
            *removed_ids_by_stage[:stage_number]
        )
    expected_texts = {doc_id: texts[doc_id] for doc_id in (1, 2, 4, 5, 6, None)} | {
        3: generate_text(3, 100)
    }
    result_df = filtered_dfs[-1].select("doc_id", "text", "n_chars", "kept_text")
    assert sort_rows(result_df) == sort_rows(
        (doc_id, text, len(text), "own") for doc_id, text in expected_texts.items()
    )
    assert sort_rows(mixed_df.where("doc_id = 1").select("epoch")) == [(1,), (2,)]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_all_null_row_and_empty_input(spark, sample_sources, stage):
    null_row_df = create_documents_df(spark, [(None,) * 5], COLUMNS)
    drops_blank_text = stage in (
        corpus_pipeline.keep_known_languages,
        corpus_pipeline.mix_to_weights,
    )
    assert stage(spark, null_row_df, sample_sources).count() == (
        0 if drops_blank_text else 1
    )
    assert stage(
        spark, create_documents_df(spark, [], COLUMNS), sample_sources
    ).isEmpty()


def test_language_filter_drops_only_non_alphabetic_text_when_corpus_is_unlabelled(
    spark,
):
    docs_df = create_documents_df(
        spark,
        [(1, "some words", None, None, None), (2, "42", None, None, None)],
        COLUMNS,
    )
    assert sort_rows(
        corpus_pipeline.keep_known_languages(spark, docs_df, "").select("doc_id")
    ) == [(1,)]


def test_resume_skips_only_stages_completed_for_the_same_corpus(
    spark, tmp_path, monkeypatch
):
    calls = []
    failing_stages = {"second"}
    output_dir = f"{tmp_path}/output"

    def fake_stage(name, _spark, docs_df, _source_dir):
        calls.append(name)
        text = (
            F.raise_error("made-up failure") if name in failing_stages else F.lit(name)
        )
        return docs_df.withColumn("text", text.cast("string"))

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, partial(fake_stage, name)) for name in ("first", "second")],
    )
    for doc_id in (1, 2):
        create_documents_df(spark, [(doc_id, "raw")]).write.parquet(
            f"{tmp_path}/{doc_id}/documents.parquet"
        )
    with pytest.raises(Exception, match="made-up failure"):
        corpus_pipeline.run(spark, f"{tmp_path}/1", output_dir)

    failing_stages.clear()
    corpus_pipeline.main([f"{tmp_path}/1", output_dir, "--resume"])
    assert (calls, sort_rows(spark.read.parquet(f"{output_dir}/second"))) == (
        ["first", "second", "second"],
        [(1, "second")],
    )
    assert sort_rows(
        corpus_pipeline.run(spark, f"{tmp_path}/2", output_dir, resume=True)
    ) == [(2, "second")]
    corpus_pipeline.run(spark, f"{tmp_path}/2", output_dir)
    assert calls[3:] == ["first", "second"] * 2
