"""Build a training mix from raw documents in five sequential stages.

Each stage takes the SparkSession, the previous stage's output and the source directory. Its output is written to
storage before the next stage reads it. All stages except the last preserve the input columns. Empty input produces
empty output.
"""

import argparse
import logging
from collections.abc import Sequence
from itertools import dropwhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.blocks import nest_row_with_text
from merchflow.llm.decontamination import drop_contaminated
from merchflow.llm.jobs import SOURCE_WEIGHTS, read_table
from merchflow.llm.language import identify_languages, fit_language_profiles
from merchflow.llm.mixing import (
    expand_epochs,
    mix_sources,
    prose_quality,
    round_robin_weights,
    word_count,
)
from merchflow.llm.repeats import remove_repeats
from merchflow.llm.simhash import drop_near_duplicates
from merchflow.session import build_session_for_source
from merchflow.storage.scratch import scratch_scope
from merchflow.storage.workspace import Workspace

MIN_LANGUAGE_SCORE = 0.4

log = logging.getLogger("merchflow")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Fit language profiles on the labelled documents and drop documents with a low language score.

    Texts that are null, empty or contain no letters are dropped. A null label alone does not exclude a document.
    If no document is labelled, there are no profiles to score against, so every text containing a letter is kept.
    """
    profiles = fit_language_profiles(docs)
    is_confident = F.col("language_score") >= (
        MIN_LANGUAGE_SCORE if profiles.languages else 0
    )
    scored_df = identify_languages(nest_row_with_text(docs), profiles)
    return scored_df.where(is_confident & (F.size("language_spans") > 0)).select(
        "row.*"
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Keep the document with the smallest id (nulls last) in each SimHash cluster and deduplicate identical rows."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Remove lines and passages that occur in an earlier document, and drop documents left blank as a result.

    Updates `n_chars` if the column exists. Texts with no duplicate spans, including null texts, are kept.
    """
    has_removed_spans = F.size("removed_spans") > 0
    kept_text = F.col("kept_text")
    row = F.col("row").withField("text", kept_text)
    if "n_chars" in docs.columns:
        row = row.withField(
            "n_chars",
            F.when(has_removed_spans, F.length(kept_text)).otherwise(
                F.col("row.n_chars")
            ),
        )
    deduped_df = remove_repeats(nest_row_with_text(docs), key="row.doc_id").where(
        ~has_removed_spans | kept_text.rlike(r"\S")
    )
    return deduped_df.select(row.alias("row")).select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, source_dir: str
) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, source_dir, "benchmark"))


def mix_to_weights(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Build the training mix, with one row per document for each `epoch` that includes it.

    A null source is treated as a separate source. Texts with no words are excluded.
    """
    return expand_epochs(
        mix_sources(
            docs,
            round_robin_weights(SOURCE_WEIGHTS),
            word_count("text"),
            prose_quality("text"),
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("source_mixing", mix_to_weights),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    resume: bool = False,
) -> DataFrame:
    """Run the pipeline on the `documents` table, writing each stage as Parquet under its name in `output_dir`.

    With `resume`, skip the stages that an interrupted run already completed there for the same source directory.
    """
    docs = read_table(spark, sf_dir, "documents")
    workspace = Workspace(spark, output_dir)

    def is_finished(name: str) -> bool:
        record = workspace.record(name) if resume else None
        return record is not None and record.labels.get("source") == str(sf_dir)

    pending_stages = list(dropwhile(is_finished, (name for name, _ in STAGES)))
    workspace.discard(pending_stages)
    for name, stage in STAGES:
        if name in pending_stages:
            with scratch_scope(spark):
                workspace.commit(
                    [workspace.write(name, stage(spark, docs, sf_dir))],
                    source=str(sf_dir),
                )
        log.info("%s leaves %d rows", name, workspace.count(name))
        docs = spark.read.parquet(workspace.path(name))
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "source_dir", help="the folder of documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output_dir", help="where each stage is stored; the last one is the mix"
    )
    parser.add_argument(
        "--resume",
        action="store_true",
        help="keep the stages that a stopped run has finished",
    )
    options = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    run(
        build_session_for_source(options.source_dir),
        options.source_dir,
        options.output_dir,
        options.resume,
    )


if __name__ == "__main__":
    main()
