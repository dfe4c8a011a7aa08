"""Jobs that run each operator over its full input table in a source directory, with production settings.

The directory holds Parquet tables: `documents` (doc_id, text, lang, source), `labels` (doc_id, quality), `benchmark`
(item_id, text), `pages` (page_id, url, html) and `embeddings` (vec_id, embedding). Jobs that train a model hold out
a fixed fold of the documents and flag it, so that accuracy can be evaluated on the output.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from merchflow.llm.decontamination import find_contamination
from merchflow.llm.language import identify_languages, fit_language_profiles
from merchflow.llm.language_model import score_texts
from merchflow.llm.mixing import (
    mix_sources,
    prose_quality,
    round_robin_weights,
    word_count,
)
from merchflow.llm.quality import fit_quality_model, score_quality
from merchflow.llm.repeats import remove_repeats
from merchflow.llm.search import quantise, top_inner_products
from merchflow.llm.simhash import RangeJoin, cluster_near_duplicates
from merchflow.llm.warc import read_warc, resolve_revisits, write_warc
from merchflow.storage.scratch import materialise, create_scratch_dir

SOURCE_WEIGHTS = (3, 1, 2)
QUALITY_THRESHOLD = 0.3
QUANTISATION_STEPS = 256
QUERY_EVERY = 50
TOP_K = 5


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return a predicate for the documents in `fold`, assigning folds by the CRC32 of `doc_id`."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds == fold


def detect_document_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's language and language spans, training on three quarters of the documents."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, fit_language_profiles(documents.where(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("language").alias("lang_pred"),
        F.col("language_score").alias("score"),
        F.col("language_spans").alias("spans"),
    )


def find_near_duplicate_documents(
    spark: SparkSession, source_dir: str, join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(
        read_table(spark, source_dir, "documents"), join=join
    )
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def deduplicate_document_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove lines and passages that occur earlier in the corpus from each document, and report the removed spans."""
    deduplicated = remove_repeats(read_table(spark, source_dir, "documents"))
    removed_chars = (
        F.coalesce(F.length("text") - F.length("kept_text"), F.lit(0))
        .cast("long")
        .alias("removed_chars")
    )
    return deduplicated.select(
        "doc_id", F.col("kept_text").alias("text"), removed_chars, "removed_spans"
    )


def score_document_likelihoods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each document's trigram and baseline unigram log10 probability, training on four fifths of the corpus."""
    return score_texts(
        read_table(spark, source_dir, "documents"), training=~in_fold(1, 5)
    ).select(
        "doc_id",
        (~F.col("is_training")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        F.col("unigram_score").alias("base_score"),
        "score",
    )


def archived_pages(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages as WARC archives, read them back, and summarise each page's record and resolved payload."""
    warc_dir = output_dir or create_scratch_dir(spark)
    write_warc(read_table(spark, source_dir, "pages"), warc_dir)
    records = read_warc(spark, warc_dir).select(
        F.col("headers")["page-id"].cast("long").alias("page_id"),
        F.length("payload").cast("long").alias("payload_bytes"),
        F.sha1("payload").alias("payload_digest"),
        "record_type",
        "record_id",
        "refers_to",
    )
    payload_cols = ("payload_bytes", "payload_digest")
    is_revisit = F.col("record_type") == "revisit"
    return resolve_revisits(materialise(records), ("page_id", *payload_cols)).select(
        "page_id",
        *[
            F.when(is_revisit, F.col("original")[name])
            .otherwise(F.col(name))
            .alias(name)
            for name in payload_cols
        ],
        "record_type",
        F.col("original.page_id").alias("refers_to"),
    )


def build_source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    metric_cols = word_count("text").alias("size"), prose_quality("text").alias(
        "quality"
    )
    doc_metrics = materialise(
        read_table(spark, source_dir, "documents").select(
            "doc_id", "source", *metric_cols
        )
    )
    mixed = mix_sources(
        doc_metrics,
        round_robin_weights(SOURCE_WEIGHTS),
        F.col("size"),
        F.col("quality"),
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the words in each document that match benchmark items, and compute a digest of the matched item ids."""
    contamination = find_contamination(
        *(read_table(spark, source_dir, name) for name in ("documents", "benchmark"))
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(
            F.array_join(F.sort_array(F.col("item_ids").cast("array<string>")), ","),
            256,
        ).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def score_document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict each document's quality score and label, training on four fifths of the labels."""
    documents = read_table(spark, source_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_quality_model(
        documents, read_table(spark, source_dir, "labels").where(~held_out)
    )
    score = F.col("quality_score")
    predicted = (score >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return score_quality(documents, model).select(
        "doc_id", held_out.alias("held_out"), score.alias("score"), predicted
    )


def nearest_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """For every fiftieth embedding, find the five others with the highest inner product after quantisation."""
    embeddings = read_table(spark, source_dir, "embeddings")
    vectors = embeddings.withColumn(
        "embedding", quantise("embedding", QUANTISATION_STEPS)
    )
    return top_inner_products(
        vectors.where(F.col("vec_id") % QUERY_EVERY == 0), vectors, TOP_K
    )
