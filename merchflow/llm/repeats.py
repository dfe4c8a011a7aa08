"""Hash-based substring deduplication that keeps only the first occurrence of each text unit in the corpus.

Units are lines or paragraphs. A passage pasted into the middle of a line does not duplicate a whole line, so runs of
words (n-grams) are also units. They are selected by winnowing (Schleimer, Wilkerson and Aiken, 2003), which depends
only on nearby words and therefore selects the same runs in every copy of a passage. The outermost matching runs are
then shifted word by word and compared again to find the exact boundaries of the duplicate.

Units are normalised and hashed during the scan. Only digests and offsets are grouped; the texts are joined once with
the runs to shift and once with the spans to remove.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from merchflow.llm.blocks import (
    make_block_udf,
    ship_package,
    unique_column_name,
    iter_text_blocks,
    with_struct_fields,
)
from merchflow.llm.words import (
    NON_ALPHANUMERIC,
    SPANS_SCHEMA,
    Texts,
    Words,
    extend_hash,
)
from merchflow.session import configured
from merchflow.storage.scratch import materialise

_LINE_BREAKS_BY_UNIT = {"line": 1, "paragraph": 2}
_DOCUMENT_ORDER = ("rank", "key", "version")
# Delete each pass's shuffle files once it is materialised, to free disk space for the next pass.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class RepeatConfig:
    """Settings for duplicate detection.

    Lines or paragraphs of any length are compared, and their occurrences are counted across the corpus. Later copies
    are removed if they total at least `min_words` words: by default, if a line of eight or more words occurs twice, a
    four-word line three times, or a single word nine times. Rarer units are assumed to be headings or chance matches.

    Any duplicate passage of at least `passage_words` words is detected at any position and removed in full.
    Detection uses runs that are `edge_words` shorter, so duplicates of that length may also be removed. With
    `passage_words=None`, only whole lines or paragraphs are compared.
    """

    kind: Literal["line", "paragraph"] = "line"
    min_words: int = 8
    passage_words: int | None = 50
    edge_words: int = 12

    def __post_init__(self) -> None:
        if self.kind not in _LINE_BREAKS_BY_UNIT:
            raise ValueError(f"A unit is one of: {', '.join(_LINE_BREAKS_BY_UNIT)}.")
        if (
            self.passage_words is not None
            and not 0 <= self.edge_words <= self.passage_words - 2
        ):
            raise ValueError(
                "A passage must be at least two words longer than its edge."
            )


def _case_insensitive_hashes(words: Words) -> np.ndarray:
    """Return a case-insensitive hash of each word."""
    vocabulary = b" ".join(
        words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    )
    casefolded = (
        vocabulary.decode(errors="surrogateescape")
        .casefold()
        .encode(errors="surrogateescape")
        .split()
    )
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, casefolded), np.uint64, len(casefolded)
    )[words.codes]


def _find_unit_spans(texts: Texts, words: Words, units: RepeatConfig) -> np.ndarray:
    """Return stacked start word, end word, start byte and end byte arrays for lines or paragraphs containing words."""
    line_offsets = np.concatenate(
        [[0], np.flatnonzero(texts.octets == ord("\n")) + 1, [len(texts.content)]]
    )
    line_indices = np.searchsorted(line_offsets, words.starts, side="right") - 1
    doc_indices = words.owners
    start_word = np.flatnonzero(
        (np.diff(line_indices, prepend=0) >= _LINE_BREAKS_BY_UNIT[units.kind])
        | (np.diff(doc_indices, prepend=-1) > 0)
    )
    end_word = np.append(start_word, len(line_indices))[1:]
    start_byte = np.maximum(
        line_offsets[line_indices[start_word]], texts.offsets[doc_indices[start_word]]
    )
    end_byte = np.minimum(
        line_offsets[line_indices[end_word - 1] + 1],
        texts.offsets[doc_indices[start_word] + 1],
    )
    return np.stack([start_word, end_word, start_byte, end_byte])


def _build_run_spans(
    texts: Texts, words: Words, start_word: np.ndarray, length: int
) -> np.ndarray:
    """Return run spans in the `_find_unit_spans` format. A trailing line break is excluded if more words follow."""
    doc_indices = np.searchsorted(words.bounds, start_word, side="right") - 1
    end_word = start_word + length
    breaks = np.append(np.flatnonzero(texts.octets == ord("\n")), len(texts.content))
    next_break = breaks[np.searchsorted(breaks, words.ends[end_word - 1])]
    end_byte = np.minimum(words.starts.take(end_word, mode="clip"), next_break)
    end_byte = np.where(
        end_word < words.bounds[doc_indices + 1],
        end_byte,
        texts.offsets[doc_indices + 1],
    )
    return np.stack([start_word, end_word, words.starts[start_word], end_byte])


def _winnow_runs(
    texts: Texts, words: Words, hashes: np.ndarray, units: RepeatConfig
) -> np.ndarray:
    """Select the run with the lowest fingerprint in each passage-length window and return the selected spans."""
    if units.passage_words is None or len(hashes) < units.passage_words:
        return np.empty((4, 0), np.int64)
    length = units.passage_words - units.edge_words
    doc_indices = words.owners
    runs = sliding_window_view(hashes, length)
    fingerprints = extend_hash(
        extend_hash(runs[:, 0], runs[:, length // 2]), runs[:, -1]
    )
    passage_starts = np.flatnonzero(
        doc_indices[: len(doc_indices) - units.passage_words + 1]
        == doc_indices[units.passage_words - 1 :]
    )
    run_starts = (
        passage_starts
        + sliding_window_view(fingerprints, units.edge_words + 1).argmin(axis=1)[
            passage_starts
        ]
    )
    return _build_run_spans(
        texts, words, run_starts[np.diff(run_starts, prepend=-1) > 0], length
    )


def _digest_units(
    block: pa.RecordBatch,
    texts: Texts,
    words: Words,
    hashes: np.ndarray,
    found: np.ndarray,
    is_run: bool,
    min_words: int = 1,
) -> pa.RecordBatch:
    """Return each unit with its digest and the number of occurrences `needed` before later copies are removed.

    If the block alone meets that threshold, `needed` is 0 and all but its first copy are flagged `repeated_nearby`.
    `word` is the index of a run's first word within its text, and is null for lines and paragraphs.
    """
    start_word, end_word, start_byte, end_byte = found
    hash_buffer = memoryview(hashes)
    seed = int(is_run)
    digests = [
        xxhash.xxh3_128_digest(hash_buffer[start:end], seed)
        for start, end in zip(start_word.tolist(), end_word.tolist())
    ]
    digests = pa.array(digests, pa.binary())
    first_occurrence = pc.index_in(digests, digests).to_numpy()
    min_occurrences = 1 + np.ceil(max(min_words, 1) / (end_word - start_word)).astype(
        np.int32
    )
    meets_threshold = np.bincount(first_occurrence)[first_occurrence] >= min_occurrences
    doc_indices = np.searchsorted(words.bounds, start_word, side="right") - 1
    return pa.record_batch(
        {
            **{name: block[name].take(doc_indices) for name in _DOCUMENT_ORDER},
            "digest": digests,
            "start": (start_byte - texts.offsets[doc_indices]).astype(np.int32),
            "end": (end_byte - texts.offsets[doc_indices]).astype(np.int32),
            "word": (
                pa.array(start_word - words.bounds[doc_indices], pa.int32())
                if is_run
                else pa.nulls(len(start_word), pa.int32())
            ),
            "needed": np.where(meets_threshold, 0, min_occurrences),
            "repeated_nearby": meets_threshold
            & (first_occurrence != np.arange(len(digests))),
        }
    )


def _parse_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Texts, Words, np.ndarray]]:
    """Deduplicate and sort each block's documents, then yield the block with its texts, words and word hashes."""
    for block in iter_text_blocks(batches):
        doc_keys = zip(block["key"].to_pylist(), block["version"].to_pylist())
        distinct_rows = list(
            {doc_key: row for row, doc_key in enumerate(doc_keys)}.values()
        )
        block = block.take(distinct_rows).sort_by(
            [(name, "ascending") for name in _DOCUMENT_ORDER]
        )
        texts = Texts.of(block["text"])
        words = texts.words(NON_ALPHANUMERIC)
        yield block, texts, words, _case_insensitive_hashes(words)


def _extract_units(
    batches: Iterator[pa.RecordBatch], units: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield digests for every line or paragraph and every winnowed run."""
    for block, texts, words, hashes in _parse_blocks(batches):
        digest_spans = partial(_digest_units, block, texts, words, hashes)
        yield digest_spans(
            _find_unit_spans(texts, words, units),
            is_run=False,
            min_words=units.min_words,
        )
        yield digest_spans(_winnow_runs(texts, words, hashes, units), is_run=True)


def _extract_runs_near_anchors(
    batches: Iterator[pa.RecordBatch], units: RepeatConfig
) -> Iterator[pa.RecordBatch]:
    """Yield digests for every run that starts within `edge_words` of one of its text's `anchors`."""
    length = units.passage_words - units.edge_words
    for block, texts, words, hashes in _parse_blocks(batches):
        doc_indices = pc.list_parent_indices(block["anchors"]).to_numpy()
        min_start = words.bounds[doc_indices]
        max_start = words.bounds[doc_indices + 1] - length
        anchors = min_start + block["anchors"].flatten().to_numpy()
        is_start = np.zeros(len(hashes), bool)
        for shift in range(-units.edge_words, units.edge_words + 1):
            is_start[np.clip(anchors + shift, min_start, max_start)] = True
        spans = _build_run_spans(texts, words, np.flatnonzero(is_start), length)
        yield _digest_units(block, texts, words, hashes, spans, is_run=True)


def _find_repeated_units(
    documents: DataFrame,
    extractor: Callable[..., Iterator[pa.RecordBatch]],
    units: RepeatConfig,
) -> DataFrame:
    """Return extracted units that meet their occurrence threshold, flagging all but the first copy as `is_later`.

    Each block adds a digest to the ranking window either once or fewer than `needed` times, so a line that appears in
    every document does not cause partition skew. `task` is the ID of the partition where a copy was found.
    """
    unit_schema = StructType.fromDDL(
        "digest binary, start int, end int, word int, needed int, repeated_nearby boolean"
    )
    schema = StructType(
        [*documents.select(*_DOCUMENT_ORDER).schema, *unit_schema]
    ).toNullable()
    repeated_nearby = F.col("repeated_nearby")
    digest_window = Window.partitionBy("digest", "apart")
    occurrence_rank = F.dense_rank().over(
        digest_window.orderBy(*map(F.asc_nulls_last, _DOCUMENT_ORDER), "start")
    )
    is_later = (repeated_nearby | (F.col("place") > 1)).alias("is_later")
    return (
        documents.mapInArrow(partial(extractor, units=units), schema)
        .withColumns(
            {
                "apart": F.when(repeated_nearby, F.col("version")),
                "task": F.spark_partition_id(),
            }
        )
        .withColumn("place", occurrence_rank)
        .withColumn(
            "has_enough",
            F.max("place").over(digest_window) >= F.min("needed").over(digest_window),
        )
        .where("has_enough")
        .select("key", "version", "digest", "start", "end", "word", "task", is_later)
    )


def _find_anchors(matches: DataFrame, units: RepeatConfig) -> DataFrame:
    """Collect `anchors` per `key` and `version`: start words of runs where a duplicate may extend past the match.

    Every copy of such a run is included, since the first may not have the longest overlap. The join key includes
    `task` as a salt, so a passage that appears in every document does not create a hot key.
    """
    runs = matches.where(F.col("word").isNotNull())
    doc_window = Window.partitionBy("key", "version").orderBy("word")
    overlap = units.passage_words - units.edge_words - 1
    word = F.col("word")
    left_margin = word - F.min(word).over(doc_window.rangeBetween(-overlap, 0))
    right_margin = F.max(word).over(doc_window.rangeBetween(0, overlap)) - word
    margins = runs.where("is_later").select(
        "digest", F.least(left_margin, right_margin).alias("margin")
    )
    boundary_digests = (
        margins.where(F.col("margin") < units.edge_words).select("digest").distinct()
    )
    salted_digests = (
        runs.select("digest", "task").distinct().join(boundary_digests, "digest")
    )
    boundary_runs = runs.join(salted_digests, ["digest", "task"], "left_semi")
    return boundary_runs.groupBy("key", "version").agg(
        F.collect_set("word").alias("anchors")
    )


def _find_duplicate_spans(documents: DataFrame, units: RepeatConfig) -> DataFrame:
    """Collect the byte `spans` of later copies of units that meet their occurrence threshold, per `key` and `version`.

    Spans are deduplicated across duplicate rows, so a list never exceeds the number of units in one text.
    """
    with configured(documents.sparkSession, _SHUFFLE_CLEANUP_CONF):
        matches = _find_repeated_units(documents, _extract_units, units)
        if units.passage_words is not None:
            matches = materialise(matches)
            anchors = materialise(_find_anchors(matches, units)).toDF(
                "anchored_key", "anchored_version", "anchors"
            )
            same_key = F.col("key").eqNullSafe(F.col("anchored_key"))
            anchored = documents.join(
                anchors, (F.col("version") == F.col("anchored_version")) & same_key
            )
            matches = matches.union(
                _find_repeated_units(
                    anchored.select(*documents.columns, "anchors"),
                    _extract_runs_near_anchors,
                    units,
                )
            )
        duplicates = matches.where("is_later")
        return materialise(
            duplicates.groupBy("key", "version").agg(
                F.collect_set(F.struct("start", "end")).alias("spans")
            )
        )


def _remove_spans(block: pa.Array, spans: pa.Array) -> dict[str, object]:
    texts = Texts.of(block)
    text_offsets = np.repeat(
        texts.offsets[:-1], pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    starts, ends = texts.merged(
        *(text_offsets + bound.to_numpy() for bound in spans.flatten().flatten())
    )
    kept_text = pc.if_else(
        block.is_valid(), texts.without(starts, ends).to_arrow(), None
    )
    return {"kept_text": kept_text, "removed_spans": texts.span_lists(starts, ends)}


def remove_repeats(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rank: Column | None = None,
    units: RepeatConfig = RepeatConfig(),
) -> DataFrame:
    """Deduplicate substrings, adding `kept_text` and `removed_spans` and overwriting any columns with those names.

    Each span has `start` and `end` offsets in code points of the original text. Units are compared by their words,
    ignoring case, whitespace and ASCII punctuation. The first occurrence is determined by lowest numeric `rank`,
    then lowest key (nulls last for both), then position in the text.

    Null and empty texts are returned unchanged, with no spans. Different texts with the same key are ordered by hash.
    Duplicate rows count as one document and each gets the same result. Empty input returns an empty DataFrame.
    """
    ship_package(documents.sparkSession)
    rank = F.nanvl(F.lit(0.0) if rank is None else rank.cast("double"), F.lit(None))
    version = F.xxhash64(rank, F.col(key).cast("string"), text)
    projected = documents.select(rank, key, version, text).toDF(
        *_DOCUMENT_ORDER, "text"
    )
    temp_cols = {
        name: unique_column_name(documents, name)
        for name in ("key", "version", "spans")
    }
    duplicate_spans = _find_duplicate_spans(projected, units).withColumnsRenamed(
        temp_cols
    )

    join_condition = (version == F.col(temp_cols["version"])) & F.col(key).eqNullSafe(
        F.col(temp_cols["key"])
    )
    remove_spans_udf = make_block_udf(
        _remove_spans, f"kept_text string, removed_spans {SPANS_SCHEMA}"
    )
    return with_struct_fields(
        documents.join(duplicate_spans, join_condition, "left"),
        remove_spans_udf(text, temp_cols["spans"]),
    ).drop(*temp_cols.values())
