"""Benchmark decontamination: find the word windows of test items in training texts, and remove them.

The windows are broadcast as a set of hashes. Each task hashes the windows of its own texts, probes the set and
verifies every match word by word, so the corpus is not shuffled. A benchmark too large for one broadcast is split
into partitions, and the corpus is scanned once per partition.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import (
    nest_row_with_text,
    make_block_udf,
    group_values_by_row,
    unique_column_name,
    with_struct_fields,
)
from merchflow.llm.words import (
    NON_ALPHANUMERIC,
    SPANS_SCHEMA,
    Texts,
    Words,
    expand_ranges,
    extend_hash,
    sizes_to_offsets,
)
from merchflow.operators.joins import lookup_join
from merchflow.storage.scratch import materialise

WINDOW_WORDS = 10

# The hash set for this much benchmark text takes about 50 MB.
BROADCAST_TEXT_BYTES = 8 << 20


def _window_hashes(
    tokens: np.ndarray, starts: np.ndarray, length: int, seed: int
) -> np.ndarray:
    hashes = np.full(len(starts), seed, np.uint64)
    for offset in range(length):
        hashes = extend_hash(hashes, tokens[starts + offset].astype(np.uint64))
    return hashes


def _windows_equal(
    tokens: np.ndarray,
    starts: np.ndarray,
    other_tokens: np.ndarray,
    other_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    return np.all(
        [
            tokens[starts + offset] == other_tokens[other_starts + offset]
            for offset in range(length)
        ],
        axis=0,
    )


@dataclass(frozen=True)
class _WindowSet:
    """Distinct windows of one length, sorted by hash, with their benchmark offsets and the items containing them."""

    length: int
    seed: int
    hashes: np.ndarray
    starts: np.ndarray
    item_bounds: np.ndarray
    items: np.ndarray

    @classmethod
    def of(cls, words: Words, starts: np.ndarray, length: int) -> "_WindowSet":
        # Retry with a new seed on a hash collision.
        for seed in count():
            hashes, first_idx, inverse = np.unique(
                _window_hashes(words.codes, starts, length, seed), True, True
            )
            if _windows_equal(
                words.codes, starts, words.codes, starts[first_idx][inverse], length
            ).all():
                items = words.owners[starts][np.argsort(inverse)].astype(np.int32)
                return cls(
                    length,
                    seed,
                    hashes,
                    starts[first_idx],
                    sizes_to_offsets(np.bincount(inverse)),
                    items,
                )


class _BenchmarkIndex:
    """Broadcast index of one benchmark partition: dictionary-encoded words and a window set per window length."""

    def __init__(self, items: pa.Table, window: int):
        words = Texts.of(items["text"].combine_chunks()).words(NON_ALPHANUMERIC)
        self._item_ids = items["item"].combine_chunks()
        self._vocabulary = words.vocabulary
        self._tokens = words.codes
        length = np.minimum(words.counts, window)[words.owners]
        in_bounds = np.arange(len(length)) + length <= words.bounds[1:][words.owners]
        self._sets = [
            _WindowSet.of(words, np.flatnonzero(in_bounds & (length == n)), n)
            for n in np.unique(length).tolist()
        ]

    def find(self, words: Words) -> tuple[np.ndarray, pa.ListArray]:
        """Return a mask of the words inside a matching window, and the matched item ids for each text."""
        tokens = (
            pc.index_in(words.vocabulary, self._vocabulary)
            .fill_null(-1)
            .to_numpy()[words.codes]
        )
        text_ids = words.owners
        positions = np.arange(len(tokens))
        # A window cannot cross a text boundary or contain a word outside the benchmark vocabulary.
        max_length = (
            np.minimum.accumulate(
                np.where(tokens < 0, positions, words.bounds[1:][text_ids])[::-1]
            )[::-1]
            - positions
        )
        is_hit = np.zeros(len(tokens), bool)
        text_item_pairs = [np.empty(0, np.int64)]
        for windows in self._sets:
            starts = np.flatnonzero(max_length >= windows.length)
            hashes = _window_hashes(tokens, starts, windows.length, windows.seed)
            window_ids = np.searchsorted(windows.hashes[:-1], hashes)
            candidates = np.flatnonzero(windows.hashes[window_ids] == hashes)
            benchmark_starts = windows.starts[window_ids[candidates]]
            hits = candidates[
                _windows_equal(
                    tokens,
                    starts[candidates],
                    self._tokens,
                    benchmark_starts,
                    windows.length,
                )
            ]
            for offset in range(windows.length):
                is_hit[starts[hits] + offset] = True
            hit_texts, hit_windows = np.divmod(
                np.unique(text_ids[starts[hits]] << 32 | window_ids[hits]), 1 << 32
            )
            entries, hit_idx = expand_ranges(
                windows.item_bounds[hit_windows], windows.item_bounds[hit_windows + 1]
            )
            text_item_pairs.append(hit_texts[hit_idx] << 32 | windows.items[entries])
        hit_texts, hit_items = np.divmod(
            np.unique(np.concatenate(text_item_pairs)), 1 << 32
        )
        return is_hit, group_values_by_row(
            hit_texts, len(words.counts), self._item_ids.take(hit_items)
        )


def _find_benchmark_matches(
    block: pa.Array, benchmark: _BenchmarkIndex
) -> dict[str, object]:
    words = Texts.of(block).words(NON_ALPHANUMERIC)
    is_hit, item_ids = benchmark.find(words)
    text_ids = words.owners[is_hit]
    positions = pa.array(np.flatnonzero(is_hit) - words.bounds[text_ids], pa.int32())
    return {
        "places": group_values_by_row(text_ids, len(block), positions),
        "item_ids": item_ids,
    }


def _build_contamination_report(
    block: pa.Array, places: pa.ListArray, benchmark: _BenchmarkIndex
) -> dict[str, object]:
    """Match the final benchmark partition and merge in `places`, the word positions matched by the other partitions."""
    texts = Texts.of(block)
    words = texts.words(NON_ALPHANUMERIC)
    is_hit, item_ids = benchmark.find(words)
    text_offsets = np.repeat(
        words.bounds[:-1], pc.list_value_length(places).fill_null(0).to_numpy()
    )
    is_hit[text_offsets + places.flatten().to_numpy()] = True

    hits = np.flatnonzero(is_hit)
    text_ids = words.owners[is_hit]
    is_span_start = (np.diff(hits, prepend=-2) > 1) | (
        np.diff(text_ids, prepend=-1) > 0
    )
    starts = words.starts[hits[is_span_start]]
    ends = words.ends[hits[np.roll(is_span_start, -1)]]
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_ids, minlength=len(texts)),
        "item_ids": item_ids,
        "hit_spans": texts.span_lists(starts, ends),
        "cut_text": pc.if_else(
            np.isin(np.arange(len(texts)), text_ids),
            texts.without(starts, ends).to_arrow(),
            None,
        ),
    }


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_TEXT_BYTES,
) -> DataFrame:
    """Add or replace `n_words`, `n_hit`, `item_ids`, `hit_spans` and `clean_text`, computed over each full text.

    Words are split on non-alphanumeric ASCII characters, with A to Z lowercased. A window is `window` consecutive
    words of an item, or the whole item if it is shorter. A word inside any occurrence of a window is a hit. Hit
    spans are measured in code points, and `clean_text` is the text with those spans removed.

    A null or empty text has no words and is left unchanged; a null or empty item has no windows. Items that share
    an id count as one, and an item with a null id produces hits but is omitted from `item_ids`. Rows are processed
    independently, so duplicates are preserved. An empty benchmark matches nothing, and empty input returns no rows.
    """
    items = (
        benchmark.select(F.col(item).alias("item"), F.col(item_text).alias("text"))
        .where("text != ''")
        .distinct()
    )
    total_bytes = items.agg(
        F.sum(F.octet_length(F.concat_ws(" ", F.col("item").cast("string"), "text")))
    ).first()[0]
    num_partitions = math.ceil((total_bytes or 1) / broadcast_bytes)
    ids_type = f"array<{items.schema['item'].dataType.simpleString()}>"

    def match_partition(
        partition_id: int, match_fn: Callable, schema: str, *columns: Column | str
    ) -> Column:
        partition_items = items.where(
            F.pmod(F.xxhash64("item", "text"), F.lit(num_partitions)) == partition_id
        )
        broadcast_index = documents.sparkSession.sparkContext.broadcast(
            _BenchmarkIndex(partition_items.toArrow(), window)
        )
        return make_block_udf(
            lambda *blocks: match_fn(*blocks, broadcast_index.value), schema
        )(*columns)

    digest_col = unique_column_name(documents, "digest")
    prior_col = unique_column_name(documents, "earlier")
    match_schema = f"places array<int>, item_ids {ids_type}"
    if num_partitions == 1:
        documents = documents.withColumn(
            prior_col, F.lit(None).cast(f"struct<{match_schema}>")
        )
    else:
        documents = documents.withColumn(digest_col, F.sha2(text, 256))
        scans = (
            documents.select(
                digest_col,
                match_partition(n, _find_benchmark_matches, match_schema, text).alias(
                    prior_col
                ),
            )
            for n in range(1, num_partitions)
        )
        matches = reduce(
            DataFrame.union,
            (materialise(df.where(F.size(f"{prior_col}.places") > 0)) for df in scans),
        )
        agg_exprs = [
            F.flatten(F.collect_set(f"{prior_col}.{name}")).alias(name)
            for name in ("places", "item_ids")
        ]
        documents = lookup_join(
            documents,
            matches.groupBy(digest_col).agg(F.struct(*agg_exprs).alias(prior_col)),
            [digest_col],
            "left",
        )

    report_schema = f"n_words bigint, n_hit bigint, item_ids {ids_type}, hit_spans {SPANS_SCHEMA}, cut_text string"
    report_col = unique_column_name(documents, "last")
    scanned = documents.withColumn(
        report_col,
        match_partition(
            0, _build_contamination_report, report_schema, text, f"{prior_col}.places"
        ),
    )
    item_ids = F.array_union(
        f"{report_col}.item_ids", F.coalesce(f"{prior_col}.item_ids", F.array())
    )
    result = F.col(report_col).withField(
        "item_ids", F.array_sort(F.array_compact(item_ids))
    )
    result = result.withField(
        "clean_text", F.coalesce(f"{report_col}.cut_text", text)
    ).dropFields("cut_text")
    return with_struct_fields(scanned, result).drop(digest_col, prior_col, report_col)


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, text: str = "text", **options: object
) -> DataFrame:
    """Return the rows for which `find_contamination` reports no hits, unchanged."""
    return (
        find_contamination(nest_row_with_text(documents, text), benchmark, **options)
        .where("n_hit = 0")
        .select("row.*")
    )
