"""Text scoring with a smoothed n-gram model, implemented as a weighted automaton with failure (backoff) arcs.

The model keeps every n-gram of the training texts, so it grows with them and is never collected or broadcast.
Instead the corpus is stored in blocks of about a million tokens. Each block sends its pre-aggregated n-gram counts
to hash-partitioned shards and receives the corpus-wide counts in response. A frequent word therefore costs one
entry per block, like any other, which avoids skew. From these counts a block builds the part of the automaton that
its texts can reach, and scores them from left to right.

Smoothing is Jelinek-Mercer interpolation over add-half unigrams. The weight of a context depends on its frequency,
and is fitted by leave-one-out estimation over the training texts. N-grams are identified by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import ship_package, iter_text_blocks
from merchflow.llm.words import (
    WHITESPACE,
    Texts,
    extend_hash,
    hash_words,
    sizes_to_offsets,
)
from merchflow.session import configured
from merchflow.storage.scratch import materialise, materialise_with_metrics

ORDER = 3
SHARD_NGRAMS = 2_000_000

_BLOCK_BYTES = 6 << 20
_END_TOKEN = 0
_LANE_TOKENS = 256
_COUNT_CLASSES = 64
_FITTING_STEPS = 200
_STEPS_PER_OCTAVE = 4
_MIN_RATIO = 2.0**-40

# Counting shuffles more data than the corpus itself, so delete shuffle files as soon as each result is materialised.
_LOW_DISK_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
}

_BLOCK_SCHEMA = "training array<boolean>, words binary, tokens binary, size bigint, training_size bigint"
_COUNT_REQUEST_SCHEMA = "block bigint, shard bigint, hashes binary, counts binary"
_COUNT_RESPONSE_SCHEMA = (
    "block bigint, shard bigint, counts binary, count_type string, seen bigint"
)
_RATIO_HISTOGRAM_SCHEMA = (
    "length bigint, count_class bigint, step bigint, tokens bigint"
)
_SCORES_SCHEMA = "is_training boolean, n_tokens bigint, n_known bigint, unigram_score double, score double"


class _Ngrams(NamedTuple):
    """A block's distinct n-grams of one length, sorted by hash.

    `ending_at` maps each token to the n-gram that ends there, or to -1 if it is too close to the start of its text.
    `context` and `suffix` map each n-gram to the (n-1)-gram without its last and its first word, respectively.
    """

    hashes: np.ndarray
    ending_at: np.ndarray
    word: np.ndarray
    context: np.ndarray
    suffix: np.ndarray


def _sort_by_hash(
    hashes: np.ndarray, places: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the indices in `places` by hash, and return the sorted hashes and their indices.

    Sorting values is several times faster than an argsort, so each index is packed into the low bits of its hash.
    A second sort, on nearly sorted input, corrects the order of the rare hashes whose high bits are equal.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    places = (
        np.sort(hashes[places] & ~index_mask | places.view(np.uint64)) & index_mask
    ).view(np.int64)
    nearly_sorted = hashes[places]
    order = np.argsort(nearly_sorted, kind="stable")
    return nearly_sorted[order], places[order]


class _TokenBlock:
    """A stored block decoded into one token sequence, where each text's end token is also the next one's start."""

    def __init__(self, row: pa.Table | pa.RecordBatch, order: int):
        byte_planes = np.frombuffer(
            zstandard.decompress(row["tokens"][0].as_py()), np.uint8
        ).reshape(4, -1)
        self.tokens = np.ascontiguousarray(byte_planes.T).view(np.int32).ravel()
        is_text_start = np.roll(self.tokens == _END_TOKEN, 1)
        self.text = np.cumsum(is_text_start, dtype=np.int32) - 1
        self.is_training = row["training"][0].values.to_numpy(zero_copy_only=False)[
            self.text
        ]

        words = np.frombuffer(row["words"][0].as_py(), np.uint64)
        root = np.zeros(len(words), np.int32)
        word_hashes = words[self.tokens]
        self.grams = [
            _Ngrams(
                words, self.tokens, np.arange(len(words), dtype=np.int32), root, root
            )
        ]
        for length in range(2, order + 1):
            lower_order = self.grams[-1]
            context_ids = np.roll(lower_order.ending_at, 1)
            positions = np.flatnonzero(
                (context_ids >= 0) & (~is_text_start | (length == 2))
            )
            hashes, positions = _sort_by_hash(
                extend_hash(lower_order.hashes[context_ids], word_hashes), positions
            )
            is_new = np.append(True, hashes[1:] != hashes[:-1])[: len(positions)]
            ending_at = np.full(len(context_ids), -1, np.int32)
            first_positions = positions[is_new]
            ending_at[positions] = np.cumsum(is_new, dtype=np.int32) - 1
            fields = (
                self.tokens[first_positions],
                context_ids[first_positions],
                lower_order.ending_at[first_positions],
            )
            self.grams.append(_Ngrams(hashes[is_new], ending_at, *fields))


def _encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Encode each block as one row. Token ids are 1-based indices into its sorted word hashes; 0 is the end token."""
    for block in iter_text_blocks(batches, _BLOCK_BYTES):
        words = Texts.of(block["text"]).words(WHITESPACE)
        hashes, inverse = np.unique(hash_words(words.vocabulary), return_inverse=True)
        tokens = np.insert(
            (inverse.astype(np.int32) + 1)[words.codes], words.bounds[1:], _END_TOKEN
        )
        yield pa.record_batch(
            {
                "keys": pa.ListArray.from_arrays([0, len(block)], block["key"]),
                "training": pa.ListArray.from_arrays(
                    [0, len(block)], block["training"]
                ),
                "words": [np.append(np.uint64(0), hashes).tobytes()],
                "tokens": [
                    zstandard.compress(
                        tokens.view(np.uint8).reshape(-1, 4).T.tobytes(), 1
                    )
                ],
                "size": [len(tokens)],
                "training_size": [
                    (words.counts + 1)[
                        block["training"].to_numpy(zero_copy_only=False)
                    ].sum()
                ],
            }
        )


def _pack_binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split a numeric array at `offsets` into binary rows, which Spark can shuffle without per-element overhead."""
    buffers = [
        None,
        pa.py_buffer((offsets * values.itemsize).astype(np.int32)),
        pa.py_buffer(values),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def _build_count_requests(
    batches: Iterator[pa.RecordBatch], length: int, shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's n-grams of one length with their local training counts, one row per hash-range shard."""
    for row in (batch[i : i + 1] for batch in batches for i in range(len(batch))):
        block = _TokenBlock(row, length)
        hashes, ending_at = block.grams[-1][:2]
        counts = np.bincount(
            ending_at[block.is_training & (ending_at >= 0)], minlength=len(hashes)
        )
        shard = (hashes >> np.uint64(32)).astype(np.int64) * shards >> 32
        offsets = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
        yield pa.record_batch(
            {
                "block": pa.repeat(row["block"][0], len(offsets) - 1),
                "shard": shard[offsets[:-1]],
                "hashes": _pack_binary_rows(hashes, offsets),
                "counts": _pack_binary_rows(counts.astype(np.int32), offsets),
            }
        )


def _aggregate_shard_counts(asked: pa.Table) -> pa.Table:
    """Return a shard's total counts in request order. The first row's `seen` counts its distinct training n-grams."""
    hashes, counts = (
        Texts.of(asked[name].combine_chunks()) for name in ("hashes", "counts")
    )
    sorted_hashes, sort_idx = _sort_by_hash(
        hashes.octets.view(np.uint64), np.arange(len(hashes.content) // 8)
    )
    group_starts = np.flatnonzero(
        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
    )
    totals = np.add.reduceat(
        counts.octets.view(np.int32)[sort_idx], group_starts, dtype=np.int64
    )
    response_counts = np.empty(len(sort_idx), np.min_scalar_type(totals.max()))
    response_counts[sort_idx] = np.repeat(
        totals, np.diff(group_starts, append=len(sort_idx))
    )
    return pa.table(
        {
            "block": asked["block"],
            "shard": asked["shard"],
            "counts": _pack_binary_rows(response_counts, hashes.offsets // 8),
            "count_type": pa.repeat(response_counts.dtype.str, len(asked)),
            "seen": np.count_nonzero(totals) * (np.arange(len(asked)) == 0),
        }
    )


def _counts_by_length(responses: pa.Table, block: _TokenBlock) -> list[np.ndarray]:
    responses = responses.sort_by([("length", "ascending"), ("shard", "ascending")])
    shard_counts = map(
        np.frombuffer,
        responses["counts"].to_pylist(),
        responses["count_type"].to_pylist(),
    )
    counts = np.concatenate([values.astype(np.int64) for values in shard_counts])
    return np.split(
        counts,
        np.cumsum([len(ngrams.hashes) for ngrams in block.grams[:-1]], dtype=int),
    )


def _count_class(counts: np.ndarray) -> np.ndarray:
    """Bucket each count by its bit length."""
    return np.frexp(counts)[1]


@dataclass(frozen=True)
class _CorpusStats:
    """The model order, training token count and training vocabulary size."""

    order: int
    tokens: int
    vocabulary: int

    def unigram(self, counts: np.ndarray) -> np.ndarray:
        return (counts + 0.5) / (self.tokens + 0.5 * (self.vocabulary + 1))


def _build_ratio_histogram(
    row: pa.Table, responses: pa.Table, corpus: _CorpusStats
) -> pa.Table:
    """Build a histogram of the training tokens' likelihood ratios between each n-gram order and the lower orders.

    N-gram counts are leave-one-out (they exclude the token's own text), and lower orders are interpolated evenly.
    """
    block = _TokenBlock(row, corpus.order)
    loo_counts, histograms = [], []
    for ngrams, counts in zip(block.grams, _counts_by_length(responses, block)):
        positions = np.flatnonzero(block.is_training & (ngrams.ending_at >= 0))
        positions = positions[counts[ngrams.ending_at[positions]] > 1]
        text_ngram_keys = (
            block.text[positions].astype(np.int64) << 32 | ngrams.ending_at[positions]
        )
        _, inverse, text_counts = np.unique(
            text_ngram_keys, return_inverse=True, return_counts=True
        )
        loo_counts.append(np.zeros(len(block.tokens)))
        loo_counts[-1][positions] = (
            counts[ngrams.ending_at[positions]] - text_counts[inverse]
        )

    lower_order_prob = corpus.unigram(loo_counts[0])
    for length in range(2, corpus.order + 1):
        context_counts = np.roll(loo_counts[length - 2], 1)
        # A text's first token follows the end token of the previous text, which may not be a training text.
        context_counts[np.roll(block.tokens == _END_TOKEN, 1)] = loo_counts[0][
            block.tokens == _END_TOKEN
        ]
        positions = np.flatnonzero(
            (context_counts > 0) & (block.grams[length - 1].ending_at >= 0)
        )
        mle_prob = loo_counts[length - 1][positions] / context_counts[positions]
        step = np.rint(
            _STEPS_PER_OCTAVE
            * np.log2(np.maximum(mle_prob / lower_order_prob[positions], _MIN_RATIO))
        ).astype(np.int64)
        bins, token_counts = np.unique(
            step * _COUNT_CLASSES + _count_class(context_counts[positions]),
            return_counts=True,
        )
        columns = {
            "count_class": bins % _COUNT_CLASSES,
            "step": bins // _COUNT_CLASSES,
            "tokens": token_counts,
        }
        histograms.append(pa.table({"length": np.full(len(bins), length), **columns}))
        lower_order_prob[positions] = (lower_order_prob[positions] + mle_prob) / 2
    return pa.concat_tables(histograms)


def _fit_weights(block_histograms: DataFrame, order: int) -> np.ndarray:
    """Fit interpolation weights by n-gram length and count class using EM. Unseen contexts get weight 0.

    The collected histogram has a few hundred bins per weight, regardless of corpus size.
    """
    bin_cols = ("length", "count_class", "step")
    histogram = (
        block_histograms.groupBy(*bin_cols)
        .agg(F.sum("tokens"))
        .toArrow()
        .sort_by([(name, "ascending") for name in bin_cols])
    )
    length, count_class, step, token_counts = (
        column.to_numpy() for column in histogram.columns
    )
    weight_idx = length * _COUNT_CLASSES + count_class
    ratio = 2.0 ** (step / _STEPS_PER_OCTAVE)
    weights = np.full((order + 1) * _COUNT_CLASSES, 0.5)
    trials = np.bincount(weight_idx, token_counts, len(weights))
    for _ in range(_FITTING_STEPS):
        posterior = (
            weights[weight_idx]
            * ratio
            / (weights[weight_idx] * ratio + 1 - weights[weight_idx])
        )
        weights = (
            np.bincount(weight_idx, token_counts * posterior, len(weights)) + 0.5
        ) / (trials + 1)
    return weights.reshape(order + 1, _COUNT_CLASSES) * (np.arange(_COUNT_CLASSES) > 0)


class _BackoffAutomaton:
    """Automaton with a state per context, an arc per seen n-gram, and a failure arc from each state to its suffix.

    State 0 is the empty context. It has an arc for every word, even an out-of-vocabulary one, so backoff terminates.
    """

    def __init__(
        self,
        block: _TokenBlock,
        counts: list[np.ndarray],
        corpus: _CorpusStats,
        weights: np.ndarray,
    ):
        state_offsets = sizes_to_offsets(
            [1, *(len(ngrams.hashes) for ngrams in block.grams)]
        ).astype(np.int32)
        self._start = state_offsets[1] + _END_TOKEN
        labels = []
        targets = []
        arc_weights = []
        failures = [[0]]
        failure_weights = [[0.0]]
        probability = corpus.unigram(counts[0])
        for length, (ngrams, count) in enumerate(zip(block.grams, counts), 1):
            if length > 1:
                context_counts = counts[length - 2][ngrams.context]
                weight = weights[length, _count_class(context_counts)]
                probability = (
                    weight * count / np.maximum(context_counts, 1)
                    + (1 - weight) * probability[ngrams.suffix]
                )
            target = suffix = state_offsets[length - 1] + ngrams.suffix
            if length < corpus.order:
                target = state_offsets[length] + np.arange(len(count), dtype=np.int32)
                failures.append(suffix)
                failure_weights.append(
                    np.log10(1 - weights[length + 1])[_count_class(count)]
                )
            has_arc = (count > 0) | (length == 1)
            labels.append(
                self._label(state_offsets[length - 1] + ngrams.context, ngrams.word)[
                    has_arc
                ]
            )
            targets.append(
                np.where(ngrams.word == _END_TOKEN, self._start, target)[has_arc]
            )
            arc_weights.append(np.log10(probability[has_arc]))

        self._arcs = pd.Index(np.concatenate(labels))
        self._targets = np.concatenate(targets)
        self._weights = np.concatenate(arc_weights)
        self._failures = np.concatenate(failures)
        self._failure_weights = np.concatenate(failure_weights)

    @staticmethod
    def _label(state: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Pack (state, word) into a unique key. The odd multiplier is invertible and spreads keys over a hash table."""
        return (state.astype(np.int64) << 32 | word) * 0x2545F4914F6CDD1D

    def read(self, tokens: np.ndarray, context_size: int) -> np.ndarray:
        """Return the log10 probability of each token in a sequence.

        A state depends only on the last `context_size` tokens. The sequence is therefore split into chunks that
        overlap by that many tokens and are processed in lockstep, so a long text takes no more steps than a short one.
        """
        padded = np.concatenate(
            [
                np.full(context_size, _END_TOKEN),
                tokens,
                np.full(-len(tokens) % _LANE_TOKENS, _END_TOKEN),
            ]
        )
        starts = np.arange(0, len(tokens), _LANE_TOKENS)
        state = np.full(len(starts), self._start)
        scores = np.zeros((context_size + _LANE_TOKENS, len(starts)))
        for step, score in enumerate(scores):
            word = padded[starts + step]
            pending = np.arange(len(starts))
            while len(pending):
                arc = self._arcs.get_indexer(self._label(state[pending], word[pending]))
                matched, arc, pending = (
                    pending[arc >= 0],
                    arc[arc >= 0],
                    pending[arc < 0],
                )
                score[matched] += self._weights[arc]
                score[pending] += self._failure_weights[state[pending]]
                state[matched], state[pending] = (
                    self._targets[arc],
                    self._failures[state[pending]],
                )
        return scores[context_size:].T.ravel()[: len(tokens)]


def _score_block(
    row: pa.Table, responses: pa.Table, corpus: _CorpusStats, weights: np.ndarray
) -> pa.Table:
    block = _TokenBlock(row, corpus.order)
    counts = _counts_by_length(responses, block)
    scores = _BackoffAutomaton(block, counts, corpus, weights).read(
        block.tokens, corpus.order - 1
    )
    return pa.table(
        {
            "key": row["keys"][0].values,
            "is_training": row["training"][0].values,
            "n_tokens": np.bincount(block.text),
            "n_known": np.bincount(block.text, (counts[0] > 0)[block.tokens]).astype(
                np.int64
            ),
            "unigram_score": np.bincount(
                block.text, np.log10(corpus.unigram(counts[0]))[block.tokens]
            ),
            "score": np.bincount(block.text, scores),
        }
    )


def _count_corpus_ngrams(blocks: DataFrame, length: int, shards: int) -> DataFrame:
    """Return the corpus-wide training `counts` of each block's n-grams of one length, one row per block and shard."""
    requests = blocks.mapInArrow(
        partial(_build_count_requests, length=length, shards=shards),
        _COUNT_REQUEST_SCHEMA,
    )
    return materialise(
        requests.groupBy("shard").applyInArrow(
            _aggregate_shard_counts, _COUNT_RESPONSE_SCHEMA
        )
    ).withColumn("length", F.lit(length))


def score_texts(
    documents: DataFrame,
    training: Column,
    key: str = "doc_id",
    text: str = "text",
    order: int = ORDER,
    shard_ngrams: int = SHARD_NGRAMS,
) -> DataFrame:
    """Train a model on the rows where `training` is true, and score the full text of every row.

    Tokens are whitespace-separated words, with A to Z lowercased, plus one end token per text. Each output row has
    `key`, `is_training`, `n_tokens`, `n_known` (seen in training), the log10 probability under the unigrams alone
    (`unigram_score`) and under the model (`score`), and the corpus's `train_tokens`.

    A null text is treated as empty, so only its end token is scored. Without training rows, all tokens are unknown
    and all scores are 0. Keys are only passed through, so they may be null or duplicated; every copy of a duplicate
    row is counted and scored. Other columns are not read, and empty input returns no rows.
    """
    if order < 2:
        raise ValueError("A backoff model needs an order of at least 2.")
    spark = documents.sparkSession
    ship_package(spark)
    input_df = documents.select(
        F.col(key).alias("key"),
        F.coalesce(training, F.lit(False)).alias("training"),
        F.col(text).alias("text"),
    )
    key_type = input_df.schema["key"].dataType.simpleString()
    encoded = input_df.mapInArrow(
        _encode_blocks, f"keys array<{key_type}>, {_BLOCK_SCHEMA}"
    )
    with_block_ids = encoded.withColumn("block", F.monotonically_increasing_id())
    blocks, metrics = materialise_with_metrics(
        with_block_ids, {"tokens": F.sum("size"), "training": F.sum("training_size")}
    )
    num_shards = math.ceil((metrics["tokens"] or 1) / shard_ngrams)

    with configured(spark, _LOW_DISK_CONF):
        response_dfs = [
            _count_corpus_ngrams(blocks, length, num_shards)
            for length in range(1, order + 1)
        ]
        corpus = _CorpusStats(
            order,
            metrics["training"] or 0,
            response_dfs[0].agg(F.sum("seen")).first()[0] or 0,
        )
        cogrouped = blocks.groupBy("block").cogroup(
            reduce(DataFrame.union, response_dfs).groupBy("block")
        )
        weights = _fit_weights(
            cogrouped.applyInArrow(
                lambda row, responses: _build_ratio_histogram(row, responses, corpus),
                _RATIO_HISTOGRAM_SCHEMA,
            ),
            order,
        )

    scored = cogrouped.applyInArrow(
        lambda row, responses: _score_block(row, responses, corpus, weights),
        f"key {key_type}, {_SCORES_SCHEMA}",
    )
    return scored.withColumn(
        "train_tokens", F.lit(corpus.tokens).cast("long")
    ).withColumnRenamed("key", key)
