"""Language identification that labels the spans of mixed-language text.

A word's script restricts its candidate languages. Each candidate scores the word by its character n-grams, and
Viterbi decoding over a text's words, with a penalty for every language switch, produces the spans. The n-grams are
hashed into a fixed number of slots, so the model does not grow with the corpus.
"""

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import (
    BLOCK_BYTES,
    make_block_udf,
    ship_package,
    iter_text_blocks,
    with_struct_fields,
)
from merchflow.llm.words import NON_ALPHANUMERIC, Texts
from merchflow.storage.scratch import ScratchSpace

UNDETERMINED = "und"
SWITCH_PENALTY = 12.0

# With 2^16 slots, a model of this many languages takes 67 MB.
MAX_LANGUAGES = 256

# The Unicode ranges of each script. A mixed-script word is assigned whichever of its scripts is listed last.
SCRIPT_RANGES = {
    "Other": [(0, sys.maxunicode)],
    "Latin": [
        (0x0041, 0x02FF),
        (0x1E00, 0x1EFF),
        (0x2C60, 0x2C7F),
        (0xA720, 0xA7FF),
        (0xFF21, 0xFF5A),
    ],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
    "Kana": [(0x3040, 0x30FF), (0xFF66, 0xFF9F)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
}

# Minimum fraction of a language's training letters that a script needs to be associated with that language.
_MIN_SCRIPT_SHARE = 0.01
_SLOT_BITS = 16
_SLOTS = 1 << _SLOT_BITS
_UNSEEN_SHARE = 0.01


@cache
def _build_script_lookup() -> np.ndarray:
    """Build a lookup table from code point to script id, with -1 for non-letters."""
    scripts = np.empty(sys.maxunicode + 1, np.int8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values()):
        for first, last in ranges:
            scripts[first : last + 1] = script_id
    scripts[~np.char.isalpha(np.arange(len(scripts), dtype=np.uint32).view("U1"))] = -1
    return scripts


class _Letters(NamedTuple):
    """Per-letter features of a vocabulary: word index, script id, and hash slots of the surrounding 1- to 3-grams."""

    word: np.ndarray
    script: np.ndarray
    slots: list[np.ndarray]

    @classmethod
    def of(cls, vocabulary: pa.Array) -> "_Letters":
        words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        padded_text = b" ".join([b"", *words, b""]).decode(errors="replace").lower()
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32)
        scripts = _build_script_lookup()[code_points]
        positions = np.flatnonzero(scripts >= 0)
        hashes = np.zeros(len(positions), np.uint32)
        slots = []
        for offset in (0, -1, 1):
            hashes = (hashes ^ code_points[positions + offset]) * np.uint32(0x9E3779B1)
            slots.append(hashes >> np.uint32(32 - _SLOT_BITS))
        return cls(
            np.cumsum(code_points == ord(" "), dtype=np.int32)[positions] - 1,
            scripts[positions],
            slots,
        )


@dataclass(frozen=True)
class LanguageProfiles:
    """N-gram slot log-probabilities and scripts for each language, ordered by descending training size."""

    languages: list[str]
    log_probabilities: np.ndarray
    written_in: np.ndarray

    def score_words(
        self, vocabulary: pa.Array
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's per-language scores, its letter count, and whether any language uses its script."""
        letters = _Letters.of(vocabulary)
        vocab_size = len(vocabulary)
        scores = np.empty((vocab_size, len(self.languages)), np.float32)
        for language_id, profile in enumerate(self.log_probabilities):
            letter_scores = sum(profile[slots] for slots in letters.slots) / len(
                letters.slots
            )
            scores[:, language_id] = np.bincount(
                letters.word, letter_scores, vocab_size
            )
        script = np.zeros(vocab_size, np.int8)
        np.maximum.at(script, letters.word, letters.script)
        candidates = self.written_in.T[script]
        has_known_script = candidates.any(axis=1)
        scores[~candidates] = -np.inf
        scores[~has_known_script] = 0
        return scores, np.bincount(letters.word, minlength=vocab_size), has_known_script


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count a partition's n-grams by language and slot. Slots from `_SLOTS` onwards hold letter counts by script."""
    totals = defaultdict(lambda: np.zeros(_SLOTS + len(SCRIPT_RANGES)))
    for block in iter_text_blocks(batches):
        for language in block["language"].unique().to_pylist():
            words = Texts.of(
                block["text"].filter(pc.equal(block["language"], language))
            ).words(NON_ALPHANUMERIC)
            letters = _Letters.of(words.vocabulary)
            frequencies = np.bincount(words.codes)[letters.word].astype(float)
            totals[language][:_SLOTS] += sum(
                np.bincount(slots, frequencies, _SLOTS) for slots in letters.slots
            )
            totals[language][_SLOTS:] += np.bincount(
                letters.script, frequencies, len(SCRIPT_RANGES)
            )
            _check_language_count(len(totals))
    for language, counts in totals.items():
        slots = np.flatnonzero(counts)
        columns = {
            "language": pa.repeat(language, len(slots)),
            "slot": slots,
            "count": counts[slots].astype(np.int64),
        }
        yield pa.record_batch(columns)


def _check_language_count(count: int) -> None:
    if count > MAX_LANGUAGES:
        raise ValueError(
            f"The examples are labelled with more than {MAX_LANGUAGES} languages."
        )


def fit_language_profiles(
    examples: DataFrame, text: str = "text", language: str = "lang"
) -> LanguageProfiles:
    """Fit language profiles from the n-gram counts of labelled texts, ignoring rows with no label or no letters."""
    ship_package(examples.sparkSession)
    labelled = examples.select(
        F.col(text).alias("text"), F.col(language).cast("string").alias("language")
    ).dropna()
    partial_counts = labelled.mapInArrow(
        _count_ngrams, "language string, slot bigint, count bigint"
    )
    with ScratchSpace(examples.sparkSession) as scratch:
        totals = scratch.keep(
            partial_counts.groupBy("language", "slot").agg(
                F.sum("count").alias("count")
            )
        )
        sizes = totals.groupBy("language").agg(F.sum("count").alias("size"))
        languages = [
            row.language
            for row in sizes.orderBy(F.desc("size"), "language").take(MAX_LANGUAGES + 1)
        ]
        _check_language_count(len(languages))
        totals_table = totals.toArrow()

    counts = np.zeros((len(languages), _SLOTS + len(SCRIPT_RANGES)))
    language_ids = pc.index_in(
        totals_table["language"], pa.array(languages, pa.string())
    )
    counts[language_ids.to_numpy(), totals_table["slot"].to_numpy()] = totals_table[
        "count"
    ].to_numpy()
    ngram_probs, script_probs = (
        part / part.sum(axis=1, keepdims=True) for part in np.hsplit(counts, [_SLOTS])
    )
    smoothed = (1 - _UNSEEN_SHARE) * ngram_probs + _UNSEEN_SHARE / _SLOTS
    return LanguageProfiles(
        languages,
        np.log(smoothed).astype(np.float32),
        script_probs >= _MIN_SCRIPT_SHARE,
    )


def _viterbi_forward(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, chunk_words: int
) -> np.ndarray:
    """Run the Viterbi forward pass, returning each language's path score relative to the best path at every word.

    Chunks start at every text and every `chunk_words` words and are processed in lockstep, so a long text takes no
    more steps than a short one. A chunk that starts mid-text has approximate initial scores, but the preceding chunk
    continues past the boundary and overwrites them until the two converge, which makes the result exact.
    """
    is_boundary = np.zeros(len(scores) + 1, bool)
    is_boundary[bounds] = True
    positions = np.union1d(
        bounds[bounds < len(scores)], np.arange(0, len(scores), chunk_words)
    )
    trellis = np.full_like(scores, np.nan)
    path_scores = np.zeros((len(positions), scores.shape[1]), scores.dtype)
    while len(positions):
        path_scores = np.maximum(path_scores, -penalty) + scores[positions]
        path_scores -= path_scores.max(axis=1, keepdims=True)
        is_active = (path_scores != trellis[positions]).any(axis=1) & ~is_boundary[
            positions + 1
        ]
        trellis[positions] = path_scores
        positions = positions[is_active] + 1
        path_scores = path_scores[is_active]
    return trellis


def decode_language_spans(
    scores: np.ndarray, bounds: np.ndarray, penalty: float, chunk_words: int = 500
) -> tuple[np.ndarray, np.ndarray]:
    """Viterbi-decode a block's texts and return each span's first word index and language id, in text order.

    `scores` has a row per word and a column per language.
    """
    trellis = _viterbi_forward(scores, bounds, penalty, chunk_words)
    # When backtracking, a span extends until its language trails the best one by more than the switch penalty.
    backpointers = np.maximum.accumulate(
        (trellis < -penalty) * np.arange(1, len(trellis) + 1, dtype=np.int32)[:, None],
        axis=0,
    )
    span_languages = np.full(len(trellis), -1, np.int16)
    start, stop = bounds[:-1], bounds[1:]
    while (pending := stop > start).any():
        start, last = start[pending], stop[pending] - 1
        language = trellis[last].argmax(axis=1)
        stop = np.maximum(backpointers[last, language], start)
        span_languages[stop] = language
    first_words = np.flatnonzero(span_languages >= 0)
    return first_words, span_languages[first_words]


def _identify_block(
    block: pa.Array, profiles: LanguageProfiles, penalty: float
) -> dict[str, object]:
    texts = Texts.of(block)
    words = texts.words(NON_ALPHANUMERIC)
    word_scores, letter_counts, has_known_script = profiles.score_words(
        words.vocabulary
    )
    words = words.where(letter_counts[words.codes] > 0)
    scores = word_scores[words.codes]
    text_ids = words.owners
    first_words, languages = decode_language_spans(scores, words.bounds, penalty)

    span_scores = np.add.reduceat(scores, first_words, axis=0, dtype=np.float64)
    confidence = np.exp(
        span_scores[np.arange(len(first_words)), languages]
        - np.logaddexp.reduce(span_scores, axis=1)
    )
    weighted_counts = np.zeros((len(texts), len(profiles.languages)))
    np.add.at(
        weighted_counts,
        (text_ids[first_words], languages),
        confidence
        * np.add.reduceat((letter_counts * has_known_script)[words.codes], first_words),
    )
    total_letters = np.bincount(text_ids, letter_counts[words.codes], len(texts))

    labels = pa.array([*profiles.languages, UNDETERMINED])
    last_words = np.append(first_words, len(scores))[1:] - 1
    return {
        "language": labels.take(
            np.where(total_letters > 0, weighted_counts.argmax(axis=1), len(labels) - 1)
        ),
        "language_score": np.minimum(
            weighted_counts.max(axis=1) / np.maximum(total_letters, 1), 1
        ),
        "language_spans": texts.span_lists(
            words.starts[first_words],
            words.ends[last_words],
            language=labels.take(languages),
        ),
    }


def identify_languages(
    documents: DataFrame,
    profiles: LanguageProfiles,
    text: str = "text",
    switch_penalty: float = SWITCH_PENALTY,
) -> DataFrame:
    """Add or replace `language`, `language_score` and `language_spans`, computed over each full text.

    A span has a `start` and an `end` in code points, and a `language`. The text's language is the one whose spans
    cover the largest fraction of its letters, weighted by span confidence; the score is that fraction, from 0 to 1.
    Ties go to the language with more training text. Words in a script that no profile covers only lower the score.

    A text that is null or has no letters is 'und' with score 0 and no spans. If `profiles` is empty, every text is
    'und' with score 0. Rows are labelled independently, so duplicates are preserved and empty input returns no rows.
    """
    if not profiles.languages:
        profiles = LanguageProfiles(
            [UNDETERMINED],
            np.zeros((1, _SLOTS)),
            np.zeros((1, len(SCRIPT_RANGES)), bool),
        )
    broadcast_profiles = documents.sparkSession.sparkContext.broadcast(profiles)
    identify_udf = make_block_udf(
        lambda block: _identify_block(block, broadcast_profiles.value, switch_penalty),
        "language string, language_score double, language_spans array<struct<start: int, end: int, language: string>>",
        size=min(BLOCK_BYTES, 4 * BLOCK_BYTES // len(profiles.languages)),
    )
    return with_struct_fields(documents, identify_udf(text))
