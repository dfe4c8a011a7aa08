"""Vectorised tokenisation and span operations on blocks of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from merchflow.llm.blocks import group_values_by_row

WHITESPACE = b" \t\n\v\f\r"
# Every ASCII character that is neither a letter nor a digit.
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

SPANS_SCHEMA = "array<struct<start: int, end: int>>"


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words of a block, in text order. Text `i` has the words at `bounds[i]:bounds[i + 1]`."""

    vocabulary: pa.Array
    codes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def where(self, mask: np.ndarray) -> "Words":
        indices = np.flatnonzero(mask)
        bounds = np.searchsorted(indices, self.bounds)
        return Words(
            self.vocabulary,
            self.codes[indices],
            self.starts[indices],
            self.ends[indices],
            bounds,
        )


@dataclass(frozen=True)
class Texts:
    """Texts stored in one contiguous UTF-8 buffer. Text `i` is `content[offsets[i]:offsets[i + 1]]`."""

    content: bytes
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Texts":
        """Build from an Arrow array, treating nulls as empty strings."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, content = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(content[offsets[0] : offsets[-1]].to_pybytes(), offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def octets(self) -> np.ndarray:
        return np.frombuffer(self.content, np.uint8)

    def to_arrow(self) -> pa.Array:
        return pa.LargeStringArray.from_buffers(
            len(self), pa.py_buffer(self.offsets), pa.py_buffer(self.content)
        )

    def words(self, separators: bytes, lower: bool = True) -> Words:
        """Tokenise on runs of the ASCII `separators`, lowercasing ASCII letters by default."""
        in_word = np.frombuffer(
            self.content.translate(
                bytes(code not in separators for code in range(256))
            ),
            bool,
        )
        is_boundary = np.zeros(len(in_word) + 1, bool)
        is_boundary[1:-1] = in_word[1:] != in_word[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        is_word = in_word[boundaries[:-1]]
        starts = boundaries[:-1][is_word]
        ends = boundaries[1:][is_word]

        word_bytes = self.content.translate(
            bytes(range(256)).lower() if lower else None, separators
        )
        encoded = pc.dictionary_encode(
            Texts(word_bytes, sizes_to_offsets(ends - starts)).to_arrow()
        )
        text_bounds = np.searchsorted(starts, self.offsets)
        return Words(
            encoded.dictionary, encoded.indices.to_numpy(), starts, ends, text_bounds
        )

    def span_lists(
        self, starts: np.ndarray, ends: np.ndarray, **labels: pa.Array
    ) -> pa.ListArray:
        """Convert the block's sorted byte spans to one list per text, as code point offsets within that text."""
        row_ids = np.searchsorted(self.offsets, starts, side="right") - 1
        continuations = np.flatnonzero(self.octets & 0xC0 == 0x80)
        base, start, end = (
            pos - np.searchsorted(continuations, pos)
            for pos in (self.offsets[row_ids], starts, ends)
        )
        spans = pa.record_batch({"start": start - base, "end": end - base, **labels})
        return group_values_by_row(row_ids, len(self), spans.to_struct_array())

    def merged(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent byte spans within each text and return them sorted."""
        order = np.argsort(starts)
        starts = starts[order]
        max_ends = np.maximum.accumulate(ends[order])
        gaps = starts - np.append(-1, max_ends)[:-1]
        is_new_span = (gaps > 0) | ((gaps == 0) & np.isin(starts, self.offsets))
        return starts[is_new_span], max_ends[np.roll(is_new_span, -1)]

    def without(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Return the texts with the given byte spans removed. The spans must already be merged."""
        chunks = (
            self.content[start:end]
            for start, end in zip([0, *ends], [*starts, len(self.content)])
        )
        removed_bytes = sizes_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return Texts(b"".join(chunks), self.offsets - removed_bytes)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert sizes to cumulative start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_ranges(
    starts: np.ndarray, stops: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated values of all ranges and the range index of each value."""
    range_ids = np.repeat(np.arange(len(starts)), stops - starts)
    return (
        np.arange(len(range_ids))
        + (starts - sizes_to_offsets(stops - starts)[:-1])[range_ids],
        range_ids,
    )


def hash_words(vocabulary: pa.Array) -> np.ndarray:
    """Compute a 64-bit hash of each word that is deterministic across tasks."""
    words = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(vocabulary))


def extend_hash(prefix_hash: np.ndarray, item: np.ndarray) -> np.ndarray:
    """Mix one more item into each 64-bit sequence hash. The constants come from the SplitMix64 generator."""
    mixed = prefix_hash * np.uint64(0x9E3779B97F4A7C15) + item + np.uint64(1)
    for shift, factor in [(30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)]:
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))
