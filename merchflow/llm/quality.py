"""A k-nearest-neighbours document quality classifier based on latent semantic analysis (LSA).

Each text is a TF-IDF vector over hashed terms: words, word shapes, word lengths and recurrence distances. A truncated
SVD of the whole corpus defines the latent space. A bounded sample of labelled texts is embedded and broadcast, and
every document is compared with the full sample by exact cosine similarity, one block at a time.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import (
    make_block_udf,
    block_slices,
    ship_package,
    with_struct_fields,
)
from merchflow.llm.words import WHITESPACE, Texts, hash_words
from merchflow.storage.scratch import ScratchSpace

# The embeddings for a labelled sample of this size take 4 MB.
SAMPLE_SIZE = 8192
DIMENSIONS = 64
NEIGHBOURS = 15

_WORD_TERMS = 704
_SHAPE_TERMS = 256
_LENGTH_TERMS = 32
_RECURRENCE_TERMS = 32
_NUM_TERMS = _WORD_TERMS + _SHAPE_TERMS + _LENGTH_TERMS + _RECURRENCE_TERMS
_ROW_BYTES = 4 * _NUM_TERMS
_ROWS_PER_PRODUCT = 128

# Quantise unit vectors to this many steps so that their sums are exact regardless of partitioning.
_QUANTISATION_STEPS = 256

# Map uppercase letters to "A", digits to "0", and lowercase letters and non-ASCII bytes to "a".
_SHAPE_OF_BYTE = bytes.maketrans(
    bytes([*range(65, 91), *range(48, 58), *range(97, 123), *range(128, 256)]),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)


def _word_shapes(vocabulary: pa.Array) -> pa.Array:
    """Replace each character with its character class and collapse consecutive repeats: 'Hello!!' becomes 'Aa!'."""
    words = Texts.of(vocabulary)
    char_classes = np.frombuffer(words.content.translate(_SHAPE_OF_BYTE), np.uint8)
    is_run_start = char_classes != np.roll(char_classes, 1)
    is_run_start[words.offsets[:-1]] = True
    run_starts = np.flatnonzero(is_run_start)
    return Texts(
        char_classes[run_starts].tobytes(), np.searchsorted(run_starts, words.offsets)
    ).to_arrow()


def _recurrence_buckets(codes: np.ndarray, doc_indices: np.ndarray) -> np.ndarray:
    """Return the bit length of each word's distance to its previous occurrence in the same text, or 0 if it has none."""
    sorted_codes, positions = np.divmod(
        np.sort(codes.astype(np.int64) << 32 | np.arange(len(codes))), 1 << 32
    )
    repeats = np.flatnonzero(
        (sorted_codes[1:] == sorted_codes[:-1])
        & (doc_indices[positions[1:]] == doc_indices[positions[:-1]])
    )
    buckets = np.zeros(len(codes), np.int64)
    buckets[positions[repeats + 1]] = np.frexp(
        positions[repeats + 1] - positions[repeats]
    )[1]
    return buckets


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the document-term count matrix."""
    words = Texts.of(texts).words(WHITESPACE, lower=False)
    shapes = pc.dictionary_encode(_word_shapes(words.vocabulary))
    doc_indices = words.owners

    def count_terms(terms: np.ndarray, size: int) -> np.ndarray:
        return np.bincount(
            doc_indices * size + terms.astype(np.int64), minlength=len(texts) * size
        ).reshape(-1, size)

    word_features = [
        (hash_words(pc.ascii_lower(words.vocabulary)) % _WORD_TERMS, _WORD_TERMS),
        (
            (hash_words(shapes.dictionary) % _SHAPE_TERMS)[shapes.indices.to_numpy()],
            _SHAPE_TERMS,
        ),
        (
            np.minimum(
                pc.binary_length(words.vocabulary).to_numpy(), _LENGTH_TERMS - 1
            ),
            _LENGTH_TERMS,
        ),
    ]
    recurrences = count_terms(
        _recurrence_buckets(words.codes, doc_indices), _RECURRENCE_TERMS
    )
    return np.hstack(
        [
            *(count_terms(terms[words.codes], size) for terms, size in word_features),
            recurrences,
        ],
        dtype=np.float32,
    )


def _normalise_rows(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)


def _embed(texts: pa.Array, projection: np.ndarray) -> np.ndarray:
    return _normalise_rows(np.sqrt(term_counts(texts)) @ projection)


def _decode_matrix(rows: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(Texts.of(rows).content).reshape(len(rows), width)


def _to_term_batch(sums: np.ndarray) -> pa.RecordBatch:
    terms = np.flatnonzero(sums[:, -1])
    return pa.record_batch(
        {
            "term": terms,
            "sums": pa.array(map(np.ndarray.tobytes, sums[terms]), pa.binary()),
        }
    )


def _compute_partial_gram(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield a partition's Gram matrix, one row per term, with the term's document frequency as the last element."""
    sums = np.zeros((_NUM_TERMS, _NUM_TERMS + 1))
    for texts in (batch["text"] for batch in batches):
        for block_slice in block_slices(texts, row_bytes=_ROW_BYTES):
            counts = term_counts(texts[block_slice])
            vectors = np.rint(
                _QUANTISATION_STEPS * _normalise_rows(np.sqrt(counts, dtype=float))
            )
            sums[:, :-1] += vectors.T @ vectors
            sums[:, -1] += np.count_nonzero(counts, axis=0)
    yield _to_term_batch(sums)


def _merge_partial_grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums = np.zeros((_NUM_TERMS, _NUM_TERMS + 1))
    for batch in batches:
        np.add.at(
            sums,
            batch["term"].to_numpy(),
            _decode_matrix(batch["sums"], _NUM_TERMS + 1),
        )
    yield _to_term_batch(sums)


def fit_latent_projection(
    documents: DataFrame, text: str = "text", dimensions: int = DIMENSIONS
) -> np.ndarray:
    """Fit the matrix that projects square-rooted term counts into the latent space, in one pass over the documents.

    The singular vectors come from the term Gram matrix, which is summed across tasks and has a fixed size of 8 MB.
    """
    ship_package(documents.sparkSession)
    partial_grams = documents.select(F.col(text).alias("text")).mapInArrow(
        _compute_partial_gram, "term bigint, sums binary"
    )
    totals = (
        partial_grams.repartition("term")
        .mapInArrow(_merge_partial_grams, partial_grams.schema)
        .toArrow()
    )
    sums = np.zeros((_NUM_TERMS, _NUM_TERMS + 1))
    sums[totals["term"].to_numpy()] = _decode_matrix(
        totals["sums"].combine_chunks(), _NUM_TERMS + 1
    )

    idf = 1 + np.log((1 + sums[:, -1:].max()) / (1 + sums[:, -1:]))
    eigenvalues, eigenvectors = np.linalg.eigh(idf * sums[:, :-1] * idf.T)
    return idf * eigenvectors[:, eigenvalues > 1e-9 * eigenvalues[-1]][:, -dimensions:]


@dataclass(frozen=True)
class QualityModel:
    """The projection from terms into the latent space, plus the training sample's unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, vectors: np.ndarray, neighbours: int) -> np.ndarray:
        """Return the cosine-weighted mean label of each vector's nearest neighbours, including ties for last place."""
        prior = (self.labels.sum() + 0.5) / (len(self.labels) + 1)
        if not len(self.labels):
            return np.full(len(vectors), prior)
        similarities = vectors @ self.vectors.T
        kth = -min(neighbours, len(self.labels))
        threshold = np.maximum(
            np.partition(similarities, kth, axis=1)[:, kth] - 1e-9, 1e-9
        )
        row, neighbour = np.nonzero(similarities >= threshold[:, None])
        total_weight, weighted_sum = (
            np.bincount(row, similarities[row, neighbour] * factor, len(vectors))
            for factor in (1, self.labels[neighbour])
        )
        return np.divide(
            weighted_sum,
            total_weight,
            out=np.full(len(vectors), prior),
            where=total_weight > 0,
        )


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    sample_size: int = SAMPLE_SIZE,
    dimensions: int = DIMENSIONS,
) -> QualityModel:
    """Fit the latent space on all documents and embed up to `sample_size` labelled ones, sampled by key hash.

    Only labels of 0 or 1 with a non-null key are used. Conflicting labels for a key are averaged, and a key with
    multiple texts contributes only one. Labels with no matching document, or whose text has no words, are ignored.
    """
    non_null_labels = labels.select(
        F.col(key).alias("key"), F.col(label).cast("double").alias("label")
    ).dropna()
    mean_labels = (
        non_null_labels.where(F.col("label").isin(0, 1))
        .distinct()
        .groupBy("key")
        .agg(F.avg("label").alias("label"))
    )
    projection = fit_latent_projection(documents, text, dimensions)
    embed_udf = make_block_udf(
        lambda block: {"vector": [row.tobytes() for row in _embed(block, projection)]},
        "vector binary",
        row_bytes=_ROW_BYTES,
    )

    with ScratchSpace(documents.sparkSession) as scratch:
        sampled_labels = scratch.keep(
            mean_labels.orderBy(F.xxhash64("key"), "key").limit(sample_size)
        )
        texts = documents.select(
            F.col(key).alias("key"), F.col(text).alias("text")
        ).join(F.broadcast(sampled_labels), "key")
        embedded = with_struct_fields(texts, embed_udf("text")).groupBy("key", "label")
        sample = embedded.agg(F.max("vector").alias("vector")).toArrow().sort_by("key")
    vectors = _decode_matrix(sample["vector"].combine_chunks(), projection.shape[1])
    has_words = vectors.any(axis=1)
    return QualityModel(
        projection, vectors[has_words], sample["label"].to_numpy()[has_words]
    )


def score_quality(
    rows: DataFrame,
    model: QualityModel,
    text: str = "text",
    neighbours: int = NEIGHBOURS,
) -> DataFrame:
    """Add a document-level `quality_score` between 0 and 1, overwriting any existing column with that name.

    All neighbours tied for last place are included. A text that is null, has no words or is not similar to any
    labelled text gets the sample's smoothed mean label (0.5 for an empty sample). Rows are scored independently, so
    duplicates are preserved and empty input returns an empty DataFrame.
    """
    broadcast_model = rows.sparkSession.sparkContext.broadcast(model)

    def score_block(block: pa.Array) -> dict[str, np.ndarray]:
        vectors = _embed(block, broadcast_model.value.projection)
        chunks = np.split(
            vectors, range(_ROWS_PER_PRODUCT, len(block), _ROWS_PER_PRODUCT)
        )
        return {
            "quality_score": np.concatenate(
                [broadcast_model.value.vote(chunk, neighbours) for chunk in chunks]
            )
        }

    return with_struct_fields(
        rows,
        make_block_udf(score_block, "quality_score double", row_bytes=_ROW_BYTES)(text),
    )
