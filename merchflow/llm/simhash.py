"""Near-duplicate clustering with SimHash, using a range join on per-segment popcounts.

Each fingerprint is embedded as a point with one axis per segment, whose coordinate is the segment's popcount. The
Manhattan distance between two points is a lower bound on the Hamming distance between their fingerprints, so a range
join on the points finds every matching pair. Candidate pairs are then verified against the fingerprints.

The range join uses unit grids. In high dimensions a cell has too many neighbours to probe, but points within
distance `d` differ on at most `d` axes. The axes are therefore split into groups, with one grid for each way to
exclude `d` groups, so any two such points share a cell in at least one grid.

More groups produce finer cells and more grids, which affects performance but not the result. The group count scales
with the number of distinct fingerprints to keep the expected cell size to a few hundred at most: 7 groups (35 grids)
up to 200 million, 8 (70) at a billion, and 10 (210) at 40 billion.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from merchflow.llm.blocks import make_block_udf, ship_package, unique_column_name
from merchflow.operators.components import connected_components
from merchflow.operators.joins import lookup_join
from merchflow.storage.scratch import ScratchSpace, materialise

SHINGLE_WORDS = 4

_HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 1 << 15
_TILE_COLUMNS = ("grid", "cell", "low_strip", "high_strip")

# Assumed cost of shuffling and sorting one point, measured in pairwise comparisons.
_SHUFFLE_COST = 256


@dataclass(frozen=True)
class RangeJoin:
    """Range join settings. `max_distance` is the inclusive Hamming threshold; the rest only affect performance."""

    max_distance: int = 4
    segment_bits: int = 2
    axis_groups: int = 7
    strip_points: int = 2048

    def __post_init__(self) -> None:
        if self.segment_bits not in (2, 4, 8, 16):
            raise ValueError("A segment has 2, 4, 8 or 16 bits.")
        if not 0 <= self.max_distance < self.axis_groups <= 64 // self.segment_bits:
            raise ValueError(
                "There must be more groups than differing bits, and no more than segments."
            )

    def fitted_to(self, num_points: int) -> "RangeJoin":
        """Return a copy with `axis_groups` raised as needed to minimise cost for `num_points` random fingerprints."""
        num_segments = 64 // self.segment_bits
        collision_prob = (
            math.comb(2 * self.segment_bits, self.segment_bits) / 4**self.segment_bits
        )

        def estimate_cost(num_groups: int) -> float:
            points_per_cell = num_points * collision_prob ** (
                num_segments * (1 - self.max_distance / num_groups)
            )
            return math.comb(num_groups, self.max_distance) * (
                _SHUFFLE_COST + points_per_cell
            )

        return replace(
            self,
            axis_groups=min(
                range(self.axis_groups, num_segments + 1), key=estimate_cost
            ),
        )

    def grids(self) -> list[int]:
        """Return one bit mask per grid, selecting that grid's axes."""
        segment_masks = [
            ((1 << self.segment_bits) - 1) << shift
            for shift in range(0, 64, self.segment_bits)
        ]
        group_masks = [
            sum(segment_masks[group :: self.axis_groups])
            for group in range(self.axis_groups)
        ]
        grid_masks = map(
            sum, combinations(group_masks, self.axis_groups - self.max_distance)
        )
        return np.fromiter(grid_masks, np.uint64).astype(np.int64).tolist()


def _fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_digest, shingles, repeat(_HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while digests := b"".join(islice(hashes, _SHINGLE_BATCH_SIZE)):
        bits = np.unpackbits(np.frombuffer(digests, np.uint8)).reshape(-1, 64)
        bit_counts = bit_counts + bits.sum(axis=0, dtype=np.uint16)
        num_shingles = num_shingles + len(bits)
    return np.packbits(2 * bit_counts > num_shingles).tobytes()


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A bit is set if it is set in more than half of the XXH64 hashes of the word shingles. Text is ASCII-lowercased
    and split on whitespace. Text shorter than `shingle_words` forms one shingle; null or blank text hashes to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> dict[str, np.ndarray]:
        digests = (
            _fingerprint(text.as_py() or b"", shingle_words)
            for text in texts.cast(pa.large_binary())
        )
        return {"fingerprint": np.frombuffer(b"".join(digests), ">i8").astype(np.int64)}

    return make_block_udf(compute_fingerprints, "fingerprint bigint")(text)[
        "fingerprint"
    ]


def _popcount_embedding(fingerprint: Column, segment_bits: int) -> Column:
    """Replace each segment with its unary popcount, so the popcount of an XOR gives the Manhattan distance."""
    point = F.lit(0).cast("long")
    for shift in range(0, 64, segment_bits):
        popcount = F.bit_count(
            F.shiftrightunsigned(fingerprint, shift).bitwiseAND((1 << segment_bits) - 1)
        )
        point = point.bitwiseOR(
            F.shiftleft(
                F.call_function("shiftleft", F.lit(1).cast("long"), popcount) - 1, shift
            )
        )
    return point


def _assign_tiles(cells: DataFrame, skewed_cells: DataFrame) -> DataFrame:
    """Hash each skewed cell's points into strips, with one tile per pair of strips. Other cells get one tile each."""
    num_strips = F.coalesce("strips", F.lit(1))
    strip = F.pmod(F.hash("fingerprint"), num_strips) + 1
    all_strips = F.sequence(F.lit(1), num_strips)
    paired = lookup_join(cells, skewed_cells, ["grid", "cell"], "left").withColumn(
        "other", F.explode(all_strips)
    )
    tiled = paired.withColumns(
        {"low_strip": F.least(strip, "other"), "high_strip": F.greatest(strip, "other")}
    )
    return tiled.where((F.col("other") != strip) | (num_strips == 1)).select(
        *_TILE_COLUMNS, "point", "fingerprint"
    )


def _union_trees(root: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run vectorised union-find on the `left` and `right` index pairs, with full path compression."""
    while (root[left] != root[right]).any():
        np.minimum.at(
            root,
            np.maximum(root[left], root[right]),
            np.minimum(root[left], root[right]),
        )
        while (root[root] != root).any():
            root = root[root]
    return root


def _find_spanning_edges(
    batch: pa.RecordBatch, tile_ids: np.ndarray, distance: int
) -> pa.RecordBatch:
    """Return a spanning forest of the verified pairs, at most one edge per point. Tiles must be complete and sorted."""
    point, fingerprint = (
        batch[name].to_numpy().view(np.uint64) for name in ("point", "fingerprint")
    )
    tile_end = np.searchsorted(tile_ids, tile_ids, side="right")
    left = np.arange(len(tile_ids))
    root = np.arange(len(tile_ids))
    gap = 1
    while len(left := left[left + gap < tile_end[left]]):
        candidates = left[np.bitwise_count(point[left] ^ point[left + gap]) <= distance]
        matches = candidates[
            np.bitwise_count(fingerprint[candidates] ^ fingerprint[candidates + gap])
            <= distance
        ]
        root = _union_trees(root, matches, matches + gap)
        gap = gap + 1
    children = np.flatnonzero(root != np.arange(len(root)))
    return pa.record_batch(
        {
            "a": batch["fingerprint"].take(root[children]),
            "b": batch["fingerprint"].take(children),
        }
    )


def _join_tiles(
    batches: Iterator[pa.RecordBatch], distance: int
) -> Iterator[pa.RecordBatch]:
    """Self-join the tiles of a sorted partition, buffering each batch's last tile as it may continue in the next."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        tile_ids = np.append(
            0,
            np.cumsum(
                np.any(
                    [np.diff(rows[c].to_numpy()) != 0 for c in _TILE_COLUMNS], axis=0
                )
            ),
        )
        last_tile_start = int(np.searchsorted(tile_ids, tile_ids[-1]))
        yield _find_spanning_edges(
            rows[:last_tile_start], tile_ids[:last_tile_start], distance
        )
        pending = [rows[last_tile_start:]]
    for rows in pending:
        yield _find_spanning_edges(rows, np.zeros(len(rows)), distance)


def find_fingerprint_components(
    fingerprints: DataFrame, join: RangeJoin = RangeJoin()
) -> DataFrame:
    """Return each distinct `fingerprint` that matches another, with its connected `component` label.

    Identical fingerprints count as one point. Cells larger than `strip_points` are tiled across tasks, and each tile
    emits a spanning forest instead of all pairs. This preserves connectivity without collecting a cluster in one task.
    """
    ship_package(fingerprints.sparkSession)
    with ScratchSpace(fingerprints.sparkSession) as scratch:
        point = _popcount_embedding(F.col("fingerprint"), join.segment_bits).alias(
            "point"
        )
        points, count = scratch.keep_counting(
            fingerprints.select("fingerprint").dropna().distinct().select("*", point)
        )
        grid_masks = F.lit(join.fitted_to(count).grids()).cast("array<bigint>")
        cells = points.select("*", F.posexplode(grid_masks).alias("grid", "axes"))
        cells = cells.withColumn("cell", F.col("point").bitwiseAND(F.col("axes"))).drop(
            "axes"
        )

        num_strips = (
            F.ceil(F.count("*") / join.strip_points).cast("int").alias("strips")
        )
        skewed = scratch.keep(
            cells.groupBy("grid", "cell").agg(num_strips).where("strips > 1")
        )
        tiles = (
            _assign_tiles(cells, skewed)
            .repartition(*_TILE_COLUMNS)
            .sortWithinPartitions(*_TILE_COLUMNS, "fingerprint")
        )
        edges = tiles.mapInArrow(
            partial(_join_tiles, distance=join.max_distance), "a bigint, b bigint"
        )
        return connected_components(edges.distinct()).withColumnRenamed(
            "node", "fingerprint"
        )


def cluster_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    join: RangeJoin = RangeJoin(),
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `component_id`, the smallest key in its connected component.

    Null and blank texts share fingerprint 0 and are matched normally. Rows with a null key are clustered but never
    supply the cluster's ID. Duplicate rows are preserved, other columns are not read, and empty input returns no rows.
    """
    hashed = materialise(
        documents.select(
            F.col(key).alias("key"), simhash(text, shingle_words).alias("fingerprint")
        )
    )
    joined = lookup_join(
        hashed, find_fingerprint_components(hashed, join), ["fingerprint"], "left"
    )
    members = joined.withColumn("component", F.coalesce("component", "fingerprint"))
    clusters = members.groupBy("component").agg(
        F.min("key").alias("component_id"), F.count("*").alias("size")
    )
    result = lookup_join(
        members,
        materialise(clusters.where("size > 1").drop("size")),
        ["component"],
        "left",
    )
    return result.select(
        F.col("key").alias(key),
        "fingerprint",
        F.coalesce("component_id", "key").alias("component_id"),
    )


def drop_near_duplicates(
    documents: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    join: RangeJoin = RangeJoin(),
) -> DataFrame:
    """Keep the row with the smallest key (nulls last) in each near-duplicate cluster, preserving all columns.

    Ties on the key are broken by a hash of the text. Rows with the same key and text are deduplicated.
    """
    id_col = unique_column_name(documents, "handle")
    id_fields = (
        F.col(key).isNull().alias("unnamed"),
        F.col(key).alias("key"),
        F.xxhash64(text).alias("version"),
    )
    keyed = documents.withColumn(id_col, F.struct(*id_fields))
    clusters = cluster_near_duplicates(keyed, id_col, text, shingle_words, join)
    canonical_counts = clusters.groupBy(id_col).agg(
        F.count_if(F.col(id_col) == F.col("component_id")).alias("leading")
    )
    duplicates = materialise(canonical_counts.where("leading != 1"))

    deduped = lookup_join(keyed, duplicates.select(id_col), [id_col], "left_anti")
    tied_ids = duplicates.where("leading > 1").select(id_col)
    if not tied_ids.isEmpty():
        deduped = deduped.unionByName(
            lookup_join(keyed, tied_ids, [id_col], "left_semi").dropDuplicates([id_col])
        )
    return deduped.drop(id_col)
