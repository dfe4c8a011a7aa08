"""Exact top-k maximum inner product search using dual-tree traversal of cover trees (Curtin and Ram, 2014).

Spark hash-partitions queries and data into blocks of bounded size and sends each pair of blocks to a task. The task
indexes both sides and traverses the two trees together. A node pair is pruned when its covering radii show that it
cannot reach the query node's lowest k-th score. Spark then merges the per-block top-k results for each query.
"""

import math
from collections import deque

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from merchflow.llm.blocks import ship_package
from merchflow.llm.words import expand_ranges

# Approximate number of vector components per block, e.g. 16,384 vectors of 64 dimensions.
BLOCK_COMPONENTS = 1 << 20
LEAF_SIZE = 128

_SCALE_BASE = 1.3
_QUERY_BATCH_SIZE = 256
_POINT_BATCH_SIZE = 2048


class CoverTree:
    """A cover tree, built top-down, whose leaves hold up to `leaf_size` points or any number of identical points.

    A node is a centre point with a covering radius. Its children cover its points at the next smaller scale, are
    separated by more than that scale, and include the node's own centre. Its points are `order[start:stop]`, and its
    children are the nodes in `range(first_child, end_child)`.
    """

    def __init__(self, points: np.ndarray, leaf_size: int = LEAF_SIZE):
        self.order, nodes = np.arange(len(points)), []
        queue = deque([(0, 0, len(points))])
        while queue:
            centre, start, stop = queue.popleft()
            members = self.order[start:stop]
            offsets = (points[members] - points[centre]).astype(float)
            sq_dists = np.einsum("ij,ij->i", offsets, offsets)
            first_child = len(nodes) + len(queue) + 1
            if len(members) > leaf_size and sq_dists.any():
                new_centres, assignments = self._net(offsets, sq_dists)
                boundaries = start + np.append(0, np.cumsum(np.bincount(assignments)))
                queue.extend(
                    zip([centre, *members[new_centres]], boundaries, boundaries[1:])
                )
                self.order[start:stop] = members[np.argsort(assignments, kind="stable")]
            nodes.append(
                (
                    centre,
                    math.sqrt(sq_dists.max()),
                    start,
                    stop,
                    first_child,
                    len(nodes) + len(queue) + 1,
                )
            )
        (
            centres,
            self.radius,
            self.start,
            self.stop,
            self.first_child,
            self.end_child,
        ) = map(np.array, zip(*nodes))
        self.centre = points[centres].astype(float)
        self.norm, self.is_leaf = (
            np.linalg.norm(self.centre, axis=1),
            self.first_child == self.end_child,
        )

    @staticmethod
    def _net(offsets: np.ndarray, sq_dists: np.ndarray) -> tuple[list[int], np.ndarray]:
        """Cover all points by farthest-point sampling. Return the new centres and each point's nearest centre."""
        new_centres = []
        assignments = np.zeros(len(offsets), int)
        min_sq_dists = sq_dists.copy()
        while (
            min_sq_dists[farthest := min_sq_dists.argmax()]
            > sq_dists.max() / _SCALE_BASE**2
        ):
            new_centres.append(farthest)
            new_sq_dists = (
                sq_dists + sq_dists[farthest] - 2 * (offsets @ offsets[farthest])
            )
            assignments[new_sq_dists < min_sq_dists] = len(new_centres)
            np.minimum(min_sq_dists, new_sq_dists, out=min_sq_dists)
        return new_centres, assignments

    def children(self, nodes: np.ndarray) -> np.ndarray:
        return expand_ranges(self.first_child[nodes], self.end_child[nodes])[0]

    def members(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the points under `nodes` and, for each point, the index of its node in `nodes`."""
        positions, node_indices = expand_ranges(self.start[nodes], self.stop[nodes])
        return self.order[positions], node_indices


class DualTreeSearch:
    """Find the top `k` `scores` and matching data `rows` for each query. Unfilled slots have a row index of -1.

    Ties are broken by lowest row index. `excluded_ranges` holds the range of rows that each query must not match.
    """

    def __init__(
        self,
        queries: np.ndarray,
        data: np.ndarray,
        excluded_ranges: np.ndarray,
        k: int,
        leaf_size: int = LEAF_SIZE,
    ):
        self._queries = queries
        self._data = data
        self._barred = excluded_ranges
        self._k = k
        self._asking = CoverTree(queries, leaf_size)
        self._held = CoverTree(data, leaf_size)
        # Identical points tie and are stored in row order within their leaf, so only the first few can reach the top k.
        truncated_stops = np.minimum(
            self._held.stop, self._held.start + k + np.diff(excluded_ranges).max()
        )
        self._held.stop = np.where(
            self._held.radius == 0, truncated_stops, self._held.stop
        )
        self._lowest = -np.inf if data.dtype.kind == "f" else -np.iinfo(np.int64).max
        self.scores = np.full((len(queries), k), self._lowest)
        self.rows = np.full((len(queries), k), -1)
        self.products = 0

        root = np.zeros(1, int)
        stack = [(root, root)]
        while stack:
            query_nodes, frontier = stack.pop()
            frontier = self._refine(query_nodes, frontier)
            if self._asking.is_leaf[query_nodes[0]]:
                self._scan(query_nodes, frontier)
            else:
                stack.extend(
                    (batch, frontier)
                    for batch in self._batches(self._asking.children(query_nodes))
                )

    def _batches(self, siblings: np.ndarray) -> list[np.ndarray]:
        """Put each internal query node in its own batch, and group leaves into batches sized for a matrix product."""
        leaves = siblings[self._asking.is_leaf[siblings]]
        batch_ids = (
            np.cumsum((self._asking.stop - self._asking.start)[leaves])
            // _QUERY_BATCH_SIZE
        )
        return [
            *siblings[~self._asking.is_leaf[siblings], None],
            *(leaves[batch_ids == batch_id] for batch_id in np.unique(batch_ids)),
        ]

    def _bounds(
        self, query_nodes: np.ndarray, data_nodes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """For each node pair, return a lower bound on scores with the data node's centre and an upper bound on all scores."""
        radius = self._asking.radius[query_nodes, None]
        norm = self._asking.norm[query_nodes, None]
        centre_scores = (
            self._asking.centre[query_nodes] @ self._held.centre[data_nodes].T
        )
        tolerance = (
            1e-9 * (norm + radius) * (self._held.norm + self._held.radius)[data_nodes]
        )
        margin = radius * self._held.norm[data_nodes] + tolerance
        return (
            centre_scores - margin,
            centre_scores + margin + (norm + radius) * self._held.radius[data_nodes],
        )

    def _refine(self, query_nodes: np.ndarray, frontier: np.ndarray) -> np.ndarray:
        """Prune data nodes and expand the rest down to the query node's scale, or to the leaves for query leaves."""
        scale = (
            -1
            if self._asking.is_leaf[query_nodes[0]]
            else self._asking.radius[query_nodes[0]]
        )
        min_candidates = (
            self._k + np.diff(self._barred[self._asking.members(query_nodes)[0]]).max()
        )
        while True:
            if len(frontier) > min_candidates:
                lower, upper = self._bounds(query_nodes, frontier)
                frontier = frontier[
                    (
                        upper
                        >= np.partition(lower, -min_candidates)[
                            :, -min_candidates, None
                        ]
                    ).any(axis=0)
                ]
            should_expand = ~self._held.is_leaf[frontier] & (
                self._held.radius[frontier] > scale
            )
            if not should_expand.any():
                return frontier
            frontier = np.append(
                frontier[~should_expand], self._held.children(frontier[should_expand])
            )

    def _scan(self, query_leaves: np.ndarray, data_leaves: np.ndarray) -> None:
        """Score leaf pairs in best-first order, pruning against each query leaf's lowest k-th score so far."""
        lower, upper = self._bounds(query_leaves, data_leaves)
        leaf_order = np.argsort((lower.max(axis=1, keepdims=True) - lower).min(axis=0))
        (queries, query_leaf), (rows, data_leaf) = self._asking.members(
            query_leaves
        ), self._held.members(data_leaves[leaf_order])
        query_leaf_starts = np.searchsorted(query_leaf, np.arange(len(query_leaves)))
        for start in range(0, len(rows), _POINT_BATCH_SIZE):
            batch = slice(start, start + _POINT_BATCH_SIZE)
            thresholds = np.minimum.reduceat(
                self.scores[queries, -1], query_leaf_starts
            )
            is_candidate = upper[:, leaf_order[data_leaf[batch]]] >= thresholds[:, None]
            active_queries = queries[is_candidate.any(axis=1)[query_leaf]]
            for offset in range(0, len(active_queries), 2 * _QUERY_BATCH_SIZE):
                self._compare(
                    active_queries[offset : offset + 2 * _QUERY_BATCH_SIZE],
                    rows[batch][is_candidate.any(axis=0)],
                )

    def _compare(self, queries: np.ndarray, rows: np.ndarray) -> None:
        """Score the given queries against the given data rows and merge the results into their running top k."""
        scores = self._queries[queries] @ self._data[rows].T
        self.products += scores.size
        is_excluded = (rows >= self._barred[queries, :1]) & (
            rows < self._barred[queries, 1:]
        )
        scores = np.hstack(
            [self.scores[queries], np.where(is_excluded, self._lowest, scores)]
        )
        rows = np.hstack([self.rows[queries], np.where(is_excluded, -1, rows)])

        query, column = np.nonzero(
            scores >= np.partition(scores, -self._k)[:, -self._k, None]
        )
        score = scores[query, column]
        row = rows[query, column]
        query_starts = np.searchsorted(query, np.arange(len(queries)))
        top_k = np.lexsort((row, -score, query))[
            query_starts[:, None] + np.arange(self._k)
        ]
        self.scores[queries], self.rows[queries] = score[top_k], row[top_k]


def _to_matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix


def _search_block(
    query_table: pa.Table, data_table: pa.Table, k: int, width: int, exclude_own: bool
) -> pa.Table:
    data_table = data_table.sort_by("id")
    queries, data = _to_matrix(query_table["vector"], width), _to_matrix(
        data_table["vector"], width
    )
    score_type = data.dtype
    if not (len(queries) and len(data)):
        return pa.table(
            {
                "query_id": query_table["id"][:0],
                "id": data_table["id"][:0],
                "score": np.empty(0, score_type),
            }
        )

    score_bound = math.prod(
        np.linalg.norm(matrix.astype(float), axis=1).max() for matrix in (queries, data)
    )
    if not score_bound < (np.inf if score_type.kind == "f" else 2.0**63):
        raise OverflowError(
            "The vectors are too long for their inner products to be represented."
        )
    if score_bound < 2.0**52:
        # Doubles represent integers in this range exactly and are much faster to multiply.
        queries, data = queries.astype(float), data.astype(float)

    sides = ("left", "right" if exclude_own else "left")
    excluded_ranges = np.stack(
        [
            np.searchsorted(
                data_table["id"].to_numpy(), query_table["id"].to_numpy(), side
            )
            for side in sides
        ],
        axis=1,
    )
    result = DualTreeSearch(queries, data, excluded_ranges, k)
    query, rank = np.nonzero(result.rows >= 0)
    ids = {
        "query_id": query_table["id"].take(query),
        "id": data_table["id"].take(result.rows[query, rank]),
    }
    return pa.table({**ids, "score": result.scores[query, rank].astype(score_type)})


def _is_finite(vector: Column) -> Column:
    return F.forall(
        vector, lambda component: F.abs(component.cast("double")) < math.inf
    )


def quantise(vector: Column | str, steps: int) -> Column:
    """Quantise each component to the integer floor(steps * x). Return null if any component is null or non-finite."""
    vector = F.col(vector) if isinstance(vector, str) else vector
    return F.when(
        _is_finite(vector),
        F.transform(
            vector, lambda component: F.floor(steps * component.cast("double"))
        ),
    )


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    key: str = "vec_id",
    vector: str = "embedding",
    exclude_own: bool = True,
    block_components: int = BLOCK_COMPONENTS,
) -> DataFrame:
    """Return each query's top `k` inner products as `query_id`, 1-based `rank`, the data row's `key`, and `score`.

    Keys must be integers, and ties are broken by smallest key. Scores are exact integers if both inputs have integer
    components. With `exclude_own`, a query never matches rows with its own key. A query returns fewer than `k` rows
    only if there are not enough candidates.

    Rows with a null key, a null vector, or a null or non-finite component are dropped. Shorter vectors are
    zero-padded. Duplicate rows count once, and different queries with the same key share one ranking. Other columns
    are not read, and the result is empty if either input is. Products that overflow a bigint fail the job.
    """
    ship_package(data.sparkSession)
    is_integral = all(
        isinstance(df.schema[vector].dataType.elementType, IntegralType)
        for df in (queries, data)
    )
    element_type = "bigint" if is_integral else "double"
    columns = F.col(key).cast("long").alias("id"), F.col(vector).cast(
        f"array<{element_type}>"
    ).alias("vector")
    valid_dfs = [
        df.select(*columns).dropna().where(_is_finite(F.col("vector")))
        for df in (queries, data)
    ]
    shapes = [df.agg(F.count("*"), F.max(F.size("vector"))).first() for df in valid_dfs]
    width = max(1, *(max_length or 0 for _, max_length in shapes))
    num_query_blocks, num_data_blocks = (
        max(1, math.ceil(num_rows * width / block_components)) for num_rows, _ in shapes
    )

    def assign_block_pairs(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        other_block_col: str,
        num_other_blocks: int,
    ) -> DataFrame:
        bucketed = df.distinct().withColumn(
            block_col, F.pmod(F.hash("id", "vector"), F.lit(num_blocks))
        )
        return bucketed.withColumn(
            other_block_col,
            F.explode(F.sequence(F.lit(0), F.lit(num_other_blocks - 1))),
        )

    grouped_queries = assign_block_pairs(
        valid_dfs[0], "query_block", num_query_blocks, "data_block", num_data_blocks
    ).groupBy("query_block", "data_block")
    grouped_data = assign_block_pairs(
        valid_dfs[1], "data_block", num_data_blocks, "query_block", num_query_blocks
    ).groupBy("query_block", "data_block")
    candidates = grouped_queries.cogroup(grouped_data).applyInArrow(
        lambda left, right: _search_block(left, right, k, width, exclude_own),
        f"query_id bigint, id bigint, score {element_type}",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return candidates.select(
        "query_id", rank.alias("rank"), F.col("id").alias(key), "score"
    ).where(F.col("rank") <= k)
