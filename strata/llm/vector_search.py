"""Nearest neighbours by inner product, found with a forest of random-projection trees.

A tree halves the vectors again and again: each level has a random direction, and each
node a border on it.  Vectors that lie close together mostly end in the same leaf, or in
one behind a border that runs close by.  A query therefore opens leaves of all trees in
the order of how far behind borders they lie, and is compared exactly with what they hold.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Sampled vectors with which the effort of a search is set.
PROBES = 256


@dataclass
class Forest:
    """Trees over vectors of one length; a leaf is named by its number among all leaves of all trees."""

    directions: np.ndarray  #: tree, level, component
    borders: np.ndarray  #: tree, node; the children of node i are 2i + 1 and 2i + 2
    cells: np.ndarray  #: the first cell of each leaf, and the end; crowded leaves have several cells
    rows: np.ndarray  #: about how many vectors each leaf holds
    opened: int = 1  #: leaves that a query opens

    @property
    def depth(self) -> int:
        return self.directions.shape[1]

    def leaves(self, vectors: np.ndarray) -> np.ndarray:
        """The leaf of each vector in each tree, as ``tree, vector``."""
        found = np.empty((len(self.directions), len(vectors)), np.int64)
        for tree, (directions, borders) in enumerate(zip(self.directions, self.borders, strict=True)):
            places = vectors @ directions.T
            node = np.zeros(len(vectors), np.int64)
            for level in range(self.depth):
                node = 2 * node + 1 + (places[:, level] > borders[node])
            found[tree] = node - (2**self.depth - 1) + tree * 2**self.depth
        return found

    def search(self, query: np.ndarray, least_rows: float) -> list[int]:
        """The leaves to open for ``query``, best first.

        One queue serves all trees.  It orders nodes by the squared distances to the
        borders crossed on the way to them.  ``least_rows`` vectors are reached at least.
        """
        places = self.directions @ query
        queue = [(0.0, tree, 0, 0) for tree in range(len(places))]
        found: list[int] = []
        rows = 0.0
        while queue and (len(found) < self.opened or rows < least_rows):
            cost, tree, level, node = heapq.heappop(queue)
            while level < self.depth:
                margin = places[tree, level] - self.borders[tree, node]
                near, far = (2, 1) if margin > 0 else (1, 2)
                heapq.heappush(queue, (cost + margin * margin, tree, level + 1, 2 * node + far))
                level, node = level + 1, 2 * node + near
            found.append(node - (2**self.depth - 1) + tree * 2**self.depth)
            rows += self.rows[found[-1]]
        return found


def fit_forest(
    sample: np.ndarray, n_rows: int, k: int, trees: int = 2, leaf_rows: int = 4096, recall: float = 0.95, seed: int = 0
) -> Forest:
    """A forest for ``n_rows`` vectors of which ``sample`` is a random part.

    Borders are medians of the sample.  Leaves have about ``leaf_rows`` vectors; one with
    more, as equal vectors can't be parted, is cut into cells of about that size.  The
    number of leaves that a query opens is the least with which sampled vectors find the
    share ``recall`` of their nearest ones in the sample, as many as match the ``k`` nearest of all.
    """
    random = np.random.default_rng(seed)
    depth = max(0, round(np.log2(max(1, n_rows / leaf_rows))))
    dimension = sample.shape[1]
    needed = trees * depth
    blocks = [np.linalg.qr(random.standard_normal((dimension, dimension)))[0] for _ in range(-(-needed // dimension))]
    directions = np.concatenate(blocks)[:needed].reshape(trees, depth, dimension) if needed else np.zeros((trees, 0, dimension))
    borders = np.zeros((trees, 2**depth - 1))
    for tree in range(trees):
        node = np.zeros(len(sample), np.int64)
        places = sample @ directions[tree].T
        for level in range(depth):
            first = 2**level - 1
            borders[tree, first : 2 * first + 1] = np.median(places[:, level])  # for nodes without a sample
            order = np.lexsort((places[:, level], node))
            nodes, starts, counts = np.unique(node[order], return_index=True, return_counts=True)
            borders[tree, nodes] = places[order[starts + (counts - 1) // 2], level]
            node = 2 * node + 1 + (places[:, level] > borders[tree, node])
    forest = Forest(directions, borders, np.zeros(0), np.zeros(trees * 2**depth))
    leaves = forest.leaves(sample)
    forest.rows = np.bincount(leaves.ravel(), minlength=trees * 2**depth) * (n_rows / max(1, len(sample)))
    forest.cells = np.concatenate([[0], np.cumsum(np.maximum(1, np.ceil(forest.rows / (2 * leaf_rows))))]).astype(np.int64)
    forest.opened = trees * 2**depth
    if depth:
        probes = np.arange(0, len(sample), max(1, len(sample) // PROBES))
        scores = sample[probes] @ sample.T
        scores[np.arange(len(probes)), probes] = -np.inf
        near = max(1, min(len(sample) - 1, round(k * len(sample) / n_rows)))
        nearest = np.argpartition(-scores, near - 1, axis=1)[:, :near]
        turn = np.empty((len(probes), trees * 2**depth), np.int64)
        for i, probe in enumerate(probes):
            turn[i, forest.search(sample[probe], np.inf)] = np.arange(trees * 2**depth)
        first = np.take_along_axis(turn[:, None, :], leaves.T[nearest], 2).min(2)
        forest.opened = int(np.quantile(first, recall, method="higher")) + 1
    return forest


def _vectors(column: pa.Array, dimension: int | None) -> tuple[np.ndarray, np.ndarray]:
    """The rows with a usable vector, and these vectors in double precision.

    Without ``dimension`` the vectors may have any one length, the most common in ``column``.
    """
    sizes = np.diff(column.offsets.to_numpy()) if len(column) else np.zeros(0, np.int64)
    sizes = np.where(column.is_valid().to_numpy(zero_copy_only=False), sizes, 0)
    if dimension is None:
        dimension = Counter(sizes[sizes > 0].tolist()).most_common(1)[0][0] if sizes.any() else 1
    rows = np.flatnonzero(sizes == dimension)
    values = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = values.reshape(len(rows), dimension)
    good = np.isfinite(vectors).all(1) & vectors.any(1)
    return rows[good], vectors[good]


def _places(batches: Iterator[pa.RecordBatch], forest: Forest, k: int) -> Iterator[pa.RecordBatch]:
    """Every vector once for each tree, and every query once for each cell that it opens."""
    dimension = forest.directions.shape[2]
    for batch in batches:
        rows, vectors = _vectors(batch.column("vector"), dimension)
        if not len(rows):
            continue
        ids = batch.column("id").take(pa.array(rows))
        leaves = forest.leaves(vectors)
        cells = np.diff(forest.cells)
        place = [forest.cells[leaf] + batch.column("deal").to_numpy()[rows] % cells[leaf] for leaf in leaves]
        who = [np.arange(len(rows))] * len(leaves)
        asked = np.flatnonzero(batch.column("is_query").take(pa.array(rows)).to_numpy(zero_copy_only=False))
        opened = [
            np.concatenate([np.arange(forest.cells[leaf], forest.cells[leaf + 1]) for leaf in forest.search(vectors[i], 2.0 * k)])
            for i in asked
        ]
        n_stored = len(leaves) * len(rows)
        who.append(np.repeat(asked, [len(o) for o in opened]))
        chosen = np.concatenate(who)
        stored = batch.column("vector").take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)
        for begin in range(0, len(chosen), 8192):
            part = chosen[begin : begin + 8192]
            yield pa.record_batch(
                [
                    pa.array(np.concatenate([*place, *opened])[begin : begin + 8192]),
                    pa.array(np.arange(begin, begin + len(part)) >= n_stored),
                    ids.take(pa.array(part)),
                    pa.array([row.tobytes() for row in stored[part]], pa.binary()),
                ],
                ["cell", "asks", "id", "vector"],
            )


def nearest_rows(queries: np.ndarray, vectors: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``query, vector, score`` of the ``k`` largest inner products of each query, ties to the earlier vector.

    ``own[i, j]`` marks vectors that query ``i`` doesn't take.  Scores are summed in one
    order for all pairs, so equal vectors have equal scores.
    """
    rough = queries @ vectors.T
    rough[own] = -np.inf
    if rough.shape[1] > k:
        limit = np.partition(rough, -k, axis=1)[:, -k]
    else:
        limit = np.full(len(rough), -np.inf)
    slack = 1e-12 * np.linalg.norm(queries, axis=1) * np.linalg.norm(vectors, axis=1).max(initial=0.0)
    query, vector = np.nonzero((rough >= (limit - slack)[:, None]) & ~own)
    score = (queries[query] * vectors[vector]).sum(1)
    order = np.lexsort((vector, -score, query))
    query, vector, score = query[order], vector[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return query[rank < k], vector[rank < k], score[rank < k]


def _compare(batches: Iterator[pa.RecordBatch], k: int, kind: np.dtype) -> Iterator[pa.RecordBatch]:
    """The best of each cell for each query that opens it; a cell's vectors arrive before its queries."""
    cell, held_ids, held = None, [], []
    ids = vectors = None
    for batch in batches:
        cells, asks = batch.column("cell").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
        numbers = batch.column("id").to_numpy()
        edges = np.flatnonzero((cells[1:] != cells[:-1]) | (asks[1:] != asks[:-1])) + 1
        for a, b in zip([0, *edges], [*edges, len(cells)], strict=True):
            if a == b:
                continue
            if cells[a] != cell:
                cell, held_ids, held, vectors = cells[a], [], [], None
            rows = np.frombuffer(b"".join(batch.column("vector").slice(a, b - a).to_pylist()), kind).reshape(b - a, -1)
            if not asks[a]:
                held_ids.append(numbers[a:b])
                held.append(rows)
                continue
            if not held:
                continue
            if vectors is None:
                ids, vectors = _distinct_enough(np.concatenate(held_ids), np.concatenate(held), k)
            for at in range(a, b, 1024):
                asking = numbers[at : min(b, at + 1024)]
                own = asking[:, None] == ids[None, :]
                query, found, score = nearest_rows(rows[at - a : at - a + 1024].astype(np.float64), vectors, own, k)
                ends = np.searchsorted(query, np.arange(len(asking) + 1)).astype(np.int32)
                best = pa.StructArray.from_arrays([pa.array(-score), pa.array(ids[found])], ["away", "vec_id"])
                yield pa.record_batch([pa.array(asking), pa.ListArray.from_arrays(pa.array(ends), best)], ["query_id", "best"])


def _distinct_enough(ids: np.ndarray, vectors: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The vectors in the order of their ids, in double precision.

    Of equal ones, those that ``k`` others and the query itself come before are never among the nearest.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], np.ascontiguousarray(vectors[order])
    _, which = np.unique(vectors.view(np.dtype((np.void, vectors.dtype.itemsize * vectors.shape[1]))).ravel(), return_inverse=True)
    by_class = np.argsort(which, kind="stable")
    ordered = which[by_class]
    earlier = np.empty(len(ids), np.int64)
    earlier[by_class] = np.arange(len(ids)) - np.searchsorted(ordered, ordered)
    return ids[earlier <= k], vectors[earlier <= k].astype(np.float64)


def nearest_neighbours(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 2,
    leaf_rows: int = 4096,
    recall: float = 0.95,
    sample_rows: int = 16384,
    seed: int = 0,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` vectors found with the largest inner product with each query.

    The rows for which ``is_query`` holds are searched against all other rows.

    1. A random sample of about ``sample_rows`` vectors, the only rows that leave the
       executors, sets the borders of the forest and how many leaves a query opens
       (``fit_forest``), so that about ``recall`` of the nearest are found.
    2. Every vector goes to its leaf in each tree and every query to the leaves it opens.
    3. A leaf is compared with its queries in blocks, and only the ``k`` best of each are kept.
    4. The best of all leaves are merged.  Ties go to the smaller id.

    A leaf that equal vectors crowd is cut into cells by a hash, so no task holds more than
    a bounded number.  Vectors that are missing, zero, of another length than most, or that
    hold missing or non-finite components take no part, nor do rows without an id.  A query
    is not compared with rows of its own id; rows repeating an id and vector count once.
    Tables of up to ``leaf_rows`` vectors are one leaf, for which the search is exact.
    """
    rows = vectors.select(
        F.col(id_col).cast("long").alias("id"),
        F.col(vector_col).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("is_query"),
        F.pmod(F.xxhash64(F.lit(seed), F.col(id_col)), F.lit(1 << 30)).alias("deal"),
    ).where(F.col("id").isNotNull() & F.col("vector").isNotNull())
    precision = "float" if rows.schema["vector"].dataType.elementType.typeName() == "float" else "double"
    rows = rows.withColumn("vector", F.col("vector").cast(f"array<{precision}>"))
    n_rows = rows.count()
    part = rows.where(F.col("deal") < (1 << 30) * min(1.0, sample_rows / max(1, n_rows))).select("vector").toArrow()
    _, sample = _vectors(part["vector"].combine_chunks(), None)
    if not len(sample):  # nothing to search
        return rows.where(F.lit(False)).select(
            F.col("id").alias("query_id"), F.lit(0).alias("rank"), F.col("id").alias("vec_id"), F.lit(0.0).alias("score")
        )
    forest = fit_forest(sample, n_rows, k, trees if n_rows > leaf_rows else 1, leaf_rows, recall, seed)
    kind = np.dtype("<f4" if precision == "float" else "<f8")
    best = (
        rows.mapInArrow(lambda batches: _places(batches, forest, k), "cell bigint, asks boolean, id bigint, vector binary")
        .repartition("cell")
        .sortWithinPartitions("cell", "asks")
        .mapInArrow(lambda batches: _compare(batches, k, kind), "query_id bigint, best array<struct<away: double, vec_id: bigint>>")
    )
    merged = best.groupBy("query_id").agg(
        F.slice(F.array_sort(F.array_distinct(F.flatten(F.collect_list("best")))), 1, k).alias("best")
    )
    return merged.select("query_id", F.posexplode("best").alias("place", "found")).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        F.col("found.vec_id").alias("vec_id"),
        (F.lit(0.0) - F.col("found.away")).alias("score"),
    )
