"""Approximate nearest neighbours by collision counting.

Vectors are normalised, so the largest cosine is the smallest distance.  Each of
``projections`` random directions gives every vector one number, and each block of
vectors keeps these numbers in sorted arrays.  A query opens a window around its own
number in every array and counts in how many windows a vector lies.  Vectors that collide
often enough are verified by their exact cosine in double precision.  The windows widen
by a constant factor (virtual rehashing: no second index is needed) until the block's
k-th best verified distance lies within the radius for which the windows are wide enough,
or all vectors are verified.

Spark deals vectors and queries into blocks of bounded size; each pair of a vector block
and a query block is one group, and its k best are merged per query.  Every vector is
indexed, and a query sees every block.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Directions, share of them in which a true neighbour has to collide, and growth of the windows.
PROJECTIONS, THRESHOLD, GROWTH = 64, 0.75, 1.3
#: Half a window's width per unit of distance, and the first radius.
WIDTH, FIRST_RADIUS = 1.2, 0.59
#: Rows of a block of vectors and of queries, about.
BLOCK_VECTORS, BLOCK_QUERIES = 8192, 512


class CollisionIndex:
    """Sorted projections of one block of unit vectors."""

    def __init__(self, vectors: np.ndarray, seed: int = 7):
        self.vectors = vectors
        self.directions = np.random.default_rng(seed).standard_normal((vectors.shape[1], PROJECTIONS))
        values = vectors @ self.directions
        self.order = np.argsort(values, axis=0).T.copy()
        self.sorted = np.take_along_axis(values.T, self.order, axis=1)

    def search(self, query: np.ndarray, k: int, skip: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of verified vectors, which hold the k nearest found; ``skip`` is left out."""
        size = len(self.vectors)
        centre = query @ self.directions
        counts = np.zeros(size, np.int64)
        low = np.array([s.searchsorted(c) for s, c in zip(self.sorted, centre, strict=True)])
        high, need = low.copy(), math.ceil(THRESHOLD * PROJECTIONS)
        cosines = np.full(size, -np.inf)
        verified = np.zeros(size, bool)
        if skip >= 0:
            verified[skip] = True
        radius = FIRST_RADIUS
        while not verified.all():
            half = WIDTH * radius
            entered = []
            for j, (own, order) in enumerate(zip(self.sorted, self.order, strict=True)):
                to_low, to_high = own.searchsorted((centre[j] - half, centre[j] + half))
                entered += [order[to_low : low[j]], order[high[j] : to_high]]
                low[j], high[j] = min(low[j], to_low), max(high[j], to_high)
            counts += np.bincount(np.concatenate(entered), minlength=size)
            fresh = np.flatnonzero((counts >= need) & ~verified)
            cosines[fresh] = self.vectors[fresh] @ query
            verified[fresh] = True
            if verified.sum() - (skip >= 0) >= k and np.partition(cosines, -k)[-k] >= 1 - radius * radius / 2:
                break
            radius *= GROWTH
        found = np.flatnonzero(np.isfinite(cosines))
        return found, cosines[found]


def _unit(column: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    """Vectors in double precision, original and normalised; scaled first, so that no norm overflows."""
    own = np.array(column.tolist(), np.float64)
    scaled = own / np.abs(own).max(axis=1, keepdims=True)
    return own, scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _cosines(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.clip((a * b).sum(axis=-1), -1.0, 1.0)


def _search_block(k: int):
    def run(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        out: dict[str, list] = {"query_id": [], "vec_id": [], "score": []}
        if len(vectors) and len(queries):
            for width, own in vectors.groupby(vectors["vector"].map(len)):
                ids = own["id"].to_numpy()
                index = CollisionIndex(_unit(own["vector"])[1])
                same = queries[queries["vector"].map(len) == width]
                for query_id, query in zip(same["id"], _unit(same["vector"])[1] if len(same) else (), strict=True):
                    where = np.flatnonzero(ids == query_id)
                    found, _ = index.search(query, k + max(0, len(where) - 1), int(where[0]) if len(where) else -1)
                    found = found[ids[found] != query_id]
                    scores = _cosines(index.vectors[found], query)
                    best = np.lexsort((ids[found], -scores))[:k]
                    out["query_id"] += [query_id] * len(best)
                    out["vec_id"] += ids[found][best].tolist()
                    out["score"] += scores[best].tolist()
        return pd.DataFrame(out).astype({"query_id": "int64", "vec_id": "int64", "score": "float64"})

    return run


def usable_vectors(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` of the rows that can take part.

    Left out are null keys, and vectors that are null, empty, zero, or hold a null or a
    non-finite component.
    """
    rows = vectors.select(F.col(key).cast("bigint").alias("id"), F.col(vector).alias("vector"))
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & ~F.coalesce(F.exists("vector", bad), F.lit(True)) & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest found per query: ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the cosine.

    ``is_query`` is a condition on ``id``, the key.  A row is never its own neighbour, and
    only vectors of the query's length are candidates.  Ties go to the smaller key; rows that repeat a key
    count once, with the smallest of their vectors.  A query with fewer than ``k`` candidates gets them all.
    """
    rows = usable_vectors(vectors, key, vector).groupBy("id").agg(F.min("vector").alias("vector"))
    total, queries = rows.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, query_blocks = max(1, math.ceil(total / BLOCK_VECTORS)), max(1, math.ceil(queries / BLOCK_QUERIES))
    deal = lambda n, seed: F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    data = rows.select("id", "vector", deal(blocks, 1).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where(is_query).select("id", "vector", every(blocks).alias("block"), deal(query_blocks, 2).alias("query_block"))
    groups = data.groupBy("block", "query_block").cogroup(asked.groupBy("block", "query_block"))
    found = groups.applyInPandas(_search_block(k), "query_id bigint, vec_id bigint, score double")
    best = found.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct((-F.col("score")).alias("distance"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select("query_id", (F.col("place") + 1).alias("rank"), F.col("hit.vec_id").alias("vec_id"), (-F.col("hit.distance")).alias("score"))
