"""Ranked lexical search of a set of items against all documents.

Scores weigh how often a document holds an item's terms against its length and the terms' rarity,
in whole numbers.  A document's score depends only on the counts of the terms that items use and on
its length measure ``m``.  So each document is reduced to this bag, documents with equal bags form
one class, and each class is scored once:

1. Count the items' terms in every whole text; one pass gives bags, lengths and document counts.
2. Group equal bags by their hash and compare them in full.  A class keeps its first ``k`` keys, as
   no item can list more of them.
3. Score blocks of classes against all items by matrix products.  Each task keeps the ``k`` best
   classes per item, so what is shuffled doesn't grow with the documents.
4. Expand the best classes into their documents in order of their keys.

Items are taken in blocks of bounded size, each searched against all documents.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from encore.llm.common import byte_texts, slices
from encore.runtime import write_table

#: Influence of a document's length, in percent, and how soon repeats of a term stop to count.
LENGTH_PERCENT, SATURATION = 75, 8
#: Characters of items that are searched at once, about, and items per matrix.
BLOCK_CHARS, MATRIX_ITEMS = 1 << 20, 64
#: Words of an item up to which double precision holds every score exactly.
_EXACT_WORDS = 100_000

#: Digits, letters and all bytes of other characters belong to terms; A-Z turn to lower case.
_TERM_BYTES = bytes(b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else b + 32 if 65 <= b <= 90 else 32 for b in range(256))


def terms(text: bytes) -> list[bytes]:
    return text.translate(_TERM_BYTES).split()


def count_terms(docs: DataFrame, vocabulary: dict[bytes, int], key: str, text: str) -> DataFrame:
    """Per row: ``key``, ``n`` (all terms), and ``terms`` with their ``counts`` for those in the vocabulary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sizes, bags = [], []
            for words in map(terms, byte_texts(part.column(1))):
                sizes.append(len(words))
                bags.append(sorted((vocabulary[w], c) for w, c in Counter(words).items() if w in vocabulary))
            kinds = pa.list_(pa.int32())
            columns = [part.column(0), pa.array(sizes, pa.int64()), pa.array([[t for t, _ in b] for b in bags], kinds), pa.array([[c for _, c in b] for b in bags], kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["key", "n", "terms", "counts"])

    return docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text")).mapInArrow(run, "key bigint, n bigint, terms array<int>, counts array<int>")


def equal_bags(bags: DataFrame, k: int) -> DataFrame:
    """Classes of documents with equal ``terms``, ``counts`` and ``m``, with the first ``k`` of their keys."""
    same = ["hash", "terms", "counts", "m"]
    hashed = bags.where("size(terms) > 0").select(F.xxhash64("terms", "counts", "m").alias("hash"), "terms", "counts", "m", "key")
    first = hashed.withColumn("place", F.row_number().over(Window.partitionBy(*same).orderBy("key"))).where(F.col("place") <= k)
    keys = F.transform(F.sort_array(F.collect_list(F.struct("key"))), lambda x: x["key"])  # keeps null keys
    return first.groupBy(*same).agg(keys.alias("keys")).select(F.monotonically_increasing_id().alias("class"), "terms", "counts", "m", "keys")


class _Matrix:
    """Weights of the terms of some items: one row per term that they use, one column per item."""

    def __init__(self, bags: list[dict[int, int]], weights: np.ndarray):
        self.terms = np.array(sorted({t for b in bags for t in b}), np.int64)
        kind = np.float64 if max(sum(b.values()) for b in bags) <= _EXACT_WORDS else np.int64
        self.values = np.zeros((len(self.terms), len(bags)), kind)
        for i, bag in enumerate(bags):
            self.values[np.searchsorted(self.terms, list(bag)), i] = [weights[t] * c for t, c in bag.items()]

    def scores(self, size: int, row: np.ndarray, term: np.ndarray, impact: np.ndarray) -> np.ndarray:
        place = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
        used = self.terms[place] == term
        bags = np.zeros((size, len(self.terms)), self.values.dtype)
        bags[row[used], place[used]] = impact[used]
        return (bags @ self.values).astype(np.int64)


def best_classes(classes: DataFrame, items: list[tuple[int | None, dict[int, int]]], weights: np.ndarray, k: int) -> DataFrame:
    """Per task and item the ``k`` best classes: ``item``, ``class``, ``first`` (its first key) and ``score``."""
    used = [(i, bag) for i, bag in items if bag]
    groups = [used[i : i + MATRIX_ITEMS] for i in range(0, len(used), MATRIX_ITEMS)]
    matrices = [_Matrix([bag for _, bag in g], weights) for g in groups]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.zeros((3, 0, len(g)), np.int64) for g in groups]  # score, first key and class by rank and item
        for part in slices(batches):
            number, m, first = (part.column(name).to_numpy() for name in ("class", "m", "first"))
            row = np.repeat(np.arange(part.num_rows), part.column("terms").value_lengths().to_numpy())
            term, count = (part.column(name).flatten().to_numpy().astype(np.int64) for name in ("terms", "counts"))
            impact = 1_000_000_000 * count // (1000 * count + SATURATION * m[row])
            for i, matrix in enumerate(matrices):
                scores = matrix.scores(part.num_rows, row, term, impact)
                new = np.stack([scores, *(np.broadcast_to(x[:, None], scores.shape) for x in (first, number))])
                both = np.concatenate([best[i], new], axis=1)
                order = np.lexsort((both[1], -both[0]), axis=0)[:k]
                best[i] = np.take_along_axis(both, order[None], axis=1)
        for group, found in zip(groups, best, strict=True):
            rank, item = np.nonzero(found[0])
            score, first, number = found[:, rank, item]
            names = pa.array([i for i, _ in group], pa.int64()).take(pa.array(item))
            yield pa.RecordBatch.from_arrays([names, pa.array(number), pa.array(first), pa.array(score)], ["item", "class", "first", "score"])

    first = F.coalesce(F.col("keys")[0], F.lit(-(1 << 63)).cast("bigint")).alias("first")
    return classes.select("class", "m", "terms", "counts", first).mapInArrow(run, "item bigint, class bigint, first bigint, score bigint")


def _search_block(docs: DataFrame, items: list[tuple[int | None, dict[bytes, int]]], k: int, key: str, text: str) -> DataFrame:
    vocabulary = {w: i for i, w in enumerate(sorted({w for _, bag in items for w in bag}))}
    bags = write_table(count_terms(docs, vocabulary, key, text), "term_counts")
    documents, length = bags.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = np.full(len(vocabulary), math.floor(1000 * math.log(2 * documents + 2)), np.int64)
    for term, held in bags.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # at most the items' vocabulary
        weights[term] = math.floor(1000 * math.log((2 * documents + 2) / (2 * held + 1)))
    measure = F.expr(f"{100 - LENGTH_PERCENT} + ({LENGTH_PERCENT} * n * {documents}L) div {max(1, length)}L")
    classes = write_table(equal_bags(bags.withColumn("m", measure), k), "equal_bags")

    numbered = [(i, {vocabulary[w]: c for w, c in bag.items()}) for i, bag in items]
    ranked = lambda rows, tie: rows.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), F.asc(tie)))).where(F.col("rank") <= k)
    best = ranked(best_classes(classes, numbered, weights, k), "first").drop("rank", "first")
    listed = best.join(classes.select("class", "keys"), "class").select("item", "score", F.explode("keys").alias("key"))
    return ranked(listed, "key").select("item", "rank", "key", "score")


def search_items(docs: DataFrame, items: DataFrame, k: int = 10, key: str = "doc_id", text: str = "text", item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item key, ``rank``, document key and ``score``, ties by document key.

    A term is a run of ASCII digits, letters and any other characters beyond ASCII.  Documents with score
    0 aren't listed, so an item with a null or unknown text has no rows.  Repeated items count once;
    different texts under one item key are searched as one item.  A repeated document counts as a further
    one.  Null keys are keys like others and come first.  Keys must be integers.
    """
    texts = items.select(F.col(item_key).cast("bigint").alias("item"), F.col(item_text).alias("text")).distinct().groupBy("item").agg(F.array_join(F.sort_array(F.collect_list("text")), "\n").alias("text"))
    blocks = max(1, math.ceil((texts.agg(F.sum(F.length("text"))).first()[0] or 0) / BLOCK_CHARS))
    found = []
    for block in range(blocks):
        rows = texts.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).collect()
        found.append(_search_block(docs, [(r["item"], Counter(terms(r["text"].encode()))) for r in rows], k, key, text))
    return reduce(DataFrame.union, found).select(F.col("item").alias(item_key), "rank", F.col("key").alias(key), "score")
