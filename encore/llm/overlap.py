"""Exact overlap of shingle sets within families of documents, and the groups that follow from it.

A candidate search names pairs that may overlap enough.  What these pairs connect is a family, and
only documents of one family are compared.  Comparing multiplies a matrix of documents and shingles
with itself, inside one task, and returns what connects the documents instead of all linked pairs:
n documents give fewer than n rows, however similar they are.

A family that is too large for one task is cut into parts.  Parts are compared on their own first,
twice with different cuts, which joins a tight family almost entirely.  Then every document that
is still outside its family's largest component is compared with each part, a part of these
documents at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import byte_texts, slices, whole_groups
from encore.llm.components import connected, connected_components
from encore.llm.words import grouped, mix, word_hashes
from encore.runtime import write_table

#: Documents and shingles in a part, at most about.
PART, PART_SHINGLES = 512, 1 << 20
#: Shingles per matrix.
COLUMNS = 4096

_PLACES = np.random.default_rng(6).integers(0, 1 << 63, 16, np.uint64) * np.uint64(2) + np.uint64(1)


def combined(values: np.ndarray) -> np.ndarray:
    """One hash for each sequence along the first axis, of up to 16 values."""
    total = values[0] * _PLACES[0] + np.uint64(len(values))
    for value, place in zip(values[1:], _PLACES[1:], strict=False):
        total += value * place
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of all runs of ``size`` word hashes, or of the whole sequence if it is shorter."""
    if not len(words):
        return words
    width = min(size, len(words))
    found = np.sort(combined(np.lib.stride_tricks.sliding_window_view(words, len(words) - width + 1)))
    return found[np.concatenate([[True], found[1:] != found[:-1]])]


def shingle_sets(parts: list[bytes], size: int) -> Iterator[np.ndarray]:
    for _, group in grouped(parts):
        for words in word_hashes(group):
            yield shingle_set(words, size)


def full_sets(docs: DataFrame, keys: DataFrame, size: int, key: str, text: str) -> DataFrame:
    """``key`` and ``shingles`` of the documents whose key is in ``keys``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            sets = [x.view(np.int64) for x in shingle_sets(byte_texts(part.column(1)), size)]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(sets, pa.list_(pa.int64()))], ["key", "shingles"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.join(keys.select("key"), "key", "left_semi").mapInArrow(run, "key bigint, shingles array<bigint>")


def linked_sets(shingles: np.ndarray, sizes: np.ndarray, percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of sets whose intersection is at least ``percent`` of their union; ``shingles`` has them one after another."""
    row, order = np.repeat(np.arange(len(sizes)), sizes), np.argsort(shingles)
    starts = np.flatnonzero(np.concatenate([[True], np.diff(shingles[order]) != 0]))
    held = np.diff(np.append(starts, len(order)))
    shared = np.repeat(held > 1, held)
    row, column = row[order][shared], np.repeat(np.arange((held > 1).sum()), held[held > 1])  # in order of columns
    common = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, int(column[-1]) + 1 if len(column) else 0, COLUMNS):
        low, high = np.searchsorted(column, [start, start + COLUMNS])
        matrix = np.zeros((len(sizes), min(COLUMNS, int(column[-1]) + 1 - start)), np.float32)
        matrix[row[low:high], column[low:high] - start] = 1
        common += (matrix @ matrix.T).astype(np.int64)
    return np.nonzero(np.triu(100 * common >= percent * (sizes[:, None] + sizes - common), 1))


def _links_in_places(rows: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect the ``key``s of equal ``place`` as links between their ``shingles`` do."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            place, key = table.column("place").to_numpy(), table.column("key").to_numpy()
            sets = table.column("shingles").combine_chunks()
            sizes, shingles = sets.value_lengths().to_numpy(), sets.flatten().to_numpy()
            ends, cuts = np.cumsum(sizes), np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1], [True]]))
            a, b = [], []
            for start, end in zip(cuts[:-1], cuts[1:], strict=True):
                if end - start > 1:
                    i, j = linked_sets(shingles[ends[start] - sizes[start] : ends[end - 1]], sizes[start:end], percent)
                    first = connected(i, j, end - start)
                    a.append(key[start:end])
                    b.append(key[start + first])
            if a:
                a, b = np.concatenate(a), np.concatenate(b)
                yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return rows.select("place", "key", "shingles").repartition("place").sortWithinPartitions("place").mapInArrow(run, "a bigint, b bigint")


def families(pairs: DataFrame) -> DataFrame:
    """``key`` and ``family`` of all documents that ``pairs`` (a, b) connect with others."""
    found = connected_components(pairs)
    return found.select(F.col("node").alias("key"), F.col("component").alias("family")).union(found.select("component", "component").distinct())


def with_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``component``, which is the key itself unless ``components`` says otherwise."""
    return rows.join(components.select(F.col("node").alias("key"), "component"), "key", "left").withColumn("component", F.coalesce("component", "key"))


def _part(seed: int, parts: str) -> Column:
    return F.pmod(F.xxhash64(F.lit(seed), "key"), F.col(parts)).cast("int")


def _outsiders_with_parts(placed: DataFrame) -> DataFrame:
    """``key``s dealt to places where each document outside its family's largest component meets all others.

    Both the outsiders and the whole family are cut, and a place holds one part of either, however
    many outsiders there are.
    """
    components = placed.groupBy("family", "component").agg(F.count("*").alias("count"), F.sum("size").alias("size"))
    largest = lambda column: F.max_by(column, F.struct("count", "component"))
    outside = lambda column: F.sum(column) - largest(column)
    cuts = F.greatest(F.ceil(outside("count") / PART), F.ceil(outside("size") / PART_SHINGLES)).cast("int")
    main = components.groupBy("family").agg(largest("component").alias("main"), cuts.alias("cuts")).where("cuts > 0")
    open_ = placed.join(main, "family")
    place = F.xxhash64("family", "seekers", "part").alias("place")
    seekers = open_.where("component != main").withColumn("seekers", _part(3, "cuts")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    others = open_.withColumn("part", _part(1, "parts")).withColumn("seekers", F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)))
    return seekers.select(place, "key").union(others.select(place, "key")).distinct()


def confirmed_links(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b) that connect documents as their links do, from ``members`` (key, family) and their ``sets``."""
    members = write_table(members.join(sets, "key"), "family_members")
    parts = F.greatest(F.ceil(F.count("*") / PART), F.ceil(F.sum(F.size("shingles")) / PART_SHINGLES)).cast("int")
    cut = members.join(members.groupBy("family").agg(parts.alias("parts")), "family")
    place = lambda seed: F.xxhash64("family", _part(seed, "parts")).alias("place")

    links = write_table(_links_in_places(cut.select(place(1), "key", "shingles"), percent), "links")
    large = cut.where("parts > 1")
    if large.isEmpty():
        return links
    links = links.union(write_table(_links_in_places(large.select(place(2), "key", "shingles"), percent), "links"))

    sized = large.select("key", "family", "parts", F.size("shingles").alias("size"))
    placed = write_table(with_component(sized, connected_components(links)), "family_components")
    return links.union(write_table(_links_in_places(_outsiders_with_parts(placed).join(sets, "key"), percent), "links"))


def grouped_documents(sketches: DataFrame, classes: DataFrame, links: DataFrame, key: str) -> DataFrame:
    """Per row of ``sketches`` its key, ``n_shingles`` and ``component_id``, the smallest key that links reach.

    ``classes`` has the smallest ``key`` for each ``set_digest``; links join such keys.
    """
    named = with_component(classes.select("set_digest", "key"), connected_components(links)).select("set_digest", "component")
    rows = sketches.select("key", "n_shingles", "set_digest").join(named, "set_digest", "left")
    return rows.select(F.col("key").alias(key), "n_shingles", F.when(F.col("key").isNotNull(), F.coalesce("component", "key")).alias("component_id"))
