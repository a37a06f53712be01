"""Join of documents with similar shingle sets by a token-group matrix.

Documents are put into groups that mostly hold similar ones, and the matrix says which shingles occur
in which group.  A document that overlaps enough with one outside its group shares most of its
shingles with other groups.  Counting these bounds the overlap, and groups below the bound are never
opened.  No link is lost, since the bound holds for every pair.

1. Documents with equal sets form one class, represented by its smallest key.  Four minimum
   hashes together name its group.
2. The matrix holds, per document, the shingles with the smallest hashes.  Of two similar
   documents these contain at least a known number of common ones (``least_common``), so a part of
   each set is enough to bound the overlap.
3. Groups are opened if they have several classes or enough shingles in other groups.  Among
   opened groups, each document seeks others by its rarest shared shingles, as many as a similar
   document can't all lack.  Passages that very many documents share are thus looked up only by
   documents that consist of little else.
4. Documents that meet in this way are compared in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from encore.llm import overlap
from encore.llm.common import byte_texts, slices
from encore.runtime import write_table

#: Words per shingle, and the least overlap of linked documents in percent of their union.
SHINGLE_WORDS, PERCENT = 4, 85
#: Common shingles that the matrix guarantees to hold for linked documents, as a share of the smaller one.
GUARANTEED = 0.15
#: Minimum hashes that name a group.
GROUP_HASHES = 4

_MULTIPLIERS = np.random.default_rng(11).integers(0, 1 << 63, GROUP_HASHES, np.uint64) * np.uint64(2) + np.uint64(1)


def partner_common(size, percent: int):
    """Shingles that a document with ``size`` of them has in common with any linked one, at least."""
    return -(-size * percent // 100)


def least_common(size, percent: int):
    """Of these, how many the matrix holds for both."""
    return np.minimum(np.ceil(size * GUARANTEED).astype(np.int64), partner_common(size, percent))


def _group(shingles: np.ndarray) -> int:
    return int(overlap.combined(np.array([[(shingles * m).min()] for m in _MULTIPLIERS])).view(np.int64)[0])


def sketch_documents(docs: DataFrame, key: str, text: str, words: int, percent: int) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``set_digest``, ``group``, ``least`` and the matrix's ``shingles``; null without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for found in overlap.shingle_sets(byte_texts(part.column(1)), words):
                size = np.int64(len(found))
                if not size:
                    rows.append((0, None, None, None, None))
                    continue
                common = partner_common(size, percent)
                kept = found[: size - common + least_common(size, percent)]
                rows.append((int(size), hashlib.blake2b(found.tobytes(), digest_size=16).digest(), _group(found), int(least_common(common, percent)), kept.view(np.int64)))
            kinds = [pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], ["key", "n_shingles", "set_digest", "group", "least", "shingles"])

    rows = docs.select(F.col(key).cast("bigint").alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "key bigint, n_shingles bigint, set_digest binary, group bigint, least bigint, shingles array<bigint>")


def _in_several_groups(matrix: DataFrame, *more: Column) -> DataFrame:
    """The ``shingle``s that occur in two or more groups."""
    return matrix.groupBy("shingle").agg(F.min("group").alias("low"), F.max("group").alias("high"), *more).where("low < high").drop("low", "high")


def opened_groups(classes: DataFrame) -> DataFrame:
    """Groups of several classes, and those with enough shingles in other groups."""
    matrix = classes.select("group", F.explode("shingles").alias("shingle"))
    outside = matrix.join(_in_several_groups(matrix), "shingle", "left_semi").groupBy("group").agg(F.count("*").alias("outside"))
    groups = classes.groupBy("group").agg(F.count("*").alias("classes"), F.min("least").alias("least"), F.min("key").alias("first"))
    return groups.join(outside, "group", "left").where("classes > 1 or outside >= least").select("group", "first")


def meeting_documents(opened: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) that connect all documents of ``opened`` that may be linked across groups."""
    matrix = opened.select("key", "group").join(sets, "key").select("key", "group", F.explode("shingles").alias("shingle"))
    common = _in_several_groups(matrix, F.count("*").alias("holders"))
    shared = matrix.join(common, "shingle").join(opened.select("key", F.ceil(F.col("n_shingles") * percent / 100).alias("common")), "key")
    own = Window.partitionBy("key")  # no more rows than the document has shingles
    ranked = shared.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle"))).withColumn("shared", F.count("*").over(own))
    sought = write_table(ranked.where("place <= shared - common + 1").select("key", "shingle"), "sought_shingles")
    return sought.join(sought.groupBy("shingle").agg(F.min("key").alias("b")), "shingle").select(F.col("key").alias("a"), "b")


def similar_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = SHINGLE_WORDS, percent: int = PERCENT) -> DataFrame:
    """Per row: key, ``n_shingles`` and ``component_id``.

    Links join documents whose sets of ``words``-word shingles overlap by at least ``percent`` of
    their union.  ``component_id`` is the smallest key reachable over links, the row's own included.
    A document without words, or with a null text, has an empty set and links with nothing; one
    with fewer words has its whole sequence as its only shingle.  Rows that repeat a key count as
    one document.  A row with a null key has a null component.  Keys must be integers.
    """
    sketches = write_table(sketch_documents(docs, key, text, words, percent), "matrix_sketches")
    same = sketches.where("n_shingles > 0 and key is not null").groupBy("set_digest")
    classes = write_table(same.agg(F.min("key").alias("key"), *(F.first(c).alias(c) for c in ("n_shingles", "group", "least", "shingles"))), "matrix_classes")

    opened = write_table(classes.drop("shingles").join(opened_groups(classes), "group"), "opened_groups")
    sets = write_table(overlap.full_sets(docs, opened, words, key, text), "full_sets")
    pairs = meeting_documents(opened, sets, percent).union(opened.select(F.col("key").alias("a"), F.col("first").alias("b")))
    links = overlap.confirmed_links(write_table(overlap.families(pairs), "families"), sets, percent)
    return overlap.grouped_documents(sketches, classes, links, key)
