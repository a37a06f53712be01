"""Near-duplicate documents by b-bit MinHash.

A document is the set of its 5-word shingles.  Every shingle gets several hundred hash
values, and the smallest value under each hash function agrees between two documents with
the probability of their similarity.  Of each minimum one bit is kept, packed into a
signature of 64 bytes.  Two signatures agree in half of the bits by chance, so the share of
equal bits ``p`` estimates the similarity as ``2p - 1``.

1. Documents with equal sets form one class, represented by its smallest key.
2. Bands of whole minima put representatives into buckets.  Two documents at the required
   similarity miss each other in all bands with probability below one in a million.
3. Within buckets signatures are compared by counting bits.  What the likely pairs connect
   is a family; a bucket returns just that connection, so n documents cost n rows, not n * n.
4. Documents of a family are compared by their full sets, and components of the confirmed
   links give the groups.

A bucket of any size is cut into parts, and each pair of parts is compared in a place of
its own, so no task holds more than two parts.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import byte_texts, slices, whole_groups
from encore.llm.overlap import combined, confirmed_links, connected, families, full_sets, grouped_documents, shingle_sets
from encore.llm.words import mix
from encore.runtime import write_table

SHINGLE_WORDS = 5
#: Links need an intersection of at least this many percent of the union, unless told otherwise.
PERCENT = 85
#: Hash functions, and whole minima in a band (bands x rows use the first functions).
FUNCTIONS, ROWS = 512, 5
#: Highest chance that two documents at the required similarity share no band.
MISS = 5e-7
#: Standard deviations by which an estimate may fall short of the required similarity.
SLACK = 4.3
#: Documents per part of a bucket.
PART = 512

_MULTIPLIERS = np.random.default_rng(5).integers(0, 1 << 31, FUNCTIONS, np.uint32) * np.uint32(2) + np.uint32(1)


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under each hash function."""
    values = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(FUNCTIONS, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 1024):
        np.minimum(least, np.multiply.outer(_MULTIPLIERS, values[start : start + 1024]).min(axis=1), out=least)
    return least


def signature(least: np.ndarray) -> bytes:
    """One well-mixed bit of each minimum."""
    return np.packbits((least * np.uint32(0x9E3779B1)) >> np.uint32(31) == 1).tobytes()


def band_count(percent: int) -> int:
    """Bands that keep the chance of a miss at ``percent`` below ``MISS``: 25 at 85, 37 at 80."""
    shared = (percent / 100) ** ROWS
    count = math.ceil(math.log(MISS) / math.log1p(-shared)) if 0 < shared < 1 else 1
    if not 0 < percent <= 100 or count * ROWS > FUNCTIONS:
        raise ValueError(f"{FUNCTIONS} hash functions are too few to find documents at {percent} percent")
    return count


def band_keys(least: np.ndarray, bands: int) -> np.ndarray:
    rows = least[: bands * ROWS].reshape(bands, ROWS).astype(np.uint64)
    return mix(combined(rows.T) + np.arange(bands, dtype=np.uint64)).view(np.int64)


def sketch_documents(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: ``key``, ``n_shingles``, ``set_digest``, ``signature`` and ``bands``; the last three null without words."""
    bands = band_count(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = []
            for shingles in shingle_sets(byte_texts(part.column(1)), SHINGLE_WORDS):
                if not len(shingles):
                    rows.append((0, None, None, None))
                    continue
                least = minima(shingles)
                rows.append((len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), signature(least), band_keys(least, bands)))
            kinds = [pa.int64(), pa.binary(), pa.binary(), pa.list_(pa.int64())]
            yield pa.RecordBatch.from_arrays([part.column(0).cast(pa.int64()), *(pa.array(c, k) for c, k in zip(zip(*rows, strict=True), kinds, strict=True))], ["key", "n_shingles", "set_digest", "signature", "bands"])

    return docs.select(F.col(key).cast("bigint"), text).mapInArrow(run, "key bigint, n_shingles bigint, set_digest binary, signature binary, bands array<bigint>")


def bucket_members(classes: DataFrame) -> DataFrame:
    """Representatives in buckets of two or more, dealt to ``place`` (a bucket and two of its parts)."""
    slim = classes.select("key", F.explode("bands").alias("bucket"))
    sizes = slim.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    parts = F.ceil(F.col("size") / PART).cast("int")
    placed = slim.join(sizes, "bucket").withColumn("part", F.pmod(F.xxhash64("key"), parts).cast("int"))
    dealt = placed.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
    places = dealt.select("key", "part", F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other")).alias("place"), (F.col("part") == F.col("other")).alias("same"))
    return places.join(classes.select("key", "n_shingles", "signature"), "key")


def _similar(batch: dict[str, np.ndarray], similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one place whose estimate may reach the similarity; rows are sorted by place."""
    place, size, bits = batch["place"], batch["n_shingles"], batch["signature"]
    need = (1 + similarity - SLACK * 2 * np.sqrt((1 - similarity**2) / 4 / FUNCTIONS)) / 2 * FUNCTIONS
    at, step = np.arange(len(place)), 0
    found = [(at[:0], at[:0])]
    while True:
        step += 1
        at = at[at + step < len(place)]
        at = at[place[at] == place[at + step]]
        if not len(at):
            return tuple(map(np.concatenate, zip(*found, strict=True)))
        i, j = at, at + step
        wanted = np.minimum(size[i], size[j]) >= similarity * np.maximum(size[i], size[j])
        wanted &= batch["same"][i] | (batch["part"][i] != batch["part"][j])
        i, j = i[wanted], j[wanted]
        near = FUNCTIONS - np.bitwise_count(bits[i] ^ bits[j]).sum(axis=1, dtype=np.int64) >= need
        found.append((i[near], j[near]))


def likely_neighbours(members: DataFrame, similarity: float) -> DataFrame:
    """(a, b) that connect documents as all pairs do whose signatures may reach the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, "place"):
            batch = {name: table.column(name).to_numpy() for name in ("key", "place", "n_shingles", "part", "same")}
            batch["signature"] = np.frombuffer(b"".join(table.column("signature").to_pylist()), np.uint64).reshape(table.num_rows, -1)
            a, b = batch["key"], batch["key"][connected(*_similar(batch, similarity), table.num_rows)]
            yield pa.RecordBatch.from_arrays([pa.array(a[a != b]), pa.array(b[a != b])], ["a", "b"])

    return members.repartition("place").sortWithinPartitions("place").mapInArrow(run, "a bigint, b bigint")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", percent: int = PERCENT) -> DataFrame:
    """Per row: key, ``n_shingles``, ``component_id`` and ``kept``.

    Links join documents whose sets overlap by at least ``percent`` of their union.
    ``component_id`` is the smallest key reachable over links, the row's own included; it is
    kept if that is its own.  A document without words, or with a null text, has an empty set
    and links with nothing; one with fewer than five words has its whole sequence as its only
    shingle.  Rows that repeat a key count as one document.  A row with a null key has a null
    component and is kept.  Keys must be integers.
    """
    sketches = write_table(sketch_documents(docs, key, text, percent), "sketches")
    classes = sketches.where("n_shingles > 0 and key is not null").groupBy("set_digest").agg(
        F.min("key").alias("key"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature"), F.first("bands").alias("bands")
    )
    classes = write_table(classes, "equal_sets")
    members = write_table(families(likely_neighbours(bucket_members(classes), percent / 100)), "families")
    sets = write_table(full_sets(docs, members, SHINGLE_WORDS, key, text), "full_sets")
    found = grouped_documents(sketches, classes, confirmed_links(members, sets, percent), key)
    return found.withColumn("kept", F.coalesce(F.col(key) == F.col("component_id"), F.lit(True)))
