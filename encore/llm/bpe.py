"""Byte-level BPE encoding and decoding as a tree reduction.

A text is encoded by halves: each half yields its own sequence, and two neighbours are
joined by encoding again only a window around their boundary.  The window grows until
what lies outside provably stays as it is.  Two levels use the scheme:

* *Matches* of the split pattern.  A match depends on the text from its start to two
  characters past its end (the longest look-ahead is a contraction such as ``'ll``), and
  a new match that starts where an old one did is followed by the same matches.
* *Tokens* within one match.  A token sequence is the BPE encoding of its bytes exactly
  when each pair of neighbours encodes to itself, so checking the two pairs at the edges
  of the window is enough.

Decoding concatenates the tokens' bytes.  Results equal those of any encoder that applies
the ranks to each match of the pattern, for texts of every length.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator
from itertools import chain

import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from encore.llm.common import slices, texts

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Characters after its end on which a match can depend.
LOOK_AHEAD = 2
#: Longest text and longest match that are encoded without halving.
LEAF_CHARS, LEAF_BYTES = 4096, 32
#: Encoded matches that a worker remembers; older ones are dropped by half.
REMEMBERED = 600_000

_NO_MERGE = 1 << 60


class _Matches(dict):
    """Ids by match, computed on first use."""

    def __init__(self, encode: Callable[[str], tuple[int, ...]]):
        super().__init__()
        self.encode = encode

    def __missing__(self, match: str) -> tuple[int, ...]:
        ids = self[match] = self.encode(match)
        return ids


class ByteBPE:
    """Encoder and decoder for a table of token bytes and their ranks."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.split = regex.compile(pattern).findall
        self._known = _Matches(self._encode_match)

    # -- tokens within a match

    def _merge(self, data: bytes) -> list[bytes]:
        """Merge the best-ranked neighbours until none has a rank."""
        rank = self.ranks.get
        parts = [data[i : i + 1] for i in range(len(data))]
        pairs = [rank(data[i : i + 2], _NO_MERGE) for i in range(len(data) - 1)]
        while pairs and (best := min(pairs)) != _NO_MERGE:
            i = pairs.index(best)
            parts[i] += parts.pop(i + 1)
            del pairs[i]
            if i:
                pairs[i - 1] = rank(parts[i - 1] + parts[i], _NO_MERGE)
            if i < len(pairs):
                pairs[i] = rank(parts[i] + parts[i + 1], _NO_MERGE)
        return parts

    def _stable(self, left: bytes, right: bytes) -> bool:
        return self._merge(left + right) == [left, right]

    def join_tokens(self, left: list[bytes], right: list[bytes]) -> list[bytes]:
        """The encoding of two neighbouring byte strings from their own encodings."""
        width = 1
        while True:
            head, tail = left[:-width], right[width:]
            window = self._merge(b"".join(left[-width:] + right[:width]))
            if (not head or self._stable(head[-1], window[0])) and (not tail or self._stable(window[-1], tail[0])):
                return head + window + tail
            width *= 2

    def _tokens(self, data: bytes) -> list[bytes]:
        if len(data) <= LEAF_BYTES:
            return self._merge(data)
        half = len(data) // 2
        return self.join_tokens(self._tokens(data[:half]), self._tokens(data[half:]))

    def _encode_match(self, match: str) -> tuple[int, ...]:
        data = match.encode()
        if data in self.ranks:
            return (self.ranks[data],)
        return tuple(map(self.ranks.__getitem__, self._tokens(data)))

    # -- matches within a text

    def join_matches(self, left: list[str], right: list[str]) -> list[str]:
        """The matches of two neighbouring texts from the matches of each."""
        if not left or not right:
            return left or right
        keep, loose = len(left), 0
        while keep and loose < LOOK_AHEAD:
            keep -= 1
            loose += len(left[keep])
        while keep and loose - len(left[keep]) < LOOK_AHEAD:  # the match that ends just there may look past the boundary
            keep -= 1
            loose += len(left[keep])
        width = 2
        while True:
            window = self.split("".join(left[keep:] + right[:width]))
            if width >= len(right):
                return left[:keep] + window
            starts, at = {}, loose
            for i, match in enumerate(right[:width]):
                starts[at] = i
                at += len(match)
            at_new, end = 0, at
            for i, match in enumerate(window):
                if at_new in starts:
                    return left[:keep] + window[:i] + right[starts[at_new] :]
                at_new += len(match)
                if at_new + LOOK_AHEAD > end:  # it may depend on text past the window
                    break
            width *= 2

    def matches(self, text: str) -> list[str]:
        if len(text) <= LEAF_CHARS:
            return self.split(text)
        half = len(text) // 2
        return self.join_matches(self.matches(text[:half]), self.matches(text[half:]))

    # -- whole texts

    def encode(self, text: str) -> list[int]:
        if len(self._known) > REMEMBERED:
            for match in list(self._known)[: REMEMBERED // 2]:
                del self._known[match]
        return list(chain.from_iterable(map(self._known.__getitem__, self.matches(text))))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


_CODECS: dict[int, ByteBPE] = {}


def parse_ranks(data: bytes) -> dict[bytes, int]:
    """Token bytes and ranks from lines ``<base64 token> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}


def share_ranks(spark: SparkSession, path: str) -> Broadcast:
    """Send a rank file, whose size its vocabulary bounds, to the executors."""
    with open(path, "rb") as f:
        return spark.sparkContext.broadcast(f.read())


def _codec(shared: Broadcast) -> ByteBPE:
    """The codec of this Python worker, kept from task to task with the matches that it knows."""
    key = hash(shared.value)
    if key not in _CODECS:
        _CODECS.clear()
        _CODECS[key] = ByteBPE(parse_ranks(shared.value))
    return _CODECS[key]


def encode_documents(docs: DataFrame, rank_path: str, text: str = "text", output: str = "token_ids") -> DataFrame:
    """Add the token ids of each whole text as ``output``, an array of ints.

    A null or empty text gives an empty array.  Every row and column is kept; a column that
    already bears the output's name is replaced.
    """
    shared = share_ranks(docs.sparkSession, rank_path)
    source = docs.drop(output)
    position = source.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        for part in slices(batches):
            ids = pa.array([codec.encode(x) for x in texts(part.column(position))], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_arrays([*part.columns, ids], [*part.schema.names, output])

    return source.mapInArrow(run, StructType([*source.schema.fields, StructField(output, ArrayType(IntegerType()))]))


def round_trip_digests(docs: DataFrame, rank_path: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Encode and decode each whole text; per row the key, the number of tokens and digests of both results.

    ``ids_sha256`` is taken of the decimal ids joined by commas, ``decoded_sha256`` of the
    decoded bytes, which are those of the text.  A null text counts as empty; rows with a
    null or repeated key are kept as they come.
    """
    shared = share_ranks(docs.sparkSession, rank_path)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(shared)
        decimal = {i: str(i) for i in codec.tokens}
        for part in slices(batches):
            counts, ids_digests, text_digests = [], [], []
            for x in texts(part.column(1)):
                ids = codec.encode(x)
                counts.append(len(ids))
                ids_digests.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                text_digests.append(hashlib.sha256(codec.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [part.column(0), pa.array(counts, pa.int64()), pa.array(ids_digests, pa.string()), pa.array(text_digests, pa.string())],
                ["key", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    kind = docs.schema[key].dataType.simpleString()
    out = docs.select(key, text).mapInArrow(run, f"key {kind}, n_tokens bigint, ids_sha256 string, decoded_sha256 string")
    return out.withColumnRenamed("key", key)
