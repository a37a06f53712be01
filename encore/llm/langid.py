"""Language identification by prediction by partial matching (PPM).

For each language a variable-order tree of byte contexts holds how often each byte
followed up to three others in labelled texts.  A text's code length under a language is
the sum, byte by byte, of ``-log2 p(byte | longest known context)``, where an unseen byte
pays the context's escape probability and falls back to the next shorter context.  The
statistics are frozen after fitting, so a text's score depends on the text alone.

The trees of all languages are merged into one table of nodes with a code length per
language.  Numpy then walks all texts of a batch together: three look-ups per byte find
the nodes, and one more per language gives the cost.

Fitting takes at most about ``sample_docs`` labelled documents per language, drawn by a
hash of their key; scoring covers every whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.llm.common import slices, texts

#: Bytes per counted sequence: contexts of up to three bytes and the byte that follows.
DEPTH = 4
#: Labelled documents per language that the trees are fitted on, about.
SAMPLE_DOCS = 1500
UNDETERMINED = "und"

_LETTER = regex.compile(r"\p{L}")
_PAD = b" " * (DEPTH - 1)
_COUNTS = "language string, length int, grams binary, counts binary"


def _joined(parts: list[bytes]) -> np.ndarray:
    """All texts in one array, each after padding that serves as its first context."""
    return np.frombuffer(b"".join(x for part in parts for x in (_PAD, part)), np.uint8)


def _count_grams(rows: pd.DataFrame) -> pd.DataFrame:
    """Byte sequences of 1 to DEPTH bytes and their counts in one language's sample."""
    data = _joined([x.lower().encode() for x in rows["text"]]).astype(np.uint64)
    out, grams = [], data
    for length in range(1, DEPTH + 1):
        if length > 1:
            grams = (grams[:-1] << np.uint64(8)) | data[length - 1 :]
        found, counts = np.unique(grams, return_counts=True)
        out.append((rows["language"].iloc[0], length, found.tobytes(), counts.astype(np.int64).tobytes()))
    return pd.DataFrame(out, columns=["language", "length", "grams", "counts"])


@dataclass
class ContextTrees:
    """The merged trees: node tables, and code lengths in bits per node and language."""

    languages: list[str]
    symbols: np.ndarray  # byte -> column of `children`
    children: np.ndarray  # node * columns + symbol -> node, 0 where none
    columns: int
    bits: np.ndarray  # language x node: cost of the node's last byte after its others
    escapes: np.ndarray  # language x node: cost of leaving the node as a context

    @classmethod
    def build(cls, rows: list) -> ContextTrees:
        languages = sorted({r["language"] for r in rows})
        found = {(r["language"], r["length"]): (np.frombuffer(r["grams"], np.uint64), np.frombuffer(r["counts"], np.int64)) for r in rows}
        grams = [np.unique(np.concatenate([found[x, n][0] for x in languages])) for n in range(1, DEPTH + 1)]
        first = np.cumsum([2, *map(len, grams)])  # node 0: none, node 1: the empty context
        symbols = np.zeros(256, np.int64)
        symbols[grams[0].astype(np.int64)] = np.arange(1, len(grams[0]) + 1)
        columns = len(grams[0]) + 1
        children = np.zeros(int(first[DEPTH - 1]) * columns, np.int32)
        bits = np.zeros((len(languages), int(first[-1])), np.float32)
        escapes = np.zeros((len(languages), int(first[-1])), np.float32)
        bits[:, 0] = 8
        for n, own in enumerate(grams):
            nodes = first[n] + np.arange(len(own))
            parents = first[n - 1] + np.searchsorted(grams[n - 1], own >> np.uint64(8)) if n else np.ones(len(own), np.int64)
            shorter = first[n - 1] + np.searchsorted(grams[n - 1], own & np.uint64((1 << 8 * n) - 1)) if n else np.zeros(len(own), np.int64)
            children[parents * columns + symbols[(own & np.uint64(255)).astype(np.int64)]] = nodes
            for i, language in enumerate(languages):
                seen, times = found[language, n + 1]
                counts = np.zeros(len(own))
                counts[np.searchsorted(own, seen)] = times
                total = np.bincount(parents, counts, int(first[-1]))
                kinds = np.bincount(parents, counts > 0, int(first[-1]))
                known = total > 0
                escapes[i, known] = -np.log2(kinds[known] / (total[known] + kinds[known]))
                with np.errstate(divide="ignore", invalid="ignore"):
                    direct = -np.log2(counts / (total[parents] + kinds[parents]))
                bits[i, nodes] = np.where(counts > 0, direct, escapes[i, parents] + bits[i, shorter])
        return cls(languages, symbols, children, columns, bits, escapes)

    def code_lengths(self, parts: list[bytes]) -> np.ndarray:
        """Bits of each non-empty text under each language, as texts x languages."""
        symbols = self.symbols[_joined(parts)]
        nodes = [np.ones(len(symbols), np.int64)]  # nodes[k][i]: of the k bytes that end at i
        for _ in range(DEPTH):
            before = np.concatenate([[1 if len(nodes) == 1 else 0], nodes[-1][:-1]])
            nodes.append(self.children.take(before * self.columns + symbols).astype(np.int64))
        best, missed = nodes[DEPTH].copy(), []
        at = np.flatnonzero(best == 0)
        for k in range(DEPTH - 1, -1, -1):
            at = at[at > 0]
            missed.append((at, nodes[k][at - 1]))  # these bytes leave their context of k bytes
            if k:
                best[at] = nodes[k][at]
                at = at[best[at] == 0]
        sizes = np.array([len(x) for x in parts])
        starts = np.cumsum(sizes + len(_PAD)) - sizes
        bounds = np.column_stack([starts, starts + sizes]).ravel()
        out = np.empty((len(parts), len(self.languages)))
        for i in range(len(self.languages)):
            cost = self.bits[i].take(best)
            for where, context in missed:
                cost[where] += self.escapes[i][context]
            out[:, i] = np.add.reduceat(np.append(cost, np.float32(0)), bounds, dtype=np.float64)[::2]
        return out


def fit_context_trees(labelled: DataFrame, key: str = "doc_id", text: str = "text", language: str = "lang", sample_docs: int = SAMPLE_DOCS) -> ContextTrees | None:
    """Fit the trees on about ``sample_docs`` documents per language.

    Rows without a text or language are left out; without any other there are no trees.
    Only counts of distinct byte sequences reach the driver, one bounded set per language.
    """
    rows = labelled.select(F.col(key).alias("key"), F.col(text).alias("text"), F.col(language).alias("language")).dropna(subset=["text", "language"])
    sizes = {r["language"]: r["n"] for r in rows.groupBy("language").agg(F.count("*").alias("n")).collect()}
    if not sizes:
        return None
    shares = F.create_map(*[F.lit(x) for name, n in sizes.items() for x in (name, min(1.0, sample_docs / n))])
    draw = F.pmod(F.xxhash64("key"), F.lit(1 << 20)) / float(1 << 20)
    sample = rows.where(draw < shares[F.col("language")]).select("language", "text")
    return ContextTrees.build(sample.groupBy("language").applyInPandas(_count_grams, _COUNTS).collect())


def predict_language(docs: DataFrame, trees: ContextTrees | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Predict each whole text's language: key, ``lang_pred`` and ``score``.

    ``score`` is the probability of the predicted language if all were equally likely
    before.  A null text, or one without a letter, gives ``und`` with score 0, and so does every
    text without ``trees``; equal code
    lengths go to the language that sorts first.  Every row yields one row.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for part in slices(batches, 128):
            found = [UNDETERMINED] * part.num_rows, [0.0] * part.num_rows
            worded = [(i, x.lower().encode()) for i, x in enumerate(texts(part.column(1))) if model and _LETTER.search(x)]
            if worded:
                lengths = model.code_lengths([x for _, x in worded])
                for (i, _), own in zip(worded, lengths, strict=True):
                    best = int(own.argmin())
                    found[0][i] = model.languages[best]
                    found[1][i] = float(1 / np.exp2(np.maximum(own[best] - own, -1000)).sum())
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found[0], pa.string()), pa.array(found[1], pa.float64())], ["key", "lang_pred", "score"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, lang_pred string, score double").withColumnRenamed("key", key)
