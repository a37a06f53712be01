"""Secret scan: fixed patterns, and a character-level convolutional network beyond them.

Patterns find assignments of secrets, access keys and long hexadecimal strings.  What they
find in all documents serves as labelled findings, against all other strings that look like
a value.  On all of both a small network is trained: a convolution over the
characters of a candidate and its surroundings, the largest response before and within the
candidate, and a logistic output that is calibrated on findings held out from training.  The
threshold keeps the required recall on held-out findings and is as far from other strings as
that that allows.  Tasks train on their shares of the strings, and after each pass the mean of
their networks goes on.  The network then judges judges every candidate of every whole text that no pattern has
found, a long one piece by piece.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Row
from pyspark.sql import functions as F

from encore.llm.common import slices, texts
from encore.runtime import write_table

#: Pattern, group whose length counts, and its least length, by kind in reporting order.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
LEARNED = "learned"
#: Strings that the network judges: 8 characters or more that no plain word has together, or that follow a sign of assignment.
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_-])(?:(?<=[=:])|(?<=[=:][\x20\"'])|(?=[A-Za-z]*[0-9+/_]|[A-Za-z0-9]*[a-z][A-Z]))[A-Za-z0-9+/_-]{8,}={0,2}")
#: Characters that it sees at a time: before a piece of the candidate, and from the piece's start on.
BEFORE, WITHIN = 32, 48
KERNEL, FILTERS, SYMBOLS = 5, 24, 98
#: Passes over the labelled strings, and strings of a task's share, about.
PASSES, SHARE_STRINGS = 6, 20_000
#: Other strings for each secret at most, or secrets are shown repeatedly; required recall on held-out findings.
OTHERS, RECALL = 5, 0.95
#: Steps of a held-out finding's logit that are told apart, and the largest logit.
LOGIT_STEPS, LARGEST_LOGIT = 1000, 30

_SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def pattern_spans(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches per kind that are long enough, by start, then kind."""
    found = []
    for order, (kind, (pattern, group, least)) in enumerate(PATTERNS.items()):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def candidates(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[int, int, bool]]:
    """Start and end of each value-like string, and whether a pattern's span touches it; ``spans`` are in order of their starts."""
    out, at, reach = [], 0, 0
    for m in CANDIDATE.finditer(text):
        while at < len(spans) and spans[at][1] < m.end():
            reach = max(reach, spans[at][2])  # the furthest end of any span that starts before this candidate ends
            at += 1
        out.append((m.start(), m.end(), reach > m.start()))
    return out


def windows(text: str, start: int, end: int) -> list[str]:
    """The characters that the network sees for each piece of a candidate, padded at the text's ends."""
    return [text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0") + text[at : at + WITHIN].ljust(WITHIN, "\0") for at in range(start, end, WITHIN)]


def _symbols(windows: list[str]) -> np.ndarray:
    """Printable ASCII as 2 and up, padding as 0, everything else as 1."""
    codes = np.frombuffer("".join(windows).encode("utf-32-le"), np.uint32).reshape(len(windows), -1).astype(np.int64)
    return np.where(codes == 0, 0, np.where((codes >= 32) & (codes < 127), codes - 30, 1))


@dataclass
class CharacterNetwork:
    """Weights: convolution (offset, symbol, filter) and its bias, output and its bias; threshold on the calibrated score."""

    kernel: np.ndarray
    bias: np.ndarray
    output: np.ndarray
    offset: np.ndarray
    scale: tuple[float, float] = (1.0, 0.0)
    threshold: float = 1.0

    @classmethod
    def untrained(cls, rng: np.random.Generator) -> CharacterNetwork:
        return cls(rng.normal(0, 0.1, (KERNEL, SYMBOLS, FILTERS)), np.zeros(FILTERS), rng.normal(0, 0.1, 2 * FILTERS), np.zeros(1))

    def respond(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Largest responses before and within the candidate, and their places."""
        steps = x.shape[1] - KERNEL + 1
        maps = self.bias + sum(self.kernel[j][x[:, j : j + steps]] for j in range(KERNEL))
        parts = maps[:, : BEFORE - KERNEL + 1], maps[:, BEFORE - KERNEL + 1 :]
        places = np.concatenate([parts[0].argmax(1), parts[1].argmax(1) + BEFORE - KERNEL + 1], axis=1)
        return np.maximum(np.concatenate([p.max(1) for p in parts], axis=1), 0), places

    def logits(self, x: np.ndarray) -> np.ndarray:
        return self.respond(x)[0] @ self.output + self.offset[0]

    def scores(self, windows: list[str]) -> np.ndarray:
        a, b = self.scale
        return np.concatenate([1 / (1 + np.exp(-(a * self.logits(_symbols(windows[i : i + 256])) + b))) for i in range(0, len(windows), 256)])

    def gradients(self, x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
        pooled, places = self.respond(x)
        error = weight * (1 / (1 + np.exp(-(pooled @ self.output + self.offset[0]))) - y) / len(y)
        back = error[:, None] * self.output * (pooled > 0)
        kernel, filters = np.zeros_like(self.kernel), np.tile(np.arange(FILTERS), 2)
        for j in range(KERNEL):
            np.add.at(kernel[j], (np.take_along_axis(x, places + j, axis=1), filters), back)
        return [kernel, back.sum(0).reshape(2, -1).sum(0), pooled.T @ error, np.array([error.sum()])]


def _shown(rows: pd.DataFrame, repeats: int, rng: np.random.Generator) -> tuple[list[str], np.ndarray]:
    """Labelled strings, each secret also in the surroundings of another string, so that the value itself has to be told apart."""
    rows = rows.sort_values("window")
    plain, secret = rows["window"][~rows["secret"]].tolist(), rows["window"][rows["secret"]].tolist() * repeats
    around = plain or secret
    moved = [around[i][:BEFORE] + x[BEFORE:] for i, x in zip(rng.integers(0, len(around), len(secret)), secret, strict=True)]
    return plain + secret + moved, np.repeat([0.0, 1.0], [len(plain), 2 * len(secret)])


def _train(state: np.ndarray, step: int, windows: list[str], y: np.ndarray, weight: np.ndarray, rng: np.random.Generator, rate: float = 0.01) -> tuple[np.ndarray, int]:
    """One pass of Adam over all strings; ``state`` holds the network's values and their two moments."""
    state, x = state.copy(), _symbols(windows)
    (net, values), first, second = _network(state[0]), state[1], state[2]
    for batch in np.array_split(rng.permutation(len(y)), max(1, len(y) // 64)):
        step += 1
        g = np.concatenate([v.ravel() for v in net.gradients(x[batch], y[batch], weight[batch])])
        first += 0.1 * (g - first)
        second += 0.001 * (g * g - second)
        values -= rate * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    return state, step


def _pass(shares: GroupedData, state: np.ndarray, step: int, turn: int, repeats: int, balance: tuple[float, float]) -> list[Row]:
    """Train on each share of the labelled strings: how many ``strings`` it has, ``steps`` in all and the new ``state``."""

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rng = np.random.default_rng([turn, key[0]])
        shown, y = _shown(rows, repeats, rng)
        after, steps = _train(state, step, shown, y, np.where(y == 1, *balance), rng)
        return pd.DataFrame({"strings": [len(rows)], "steps": [steps], "state": [after.astype(np.float32).tobytes()]})

    return shares.applyInPandas(train, "strings bigint, steps bigint, state binary").orderBy("strings", "state").collect()


def _network(values: np.ndarray) -> tuple[CharacterNetwork, np.ndarray]:
    """A network whose weights are views of ``values``."""
    kernel, bias, output, offset = np.split(values, np.cumsum([KERNEL * SYMBOLS * FILTERS, FILTERS, 2 * FILTERS]))
    return CharacterNetwork(kernel.reshape(KERNEL, SYMBOLS, FILTERS), bias, output, offset), values


def _calibrate(net: CharacterNetwork, z: np.ndarray, y: np.ndarray, times: np.ndarray, recall: float) -> None:
    """Fit the logistic scale on held-out findings with logits ``z``, then set the threshold.

    The highest one with the required recall bounds it.  If all other strings score lower
    still, it lies halfway between.
    """
    secrets, others, (a, b) = times[y == 1].sum(), times[y == 0].sum(), (1.0, 0.0)
    target = np.where(y == 1, (secrets + 1) / (secrets + 2), 1 / (others + 2))  # smoothed, so that the scale stays finite
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a * z + b, -30, 30)))
        w, error = times * (p * (1 - p) + 1e-6), times * (p - target)
        hessian = np.array([[(w * z * z).sum() + 1e-3, (w * z).sum()], [(w * z).sum(), w.sum() + 1e-3]])
        da, db = np.linalg.solve(hessian, [(error * z).sum(), error.sum()])
        a, b = a - np.clip(da, -1, 1), b - np.clip(db, -1, 1)
    net.scale = (float(a), float(b))
    scores = 1 / (1 + np.exp(-(a * z + b)))
    order = np.argsort(scores[y == 1])
    highest = scores[y == 1][order][np.searchsorted(np.cumsum(times[y == 1][order]), int((1 - recall) * secrets), side="right")]
    net.threshold = float((highest + min(highest, scores[y == 0].max(initial=0.0))) / 2)


def learn_network(docs: DataFrame, text: str = "text", recall: float = RECALL) -> CharacterNetwork | None:
    """Train on all labelled findings; None if all documents hold fewer than 8 secrets or other strings.

    A quarter of the findings is held out to calibrate the network.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches):
            rows = {(windows(x, a, b)[0], found) for x in texts(part.column(0)) for a, b, found in candidates(x, pattern_spans(x))}
            window, secret = zip(*rows, strict=True) if rows else ((), ())
            yield pa.RecordBatch.from_arrays([pa.array(window, pa.string()), pa.array(secret, pa.bool_())], ["window", "secret"])

    found = docs.select(text).mapInArrow(run, "window string, secret boolean").distinct()
    labelled = write_table(found.withColumn("held", F.pmod(F.xxhash64("window"), F.lit(100)) < 25), "labelled_strings")
    counts = {(r["secret"], r["held"]): r["count"] for r in labelled.groupBy("secret", "held").count().collect()}
    number = lambda secret, *held: sum(counts.get((secret, h), 0) for h in held)
    if min(number(True, True, False), number(False, True, False)) < 8:
        return None
    apart = number(True, True) and number(True, False) and number(False, False)
    fit, held = (labelled.where("not held"), labelled.where("held")) if apart else (labelled, labelled)
    secrets, others = (number(kind, False) if apart else number(kind, True, False) for kind in (True, False))
    repeats = max(1, others // (OTHERS * secrets))
    shares = F.pmod(F.xxhash64("window", F.lit(1)), F.lit(1 + (secrets + others) // SHARE_STRINGS)).alias("share")
    balance = 0.5 + others / (4 * secrets * repeats), 0.5 + secrets * repeats / others  # both kinds weigh the same in all

    net = CharacterNetwork.untrained(np.random.default_rng(3))
    state, step = np.zeros((3, sum(v.size for v in (net.kernel, net.bias, net.output, net.offset)))), 0
    state[0] = np.concatenate([v.ravel() for v in (net.kernel, net.bias, net.output, net.offset)])
    for turn in range(PASSES):
        trained = _pass(fit.groupBy(shares), state, step, turn, repeats, balance)
        weights = np.array([r["strings"] for r in trained]) / sum(r["strings"] for r in trained)
        state = sum(w * np.frombuffer(r["state"], np.float32).reshape(3, -1).astype(np.float64) for w, r in zip(weights, trained, strict=True))
        step = max(r["steps"] for r in trained)
    net = _network(state[0])[0]

    def judge(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        shown, y = _shown(rows, 1, np.random.default_rng(key[0]))
        z = np.concatenate([net.logits(_symbols(shown[i : i + 256])) for i in range(0, len(shown), 256)])
        return pd.DataFrame({"logit": np.floor(np.clip(z, -LARGEST_LOGIT, LARGEST_LOGIT) * LOGIT_STEPS).astype(np.int64), "secret": y})

    judged = held.groupBy(shares).applyInPandas(judge, "logit bigint, secret double").groupBy("logit", "secret").count().orderBy("logit", "secret").toPandas()
    _calibrate(net, judged["logit"].to_numpy() / LOGIT_STEPS, judged["secret"].to_numpy(), judged["count"].to_numpy(), recall)
    return net


def scan_secrets(docs: DataFrame, network: CharacterNetwork | None, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row the key and ``spans``: kind, start, end (code points, end exclusive) and score.

    Spans are ordered by start, then kind.  Those of the patterns have score 1.  A null text
    counts as empty; rows with null or repeated keys are kept as they come.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)
    order = {kind: i for i, kind in enumerate([*PATTERNS, LEARNED])}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for part in slices(batches):
            found, asked, seen = [], [], []
            for i, x in enumerate(texts(part.column(1))):
                spans = pattern_spans(x)
                found.append([(kind, a, b, 1.0) for kind, a, b in spans])
                if net is not None:
                    for a, b, known in candidates(x, spans):
                        if not known:
                            asked.append((i, a, b, len(seen)))
                            seen += windows(x, a, b)
            if seen:
                best = np.maximum.reduceat(net.scores(seen), [first for *_, first in asked])  # over a candidate's pieces
                for (i, a, b, _), score in zip(asked, best, strict=True):
                    if score >= net.threshold:
                        found[i].append((LEARNED, a, b, float(score)))
            rows = [[dict(zip(("kind", "start", "end", "score"), s, strict=True)) for s in sorted(spans, key=lambda s: (s[1], order[s[0]]))] for spans in found]
            kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(rows, kind)], ["key", "spans"])

    kind = docs.schema[key].dataType.simpleString()
    return docs.select(key, text).mapInArrow(run, f"key {kind}, spans {_SPANS}").withColumnRenamed("key", key)
