"""Connected components of a large graph of links, by repeated star contraction.

Every task first connects the links that it holds, which leaves few rounds to do.  Rounds join by
sorting: a graph that looks small in its files can be large in memory, so none is sent to all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.runtime import write_table

#: Links that a task connects at a time, about.
LINKS_AT_ONCE = 1 << 20


def connected(i: np.ndarray, j: np.ndarray, size: int) -> np.ndarray:
    """For each of ``size`` rows the first row that links (i, j) connect it with."""
    first = np.arange(size)
    while True:
        a, b, before = first[i], first[j], first.copy()
        least = np.minimum(a, b)
        np.minimum.at(first, a, least)
        np.minimum.at(first, b, least)
        first = first[first]
        if (first == before).all():
            return first


def _stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links (a, b) to the smallest node, which connect nodes as the given links do."""

    def star(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        ends = np.concatenate([batch.column(name).to_numpy() for name in ("a", "b") for batch in held])
        nodes, place = np.unique(ends, return_inverse=True)
        smallest = nodes[connected(*np.split(place, 2), len(nodes))]
        return pa.RecordBatch.from_arrays([pa.array(x[nodes != smallest]) for x in (nodes, smallest)], ["a", "b"])

    held, rows = [], 0
    for batch in batches:
        held, rows = [*held, batch], rows + batch.num_rows
        if rows >= LINKS_AT_ONCE:
            yield star(held)
            held, rows = [], 0
    if held:
        yield star(held)


def _towards_smallest(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Link each node's neighbours to the smallest node among them and itself."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v"))
    if larger_only:
        both = both.union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
        smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        return both.join(smallest.hint("merge"), "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
    smallest = both.groupBy("u").agg(F.min("v").alias("m"))  # here v < u
    joined = both.join(smallest.hint("merge"), "u")
    return joined.where("v != m").select(F.col("v").alias("a"), F.col("m").alias("b")).union(smallest.select(F.col("u").alias("a"), F.col("m").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, for nodes in ``links`` (a, b).

    The direction and repetition of links don't matter.  Nodes that are their own component
    are left out, as are links with a null end.  Each round shortens all paths and is written
    to the shared folder; the number of rounds grows with the logarithm of the graph.
    """
    edges = links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = write_table(edges.mapInArrow(_stars, "a bigint, b bigint").distinct(), "component_links"), None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or not state[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
        larger = _towards_smallest(edges, larger_only=True).where("a != b").distinct()
        edges = write_table(_towards_smallest(larger, larger_only=False).distinct(), "component_links")
