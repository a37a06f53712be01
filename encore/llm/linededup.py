"""Removal of repeated passages: runs of whole lines with 50 words or more.

A line goes if it lies in a run of lines with at least ``LEAST_WORDS`` words that occurs
earlier, by document key and position.  The first occurrence of a run stays whole, also if
the run overlaps itself, as in a text that repeats one line.  A blank line goes with the
line before it, and neither blank lines nor trailing white space tell runs apart.

Boundaries are chosen by content.  Over the hashes of a text's lines rolls a window of just
enough words, and the smallest hash in it marks a boundary.  What stands before or after the
window has no say in this, so a run that moves to another place keeps its boundaries.

1. Each line contributes the shortest run of enough words that starts with it and the
   shortest that ends with it, as a chunk around the boundary that lies in it.
2. Boundaries that occur at one place alone drop out with all their chunks.
3. The text of the other chunks is compared by SHA-256 digests; those that occur earlier go.

This finds runs of any length.  A repeated run holds the same chunks at both places, and
together they cover it exactly: a line that is too close to the run's end to start a chunk
in it lies in the chunk that ends with the run.

Groupings combine on the map side, so a passage that many documents share stays cheap.  The
tables in between grow with the corpus, so they are written and joined by sorting at every
size; Spark can then split the rows of a passage that very many documents share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import bind
from encore.runtime import write_table

#: Words from which a repeated run of lines is removed.
LEAST_WORDS = 50

_LAST = (1 << 63) - 1


def text_lines(text: Column) -> Column:
    """The lines with their following blank lines; joined by newlines they give the text."""
    return F.split(text, r"\n(?=[^\S\n]*\S)")


def _reach(words: Column, least_words: int) -> Column:
    """For each line the last one of the shortest run from there with enough words, or the number of lines or more."""
    steps = least_words.bit_length()  # all lines but the first have a word, so runs are short
    doubled = lambda sums, width: F.transform(sums, lambda n, i: n + F.coalesce(F.get(sums, i + width), F.lit(0)))

    def search(levels: list[Column]) -> Column:
        """Go as far as the sum stays too small, by halving steps; ``levels`` has the sums of 1, 2, 4, ... lines."""
        if len(levels) < steps:
            return bind(doubled(levels[-1], 1 << (len(levels) - 1)), lambda sums: search([*levels, sums]))

        def further(at: Column, k: int) -> Column:
            total = at["words"] + F.coalesce(F.get(levels[k], at["at"]), F.lit(0))
            return bind(total, lambda n: F.when(n < least_words, F.struct((at["at"] + (1 << k)).alias("at"), n.alias("words"))).otherwise(at))

        def walk(at: Column, k: int) -> Column:
            return bind(further(at, k), lambda a: walk(a, k - 1)) if k >= 0 else at["at"]

        start = lambda i: F.struct(i.cast("int").alias("at"), F.lit(0).alias("words"))
        return F.transform(words, lambda _, i: bind(start(i), lambda at: walk(at, steps - 1)))

    return search([words])


def line_windows(text: Column, least_words: int = LEAST_WORDS) -> Column:
    """The shortest runs of enough words from and up to each line, as an array of (start, end, digest, boundary).

    The boundary is the line with the smallest hash in the run, as (hash, line).
    """

    def windows(lines: Column) -> Column:
        last = F.size(lines) - 1
        words = F.transform(lines, lambda line: F.regexp_count(line, F.lit(r"\S+")))
        return bind(words, lambda w: bind(_reach(w, least_words), lambda ends: bind(_reach(F.reverse(w), least_words), lambda back: bind(marks(lines), lambda m: both(lines, m, last, ends, back)))))

    def marks(lines: Column) -> Column:
        return F.transform(lines, lambda line, i: F.struct(F.xxhash64(line).alias("hash"), i.alias("line")))

    def both(lines: Column, marks: Column, last: Column, ends: Column, back: Column) -> Column:
        span = lambda start, end: F.struct(start.cast("int").alias("start"), end.cast("int").alias("end"))
        forward = F.filter(F.transform(ends, lambda end, i: span(i, end)), lambda s: s["end"] <= last)
        backward = F.filter(F.transform(back, lambda far, i: span(last - far, last - i)), lambda s: (s["start"] >= 0) & (F.get(ends, s["start"]) != s["end"]))
        return F.transform(F.concat(forward, backward), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), digest(lines, s).alias("digest"), F.array_min(within(marks, s)).alias("boundary")))

    def within(values: Column, s: Column) -> Column:
        return F.slice(values, s["start"] + 1, s["end"] - s["start"] + 1)

    def digest(lines: Column, s: Column) -> Column:
        return F.substring(F.unhex(F.sha2(F.array_join(within(lines, s), "\n"), 256)), 1, 16)

    def trimmed(lines: Column) -> Column:
        return F.transform(lines, lambda line: F.rtrim(line, F.lit(" \t\n\u000b\u000c\r")))

    return bind(trimmed(text_lines(text)), windows)


def _occurrence(key: Column, document: Column, start: Column) -> Column:
    """Order of occurrences: by document key (null last), then document, then position, in one number."""
    within = F.shiftleft(document.bitwiseAND((1 << 24) - 1), 31) + start
    return F.coalesce(key.cast("bigint"), F.lit(_LAST)).cast("decimal(19,0)") * F.lit(1 << 55).cast("decimal(17,0)") + within.cast("decimal(17,0)")


def repeated_windows(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Runs of lines that occur earlier: ``document`` (a hash of key and text), ``start`` and ``end``."""
    rows = docs.where(F.col(text).isNotNull()).select(F.col(key).alias("key"), F.xxhash64(F.col(key), F.col(text)).alias("document"), F.explode(line_windows(F.col(text), least_words)).alias("window"))
    place = lambda line: _occurrence(F.col("key"), F.col("document"), F.col(line))
    found = rows.select("document", "window.start", "window.end", "window.digest", F.col("window.boundary.hash").alias("boundary"), place("window.start").alias("occurrence"), place("window.boundary.line").alias("place"))
    found = write_table(found, "line_windows")  # finding them is most of the work
    boundaries = found.groupBy("boundary").agg(F.min("place").alias("first"), F.max("place").alias("last")).where("first < last").select("boundary")
    windows = write_table(found.join(write_table(boundaries, "repeated_boundaries").hint("merge"), "boundary", "left_semi").drop("boundary", "place"), "compared_windows")
    repeated = windows.groupBy("digest").agg(F.min("occurrence").alias("first"), F.max("occurrence").alias("last")).where("first < last").select("digest", "first")
    joined = windows.join(write_table(repeated, "repeated_windows").hint("merge"), "digest")
    return joined.where("occurrence > first + end - start").select("document", "start", "end")  # not if it overlaps the first


def remove_repeated_passages(docs: DataFrame, key: str = "doc_id", text: str = "text", least_words: int = LEAST_WORDS) -> DataFrame:
    """Every row with its text freed of repeated passages, and ``removed_chunks``, the number of gaps.

    All columns of ``docs`` are kept.  A null text stays null, and an empty one empty.  A
    text that consists of repeats alone becomes empty.  Rows that repeat both key and text
    count as one document and are treated alike; ``key`` must be an integer or null.
    """
    removals = repeated_windows(docs, key, text, least_words).groupBy("document").agg(F.collect_set(F.struct("start", "end")).alias("removals"))
    removals = write_table(removals, "removed_windows")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), F.xxhash64(F.col(key), F.col(text)).alias("document"))
    joined = rows.join(removals.hint("merge"), "document", "left")

    def clean(lines: Column) -> Column:
        removed = F.flatten(F.transform("removals", lambda s: F.sequence(s["start"], s["end"])))
        return bind(F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), removed), lambda left: F.struct(F.array_join(F.transform(left, lambda i: F.get(lines, i)), "\n").alias("text"), gaps(left, F.size(lines)).alias("gaps")))

    def gaps(left: Column, size: Column) -> Column:
        """Stretches of numbers below ``size`` that are missing."""
        ends = F.concat(left, F.array(size))
        return bind(ends, lambda e: F.size(F.filter(F.transform(e, lambda x, i: x - F.coalesce(F.get(left, i - 1), F.lit(-1))), lambda step: step > 1)))

    cleaned = joined.select("row", F.when(F.col("removals").isNotNull(), bind(text_lines(F.col(f"row.{text}")), clean)).alias("cleaned"))
    own = F.when(F.col("cleaned").isNull(), F.col(f"row.{text}")).otherwise(F.col("cleaned.text"))
    columns = [own.alias(c) if c == text else F.col(f"row.`{c}`") for c in docs.columns if c != "removed_chunks"]
    return cleaned.select(*columns, F.coalesce("cleaned.gaps", F.lit(0)).alias("removed_chunks"))
