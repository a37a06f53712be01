"""Mixing sources to target weights by Poisson replication.

Each source gets a repetition rate: its target share of the characters divided by its
present share.  Each document is then repeated a Poisson-distributed number of times with
that mean.  The count comes from inverting the distribution at a uniform number hashed
from the document's key and a seed, so a repeated or restarted run gives the same mixture,
and no source has to be gathered in one place.  Finally all copies are dealt out and
ordered by a hash of document, copy and seed, which shuffles the mixture globally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from encore.llm.common import bind
from encore.runtime import write_table

#: Target shares are in proportion to present shares to this power: below 1 lifts small sources.
TEMPERING = 0.7
#: Largest mean that is tabulated; a larger one is split into a sum of independent smaller ones.
LARGEST_MEAN = 8.0
#: Terms of the distribution function that are tabulated; beyond them its value is 1 in double precision.
_TERMS = 48
_TWO_53 = float(1 << 53)


def repetition_rates(docs: DataFrame, source: str = "source", text: str = "text", weights: dict[str, float] | None = None, tempering: float = TEMPERING) -> DataFrame:
    """Per source: documents, characters, target share and mean repetition ``rate``.

    ``weights`` gives target weights by source name; sources that it leaves out get 0.
    Without it, the target is the present share to the power ``tempering``.  The mixture
    keeps the corpus's size in characters.  A null source is a source of its own, which
    ``weights`` can't name; one without characters has rate 1.
    """
    sizes = docs.groupBy(F.col(source).alias("source")).agg(F.count("*").alias("documents"), F.coalesce(F.sum(F.length(text)), F.lit(0)).alias("chars"))
    if weights is None:
        weight = F.pow(F.col("chars").cast("double"), F.lit(tempering))
    else:
        weight = F.lit(0.0)
        for name, value in weights.items():
            weight = F.when(F.col("source") == name, float(value)).otherwise(weight)
    sizes = sizes.withColumn("weight", weight)
    totals = sizes.agg(F.sum("weight").alias("all_weight"), F.sum("chars").alias("all_chars"))  # one row
    share = F.when(F.col("all_weight") > 0, F.col("weight") / F.col("all_weight")).otherwise(0.0)
    rate = F.when(F.col("chars") > 0, share * F.col("all_chars") / F.col("chars")).otherwise(1.0)
    return sizes.join(F.broadcast(totals)).select("source", "documents", "chars", share.alias("target_share"), rate.alias("rate"))


def poisson_table(rate: Column) -> Column:
    """Values of the Poisson distribution function at 0, 1, 2, ... for a mean below about 16."""
    start = F.struct(F.exp(-rate).alias("term"), F.array(F.exp(-rate)).alias("sums"))
    step = lambda acc, k: F.struct((acc["term"] * rate / k).alias("term"), F.concat(acc["sums"], F.array(F.element_at(acc["sums"], -1) + acc["term"] * rate / k)).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(_TERMS)), start, step, lambda acc: acc["sums"])


def poisson_count(table: Column, uniform: Column) -> Column:
    """The smallest count whose distribution function exceeds ``uniform``."""
    return bind(uniform, lambda u: F.size(F.filter(table, lambda p: p <= u)))


def poisson_sum(table: Column, parts: Column, seed: int, identity: list[Column]) -> Column:
    """Sum of ``parts`` independent counts, each from a uniform number hashed from the row's identity."""
    uniform = lambda part: F.shiftrightunsigned(F.xxhash64(F.lit(seed), *identity, part), 11) / F.lit(_TWO_53)
    return F.aggregate(F.sequence(F.lit(1), parts), F.lit(0), lambda total, part: total + poisson_count(table, uniform(part)))


def mix_sources(docs: DataFrame, key: str = "doc_id", source: str = "source", text: str = "text", weights: dict[str, float] | None = None, tempering: float = TEMPERING, seed: int = 17) -> DataFrame:
    """The shuffled mixture: every column of ``docs``, with documents repeated by their source's rate.

    A row appears 0, 1 or more times.  Equal rows get equal counts; a null key is hashed
    like any other value.  An empty table gives an empty mixture.
    """
    parts = F.greatest(F.ceil(F.col("rate") / LARGEST_MEAN), F.lit(1)).cast("int")
    rates = repetition_rates(docs, source, text, weights, tempering).withColumn("parts", parts).select("source", "parts", poisson_table(F.col("rate") / F.col("parts")).alias("table"))
    rates = write_table(rates, "mixing_rates")  # its size is then known, and Spark broadcasts it only if it is small
    identity = [F.col(f"row.{key}"), F.length(f"row.{text}")]
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"))
    counted = rows.join(rates, F.col(f"row.{source}").eqNullSafe(F.col("source"))).withColumn("copies", poisson_sum(F.col("table"), F.col("parts"), seed, identity))
    copies = counted.where("copies > 0").select("row", F.explode(F.sequence(F.lit(1), F.col("copies"))).alias("copy"))
    dealt = copies.select("row", F.xxhash64(F.lit(seed + 1), *identity, F.col("copy")).alias("place"))
    return dealt.repartition("place").sortWithinPartitions("place").select("row.*")
