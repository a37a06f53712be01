"""Reproducible splits and resampling driven by the portable hash ``uniform``.

Nothing here uses ``rand()`` or ``monotonically_increasing_id``: every decision is a
function of the row's keys, so results do not change with partitioning, retries or
the number of executors.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from encore.functions.hashing import uniform
from encore.functions.ranking import rank_within_groups


def _below_fraction(rank: F.Column, n: F.Column, fraction: float) -> F.Column:
    """rank < fraction * n, evaluated in exact decimal arithmetic."""
    return rank.cast("decimal(20,0)") < F.lit(Decimal(str(fraction))) * n.cast("decimal(20,0)")


def random_split(df: DataFrame, keys: Sequence[str], train: float = 0.8, purpose: str = "split") -> DataFrame:
    """Add ``split`` = 'train' when uniform(purpose, keys) < train, else 'test'."""
    return df.withColumn("split", F.when(uniform(purpose, *keys) < train, "train").otherwise("test"))


def stratified_split(
    df: DataFrame, label: str, keys: Sequence[str], train: float = 0.8, purpose: str = "split"
) -> DataFrame:
    """Exact per-class split: rows ranked by (u, keys) train when rank < train * class size."""
    ranked = rank_within_groups(df.withColumn("_u", uniform(purpose, *keys)), [label], "_u", list(keys), "_rank", "_n")
    return ranked.withColumn(
        "split", F.when(_below_fraction(F.col("_rank"), F.col("_n"), train), "train").otherwise("test")
    ).drop("_u", "_rank", "_n")


def sample_per_group(
    df: DataFrame, group: str, keys: Sequence[str], tie_cols: Sequence[str], fraction: float = 0.75, purpose: str = "sample"
) -> DataFrame:
    """Rows of each group ranked by (u, ties) and kept when rank < fraction * group size."""
    ranked = rank_within_groups(df.withColumn("_u", uniform(purpose, *keys)), [group], "_u", list(tie_cols), "rank", "_n")
    return ranked.where(_below_fraction(F.col("rank"), F.col("_n"), fraction)).drop("_u", "_n")


def class_counts(df: DataFrame, label: str) -> dict:
    """Rows per class value (a handful of scalars brought to the driver)."""
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def downsample(
    df: DataFrame, label: str, keys: Sequence[str], ratio: float = 2.0, majority=0, minority=1, purpose: str = "downsample"
) -> DataFrame:
    """Keep every non-majority row; keep a majority row when u < ratio * n_minority / n_majority."""
    counts = class_counts(df, label)
    n_min, n_maj = counts.get(minority, 0), counts.get(majority, 0)
    rate = (ratio * n_min) / n_maj if n_maj else 0.0
    return df.where((F.col(label) != majority) | (uniform(purpose, *keys) < F.lit(rate)))


def upsample(
    df: DataFrame,
    label: str,
    keys: Sequence[str],
    trials: int = 20,
    p: float = 0.1,
    majority=0,
    minority=1,
    copy_col: str = "copy",
    purpose: str = "upsample",
) -> DataFrame:
    """Emit majority rows once and minority rows Binomial(trials, p) times (hash-driven).

    The copy count is the number of trials t in 1..trials with u(purpose, keys, t) < p;
    a count of zero drops the row.  Rows of any other label are not emitted.
    """
    hits = F.size(F.filter(F.sequence(F.lit(1), F.lit(trials)), lambda t: uniform(purpose, *keys, t) < F.lit(p)))
    copies = F.when(F.col(label) == majority, F.lit(1)).when(F.col(label) == minority, hits).otherwise(F.lit(0))
    # slice(..., 1, 0) is empty, which drops the row; the copies are counted once per row.
    return df.withColumn(copy_col, F.explode(F.slice(F.sequence(F.lit(1), F.lit(trials)), 1, copies)))


def hybrid_resample(df: DataFrame, label: str, keys: Sequence[str], ratio: float = 2.0, trials: int = 20, p: float = 0.1) -> DataFrame:
    """Downsample the majority class, then upsample the minority class."""
    return upsample(downsample(df, label, keys, ratio), label, keys, trials, p)


def class_weights(df: DataFrame, label: str, weights: dict | None = None, default: float = 1.0, weight_col: str = "weight") -> DataFrame:
    """Attach a per-class observation weight (20 for class 1 unless told otherwise)."""
    weights = {1: 20.0} if weights is None else weights
    w = None
    for cls, value in weights.items():
        w = (F.when if w is None else w.when)(F.col(label) == cls, F.lit(float(value)))
    w = F.lit(float(default)) if w is None else w.otherwise(F.lit(float(default)))
    return df.withColumn(weight_col, w.cast("double"))


def fold_column(keys: Sequence[str], folds: int, purpose: str = "fold", name: str = "fold") -> F.Column:
    """floor(folds * u(purpose, keys)): copies of a row share a fold."""
    return F.floor(F.lit(folds) * uniform(purpose, *keys)).cast("int").alias(name)
