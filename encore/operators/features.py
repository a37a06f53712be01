"""Audio-feature sidecars, typed feature tables, correlation and pruning.

A feature family is delivered as rows of ``(track_ref, family, feature_values)`` plus a
sidecar listing one ``name,type`` line per value and a last line for the track column.
The sidecar is fixed-size metadata; it is the only thing read onto the driver, to build
column names and types.  Feature rows stay distributed throughout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Sidecar type tokens and the Spark types they declare.
TYPE_TOKENS = {"real": "DOUBLE", "NUMERIC": "DOUBLE", "string": "STRING", "STRING": "STRING"}
WHITESPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _strip(c: F.Column) -> F.Column:
    return F.regexp_replace(c, WHITESPACE, "")


def feature_column_name(k: F.Column) -> F.Column:
    return F.format_string("feature_%04d", k)


def attribute_lines(attributes: DataFrame) -> DataFrame:
    """Sidecar lines split into (family, line_no, source_name, type_token)."""
    stripped = _strip(F.col("line"))
    return attributes.select(
        "family",
        "line_no",
        F.substring_index(stripped, ",", 1).alias("source_name"),
        _strip(F.regexp_extract(stripped, r"^[^,]*,(.*)$", 1)).alias("type_token"),
    )


def attribute_schemas(attributes: DataFrame) -> DataFrame:
    """(family, position, source_name, column_name, spark_type) per sidecar line.

    Unknown type tokens fail the job with the family named.  The window per family
    covers one sidecar, a fixed handful of lines.
    """
    lines = attribute_lines(attributes.dropDuplicates(["family", "line_no"]))
    w = Window.partitionBy("family").orderBy("line_no")
    positioned = lines.withColumn("position", (F.row_number().over(w) - 1).cast("int")).withColumn(
        "last", F.max("line_no").over(Window.partitionBy("family"))
    )
    mapping = F.create_map(*[x for kv in TYPE_TOKENS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    looked_up = F.try_element_at(mapping, F.col("type_token"))
    spark_type = F.when(looked_up.isNotNull(), looked_up).otherwise(
        F.raise_error(F.concat(F.lit("unknown type token '"), F.coalesce(F.col("type_token"), F.lit("")),
                               F.lit("' in feature family "), F.col("family")))
    )
    return positioned.select(
        "family",
        "position",
        "source_name",
        F.when(F.col("line_no") == F.col("last"), F.lit("track_id"))
        .otherwise(feature_column_name(F.col("position")))
        .alias("column_name"),
        spark_type.cast("string").alias("spark_type"),
    )


def attribute_types(attributes: DataFrame) -> DataFrame:
    """Distinct stripped type tokens with their line and family counts."""
    return attribute_lines(attributes).groupBy(F.col("type_token")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("family").alias("families")
    )


def family_lengths(attributes: DataFrame) -> DataFrame:
    """Expected number of values per family: sidecar lines minus the track line."""
    return attributes.dropDuplicates(["family", "line_no"]).groupBy("family").agg(
        (F.count(F.lit(1)) - 1).cast("int").alias("expected")
    )


def length_violations(features: DataFrame, attributes: DataFrame) -> DataFrame:
    """Feature rows whose value count differs from their sidecar, or without a sidecar.

    The per-family length table has one row per family (fixed-size metadata), so it is
    broadcast.
    """
    lengths = F.broadcast(family_lengths(attributes))
    return (
        features.join(lengths, "family", "left")
        .select("track_ref", "family", F.size("feature_values").cast("int").alias("n_values"), "expected")
        .where(F.col("expected").isNull() | ~F.col("n_values").eqNullSafe(F.col("expected")))
    )


def unquote(ref: F.Column) -> F.Column:
    """Remove one leading and one trailing single quote."""
    head = F.when(ref.startswith("'"), ref.substr(F.lit(2), F.length(ref))).otherwise(ref)
    return F.when(head.endswith("'"), head.substr(F.lit(1), F.length(head) - 1)).otherwise(head)


def typed_features(features: DataFrame, family: str, schema_rows: Sequence[tuple[str, str]]) -> DataFrame:
    """Distinct rows of ``family`` with the sidecar's length, as named typed columns.

    ``schema_rows`` is the family's (column_name, spark_type) list in position order,
    its last entry being the track column.
    """
    value_cols = [(n, t) for n, t in schema_rows if n != "track_id"]
    d = len(value_cols)
    rows = features.where((F.col("family") == family) & (F.size("feature_values") == d)).select(
        unquote(F.col("track_ref")).alias("track_id"), "feature_values"
    ).distinct()
    return rows.select(
        "track_id",
        *[F.col("feature_values")[i].cast(t.lower()).alias(n) for i, (n, t) in enumerate(value_cols)],
    )


def complete_rows(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows whose ``cols`` are all non-null and not NaN."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> list[list[float | None]]:
    """Pearson correlation of complete rows as a d x d list (None where a column is constant).

    Columns are centred and scaled first, since MLlib takes very small variances for zero.
    Uses MLlib's distributed Gramian aggregation, so it scales to wide tables; only
    the d x d result reaches the driver.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.stat import Correlation

    d = len(cols)
    complete = complete_rows(df.select(*cols), cols)
    if complete.limit(2).count() < 2:
        return [[None] * d for _ in range(d)]
    traits = complete.agg(*[F.struct(F.min(c).alias("low"), F.max(c).alias("high"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("spread")).alias(f"_{i}") for i, c in enumerate(cols)]).first()
    constant = [t["low"] == t["high"] or not t["spread"] for t in traits]
    scaled = complete.select(*[((F.col(c) - t["mean"]) / (1.0 if fixed else t["spread"])).alias(c) for c, t, fixed in zip(cols, traits, constant, strict=True)])
    vec = VectorAssembler(inputCols=list(cols), outputCol="_v", handleInvalid="skip").transform(scaled)
    m = Correlation.corr(vec, "_v", "pearson").head()[0].toArray()
    out: list[list[float | None]] = []
    for i in range(d):
        row = []
        for j in range(d):
            v = float(m[i][j])
            row.append(None if v != v or constant[i] or constant[j] else max(-1.0, min(1.0, v)))
        out.append(row)
    return out


def correlation_long(spark, cols: Sequence[str], matrix: list[list[float | None]]) -> DataFrame:
    """The matrix as (feature_a, feature_b, corr) rows."""
    rows = [(a, b, matrix[i][j]) for i, a in enumerate(cols) for j, b in enumerate(cols)]
    return spark.createDataFrame(rows, "feature_a string, feature_b string, corr double")


def prune_correlated(cols: Sequence[str], matrix: list[list[float | None]], threshold: float = 0.95) -> list[int]:
    """Positions kept by greedy pruning of signed correlations above ``threshold``.

    Each round counts, per remaining column, the remaining columns (itself included)
    correlated above the threshold, drops the column with the highest count (lowest
    position on ties) and stops when no count exceeds 1.
    """
    keep = list(range(len(cols)))

    def above(i: int, j: int) -> bool:
        v = matrix[i][j]
        return v is not None and v > threshold

    while True:
        counts = [(sum(1 for j in keep if above(i, j)), i) for i in keep]
        best = max((c for c, _ in counts), default=0)
        if best <= 1:
            return keep
        drop = min(i for c, i in counts if c == best)
        keep.remove(drop)


def binary_label(col: F.Column, positive: str) -> F.Column:
    """1 on an exact match with ``positive``, else 0 (null included)."""
    return F.when(col == F.lit(positive), 1).otherwise(0).cast("int")


def select_features(df: DataFrame, prefix: str = "feature_", indexes: Sequence[int] | None = None, keep: Sequence[str] = ()) -> DataFrame:
    """Project ``keep`` columns plus feature columns chosen by name prefix or position."""
    feats = [c for c in df.columns if c.startswith(prefix)]
    if indexes is not None:
        feats = [feats[i] for i in indexes]
    return df.select(*keep, *feats)


def assemble_features(df: DataFrame, cols: Sequence[str], output: str = "features", skip_invalid: bool = False) -> DataFrame:
    """Pack numeric columns into one vector.

    By default a null value is an error; with ``skip_invalid`` rows holding a null or
    NaN are dropped instead.
    """
    from pyspark.ml.feature import VectorAssembler

    handle = "skip" if skip_invalid else "error"
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle).transform(df)
