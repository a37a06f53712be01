"""Session-level helpers: where jobs write their tables and how lineage is cut.

Jobs that "write a table" write Parquet under a shared folder and return the table
read back from storage, so the result is durable and later stages start from files
instead of re-running the lineage.  The folder comes from the session:

* ``spark.encore.tablesDir`` if set, else
* ``<spark.checkpoint.dir>/encore-tables``.

On a cluster ``spark.checkpoint.dir`` must name a shared file system (HDFS, S3, ...).
Only when it is unset *and* Spark runs in local mode does the session get a fresh
temporary folder, which is the behaviour tests and laptops want.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_RUN_ID = uuid.uuid4().hex[:12]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's reliable checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir`` (or the context's current checkpoint folder).  A new
    temporary folder is created only in local mode when nothing is configured.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder (HDFS, S3, ...) "
                "so checkpoints and written tables survive executor loss"
            )
        configured = tempfile.mkdtemp(prefix="encore-checkpoints-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def tables_dir(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    configured = spark.conf.get("spark.encore.tablesDir", None)
    if configured:
        return configured.rstrip("/")
    return checkpoint_dir(spark).rstrip("/") + "/encore-tables"


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-reused path for a table written in this run."""
    return f"{tables_dir(spark)}/{name}/run-{_RUN_ID}-{uuid.uuid4().hex[:8]}"


def write_table(df: DataFrame, name: str, path: str | None = None, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet (to ``path`` or a fresh path) and return it read back.

    Reading back cuts the lineage: downstream stages and retries start from the files.
    """
    spark = df.sparkSession
    target = path or new_table_path(spark, name)
    writer = df.write.mode("errorifexists" if path is None else "overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(target)
    return spark.read.parquet(target)


def write_bucketed(df: DataFrame, name: str, key: str, order: list[str]) -> DataFrame:
    """Write ``df`` as a table bucketed by ``key`` and sorted by ``order``, and return it.

    Joins and aggregates by ``key`` then need no shuffle of this table.
    """
    spark = df.sparkSession
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = new_table_path(spark, name)
    table = f"{name}_{path.rsplit('-', 2)[-2]}_{path.rsplit('-', 1)[-1]}"
    df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(*order).option("path", path).saveAsTable(table)
    return spark.table(table)


def reliable_checkpoint(df: DataFrame) -> DataFrame:
    """``df.checkpoint()`` into the session's shared checkpoint folder (never local)."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
