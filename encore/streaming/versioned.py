"""Idempotent, restartable table updates on plain Parquet.

A ``VersionedTable`` is a folder with immutable snapshots, changes and a commit log::

    <root>/snapshots/<key>-<id>/         Parquet files of one version of the table
    <root>/changes/<level>/<key>-<id>/   Parquet files of the rows that one or more batches changed
    <root>/_commits/<key>                one small file per applied batch, naming the folders of its version

``commit`` stores a whole version.  ``append`` stores only what a batch changes, so a batch costs
what it holds and not what the table holds; readers merge the changes, and now and then as many as
``fan_out`` of one level are merged into one of the next.

A batch is applied by writing its rows and only then its commit file, which is
filled under a hidden name and then renamed.  A crash thus leaves at most an orphan
folder of rows and a hidden file, and the batch is simply applied again.  A
batch whose key is already committed is skipped, which makes re-runs and replays of
the same micro-batch no-ops.  Keys sort in application order (zero-padded batch ids
or ISO dates).  File operations go through Hadoop's FileSystem API, so the root may
be on HDFS, S3 or any other Hadoop file system.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession


FAN_OUT = 128


class VersionedTable:
    """A table at ``root``.  ``merge`` turns the rows of several changes into the table's rows, in any order of rows."""

    def __init__(self, spark: SparkSession, root: str, merge: Callable[[DataFrame], DataFrame] | None = None, fan_out: int = FAN_OUT):
        self.merge, self.fan_out = merge, fan_out
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._fs = self._Path(self.root).getFileSystem(conf)

    def _commit_dir(self):
        return self._Path(f"{self.root}/_commits")

    def committed_keys(self) -> list[str]:
        """Keys of applied batches, in application order."""
        d = self._commit_dir()
        if not self._fs.exists(d):
            return []
        names = [st.getPath().getName() for st in self._fs.listStatus(d)]
        return sorted(n for n in names if not n.startswith("."))

    def _read_marker(self, key: str) -> list[str]:
        jvm = self.spark.sparkContext._jvm
        stream = self._fs.open(self._Path(f"{self.root}/_commits/{key}"))
        try:
            lines = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).lines().toList()
            paths = [path for path in lines if path]
        finally:
            stream.close()
        if not paths:
            raise RuntimeError(f"commit file {self.root}/_commits/{key} is empty; restore it or remove it to apply its batch again")
        return paths

    def is_committed(self, key: str) -> bool:
        return self._fs.exists(self._Path(f"{self.root}/_commits/{key}"))

    def latest_paths(self) -> list[str]:
        """Folders that make up the latest version, oldest first."""
        keys = self.committed_keys()
        return self._read_marker(keys[-1]) if keys else []

    def _read(self, paths: list[str], schema: str | None = None) -> DataFrame:
        reader = self.spark.read.schema(schema) if schema else self.spark.read
        rows = reader.parquet(*paths)
        return rows if len(paths) == 1 else self.merge(rows)

    def current(self, schema: str | None = None) -> DataFrame | None:
        """The latest committed version, or None before the first commit."""
        paths = self.latest_paths()
        return self._read(paths, schema) if paths else None

    def commit(self, key: str, df: DataFrame) -> str:
        """Write ``df`` as the version for batch ``key`` and record the commit."""
        path = f"{self.root}/snapshots/{key}-{uuid.uuid4().hex[:8]}"
        df.write.parquet(path)
        self._record(key, [path])
        return path

    def append(self, key: str, changes: DataFrame) -> None:
        """Write the rows that batch ``key`` changes and record the commit; ``merge`` combines them with earlier ones."""
        paths, level = self.latest_paths(), 0
        paths.append(self._write_changes(key, level, changes))
        while len(same := [p for p in paths if f"/changes/{level}/" in p]) >= self.fan_out:
            merged = self._write_changes(key, level + 1, self._read(same, changes.schema))
            paths, level = [*(p for p in paths if p not in same), merged], level + 1
        self._record(key, paths)

    def _write_changes(self, key: str, level: int, rows: DataFrame) -> str:
        path = f"{self.root}/changes/{level}/{key}-{uuid.uuid4().hex[:8]}"
        rows.write.option("compression", "zstd").parquet(path)
        return path

    def _record(self, key: str, paths: list[str]) -> None:
        marker = self._Path(f"{self.root}/_commits/{key}")
        hidden = self._Path(f"{self.root}/_commits/.{key}-{uuid.uuid4().hex[:8]}")
        out = self._fs.create(hidden, False)
        try:
            out.write(bytearray("\n".join(paths).encode("utf-8")))
        finally:
            out.close()
        if not self._fs.rename(hidden, marker):
            raise RuntimeError(f"batch {key} of {self.root} was committed by another run")
