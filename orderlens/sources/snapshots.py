"""A keyed table kept as numbered Parquet snapshots in one folder.

Each merge writes a complete new snapshot `snapshot-<n>` beside the old ones and
readers take the highest-numbered snapshot that finished writing (has `_SUCCESS`).
A stopped merge therefore never leaves a half-written table visible, and older
snapshots stay for audit or rollback.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

_NAME = re.compile(r"^snapshot-(\d+)$")


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def committed_snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    fs, root, jvm = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    found = []
    for status in fs.listStatus(root):
        m = _NAME.match(status.getPath().getName())
        if m and status.isDirectory() and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            found.append(int(m.group(1)))
    return sorted(found)


def latest_snapshot_path(spark: SparkSession, table_dir: str) -> str | None:
    found = committed_snapshots(spark, table_dir)
    return f"{table_dir.rstrip('/')}/snapshot-{found[-1]:08d}" if found else None


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    path = latest_snapshot_path(spark, table_dir)
    return spark.read.parquet(path) if path else None


def _all_snapshots(spark: SparkSession, table_dir: str) -> list[int]:
    """Numbers of every snapshot folder, finished or not."""
    fs, root, _ = _fs(spark, table_dir)
    if not fs.exists(root):
        return []
    return sorted(int(m.group(1)) for st in fs.listStatus(root) if (m := _NAME.match(st.getPath().getName())))


def write_next(df: DataFrame, table_dir: str, partition_by: Sequence[str] = ()) -> str:
    """Writes `df` as the next snapshot, numbered after every existing folder, so a
    folder left half-written by a stopped merge is skipped rather than reused."""
    spark = df.sparkSession
    found = _all_snapshots(spark, table_dir)
    nxt = (found[-1] + 1) if found else 1
    path = f"{table_dir.rstrip('/')}/snapshot-{nxt:08d}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(path)
    return path
