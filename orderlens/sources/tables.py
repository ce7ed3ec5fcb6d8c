"""Locating tables, reading the small settings tables, and scratch folders."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

# Settings tables (status map, brackets, targets) are turned into literal
# expressions. They are collected only up to this many rows; larger ones are
# joined instead or rejected with a clear error.
SETTINGS_ROW_LIMIT = 10_000


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base_dir, name))


def collect_bounded(df: DataFrame, limit: int = SETTINGS_ROW_LIMIT) -> list | None:
    """All rows of a settings table, or None when it has more than `limit` rows."""
    rows = df.limit(limit + 1).collect()
    return None if len(rows) > limit else rows


def staged(df: DataFrame, label: str) -> DataFrame:
    """The rows written once as Parquet to a fresh scratch folder, for plans that read them often."""
    path = scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bounded_tasks(spark: SparkSession, rows: int, most: int = 500_000) -> Iterator[None]:
    """For steps run inside the block that group whole lines of a table with `rows` rows.

    A grouping task holds its lines in memory, many times larger than in their file. With a fixed
    number of tasks that memory would grow with the table, so a large table is cut into more: `most`
    rows each, at about 64 bytes a row in Parquet. The session's own settings return afterwards.
    """
    if rows <= most:
        yield
        return
    before = {key: spark.conf.get(key) for key in ("spark.sql.shuffle.partitions", "spark.sql.files.maxPartitionBytes")}
    tasks = max(-(-rows // most), int(before["spark.sql.shuffle.partitions"]))
    try:
        for key, value in zip(before, (tasks, 64 * most)):
            spark.conf.set(key, str(value))
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unused folder under the session's shared checkpoint folder.

    On a cluster the checkpoint folder is shared storage. Only in local mode,
    where the machine is the cluster, is a local temporary folder set when the
    session names none.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        sc = spark.sparkContext
        found = sc.getCheckpointDir()
        if found:
            base = found
        elif sc.master.startswith("local"):
            base = tempfile.mkdtemp(prefix="orderlens-")
            sc.setCheckpointDir(base)
        else:
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job output and checkpoints")
    return f"{base.rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"
