"""Integrity manifest of stored data files: base name, size and MD5 digest.

Files are listed from the file system's metadata (empty files included). Digests are
computed by streaming each file in fixed-size chunks inside the executors, so files of
any size are covered with bounded memory (a whole-file `md5(content)` would be limited
to 2 GB per file).
"""

from __future__ import annotations

import hashlib
import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

# Executors need not have this package installed: its task functions travel by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

CHUNK_BYTES = 8 << 20


def _open(path: str):
    from pyarrow import fs

    if path.startswith("file:"):
        local = path[len("file:"):]
        while local.startswith("//"):
            local = local[1:]
        return fs.LocalFileSystem().open_input_stream(local)
    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_stream(inner)


def _digest(path: str) -> str:
    h = hashlib.md5()
    with _open(path) as stream:
        while True:
            chunk = stream.read(CHUNK_BYTES)
            if not chunk:
                break
            h.update(chunk)
    return h.hexdigest()


def _digests(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame(
            {
                "file_name": batch["path"].map(lambda p: p.rstrip("/").rsplit("/", 1)[-1]),
                "size_bytes": batch["length"].astype("int64"),
                "md5": batch["path"].map(_digest),
            }
        )


def list_files(spark: SparkSession, path: str) -> list[tuple[str, int]]:
    """(path, size) of every visible file under `path`, recursively (names starting with
    `.` or `_` excluded, as Spark's readers skip them). File metadata only, listed the
    way Spark's own file index lists a table; empty files are included."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = []
    it = fs.listFiles(root, True)
    while it.hasNext():
        st = it.next()
        p = st.getPath()
        parts = p.toUri().getPath()[len(root.toUri().getPath()):].strip("/").split("/")
        if not any(part.startswith((".", "_")) for part in parts if part):
            found.append((p.toString(), int(st.getLen())))
    return found


def file_checksums(spark: SparkSession, path: str) -> DataFrame:
    """One row per visible file under `path`: base name, size and MD5. Files are read
    by the executors, spread over the cluster's task slots."""
    files = list_files(spark, path)
    listing = spark.createDataFrame(files, "path STRING, length BIGINT")
    spread = listing.repartition(max(1, min(len(files), spark.sparkContext.defaultParallelism)), "path")
    return spread.mapInPandas(_digests, "file_name STRING, size_bytes BIGINT, md5 STRING")
