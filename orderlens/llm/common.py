"""Helpers shared by the text operators: words, bounded row groups and cutting lineage."""

from __future__ import annotations

import gc
import os
import tempfile
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: A word is a run of anything but ASCII white space. `bytes.split()` splits at the same characters.
WORD = r"[^\x20\x09-\x0D]+"


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """The words of a text, in order, A-Z in lower case if asked; none for a null text."""
    found = text.encode("utf-8", "surrogatepass") if text else b""
    return (found.lower() if lower else found).split()


def row_groups(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut into a few rows each, so that few texts become Python values at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def with_columns(batch: pa.RecordBatch, keep: list[str], **added: pa.Array) -> pa.RecordBatch:
    """Columns of a batch followed by new ones of the same length."""
    arrays = [batch.column(name) for name in keep]
    return pa.RecordBatch.from_arrays([*arrays, *added.values()], names=[*keep, *added])


def send_few_texts(spark: SparkSession, rows: int = 1000) -> None:
    """Let the session send Python workers at most `rows` rows at a time.

    By default these are 10,000, whatever their length, and an executor holds the texts of a batch
    several times for each of its tasks. Spark reads the setting when a result is computed, so it stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)


def document_columns(docs: DataFrame, *names: str) -> DataFrame:
    """Only the named columns, so that other columns never reach a worker or clash with results."""
    send_few_texts(docs.sparkSession)
    return docs.select(*(docs[name] for name in names))


def rows_with(docs: DataFrame, keys: DataFrame, key: str, how: str = "left_semi", most: int = 4_000_000) -> DataFrame:
    """The rows of `docs` whose key is among `keys` (or, with "left_anti", is not).

    `keys` is counted, so it should be cheap to read. Up to `most` keys, each a number, are sent to
    all executors, which spares the texts a shuffle; beyond that both sides are shuffled.
    """
    few = keys.select(key).distinct()
    return docs.join(F.broadcast(few) if keys.count() <= most else few, key, how)


def broadcast_if_small(df: DataFrame, most: int = 2_000_000) -> DataFrame:
    """A table of a few numbers a row, sent whole to all executors if it has up to `most` rows.

    It is counted, so it should be cheap to read. A larger one is joined by a shuffle.
    """
    return F.broadcast(df) if df.count() <= most else df


def filter_texts(docs: DataFrame, keep: Callable[[list], list[bool]]) -> DataFrame:
    """The rows of `docs`, all columns as they are, for whose texts `keep` says so."""

    def choose(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in row_groups(batches):
            yield rows.filter(pa.array(keep(rows.column("text").to_pylist()), pa.bool_()))

    send_few_texts(docs.sparkSession)
    return docs.mapInArrow(choose, docs.schema)


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows written once to the session's shared checkpoint folder, without their lineage.

    Executors may be lost afterwards. Spark deletes the shuffle files of earlier steps only when
    neither Python nor the driver's JVM holds their DataFrames any more, so both are asked to collect
    garbage; otherwise a loop could fill the executors' disks. The folder is `spark.checkpoint.dir`; a local session that
    names none gets a temporary one. Spark deletes the files with the DataFrame if
    `spark.cleaner.referenceTracking.cleanCheckpoints` is set.
    """
    set_checkpoint_dir(df.sparkSession)
    written = df.checkpoint()
    del df  # its shuffle files can go now, unless the caller still holds it
    gc.collect()
    written.sparkSession._jvm.System.gc()
    return written


def set_checkpoint_dir(spark: SparkSession) -> None:
    context = spark.sparkContext
    if context.getCheckpointDir() is None:
        folder = spark.conf.get("spark.checkpoint.dir", None)
        if folder is None:
            if not context.master.startswith("local"):
                raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
            folder = tempfile.mkdtemp(prefix="checkpoints-")
        context.setCheckpointDir(folder)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a tokenizer file in `folder`, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def load_tokenizer(path: str):
    """A tokenizer of the `tokenizers` library that neither cuts nor pads, on one thread."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class Remembered:
    """Values of strings that repeat a lot, such as words, each computed once while there is room.

    `compute` gets a list of different strings. The first `entries` of them stay in memory for the
    life of the worker process; later ones are computed for each group of rows anew.
    """

    def __init__(self, compute: Callable[[list], Iterable], entries: int = 1_000_000, known: dict | None = None):
        self.compute = compute
        self.entries = entries
        self.known = dict(known or {})

    def values(self, rows: list[list]) -> list[list]:
        """For each row, a list of strings, the list of their values."""
        new = [string for string in set().union(*rows) if string not in self.known]
        room = max(0, self.entries - len(self.known))
        self.known.update(zip(new, self.compute(new)))
        found = [list(map(self.known.__getitem__, row)) for row in rows]
        for string in new[room:]:
            del self.known[string]
        return found
