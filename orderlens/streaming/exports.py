"""Reading export files incrementally as a stream.

Exports land as Parquet files in one folder, each holding the raw order-line
columns. The stream reads them with the declared raw schema (a stream's schema is
never inferred) and turns the null tokens into NULL, exactly as the batch reader
does; progress through the folder is kept in the query's checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.sources.raw import RAW_SCHEMA, null_tokens_to_null

# How a job runs: process every file present and stop, or poll on an interval.
AVAILABLE_NOW = {"availableNow": True}


def read_export_stream(spark: SparkSession, landing_dir: str, max_files_per_trigger: int | None = None, as_exported: bool = False) -> DataFrame:
    """Streaming DataFrame of the raw lines of every export file in `landing_dir`,
    oldest file first; null tokens become NULL unless texts are wanted `as_exported`."""
    reader = spark.readStream.schema(RAW_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    rows = reader.parquet(landing_dir)
    return rows if as_exported else null_tokens_to_null(rows)


def checkpoint_location(spark: SparkSession, explicit: str | None, label: str) -> str:
    """The given checkpoint folder, else one named after the job under the session's
    shared checkpoint folder (stable across restarts, so a rerun resumes)."""
    if explicit:
        return explicit
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir or pass a checkpoint folder")
    return f"{base.rstrip('/')}/streams/{label}"
