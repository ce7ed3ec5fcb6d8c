"""Streaming cleaning: export files in, cleaned lines out, exactly once.

Every cleaning step except the amount fill and cap looks at one row only, so it runs
per micro-batch unchanged. The fill value and cap are settings of a running stream,
taken from the latest batch cleaning audit: a median that moved with every file
would rewrite lines already delivered. Exact copies (equal line_index and
exported_at) are dropped with streaming deduplication, which remembers the key of every
line: an export may arrive weeks late, so no line is too old to be new. The sink is Spark's file sink, whose commit log makes output exactly-once
across restarts; readers of the folder see committed files only.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.cleaning import CLEANED_COLUMNS, EXPORT_ROW_KEY, Bracket, finish_lines, read_brackets, type_lines
from orderlens.streaming.exports import AVAILABLE_NOW, checkpoint_location, read_export_stream


def clean_stream(
    rows: DataFrame,
    status_map: DataFrame | Mapping[str, str],
    brackets: DataFrame | Sequence[Bracket],
    amount_fill: float | None,
    amount_cap: float | None,
) -> DataFrame:
    """Cleaned lines of a stream of raw rows, with order year and month for partitioning."""
    deduped = rows.dropDuplicates(list(EXPORT_ROW_KEY))
    lines = finish_lines(type_lines(deduped, status_map), read_brackets(brackets), amount_fill, amount_cap)
    return lines.select(*CLEANED_COLUMNS, F.year("order_date").alias("year"), F.month("order_date").alias("month"))


def start_clean_stream(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    status_map: DataFrame | Mapping[str, str],
    brackets: DataFrame | Sequence[Bracket],
    amount_fill: float | None,
    amount_cap: float | None,
    checkpoint_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the cleaning stream from `landing_dir` into `output_dir` (Parquet,
    partitioned by order year and month). Restarting with the same checkpoint
    resumes after the last committed batch."""
    cleaned = clean_stream(read_export_stream(spark, landing_dir, max_files_per_trigger), status_map, brackets, amount_fill, amount_cap)
    return (
        cleaned.writeStream.format("parquet")
        .outputMode("append")
        .partitionBy("year", "month")
        .option("path", output_dir)
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_dir, "clean-order-lines"))
        .trigger(**trigger)
        .start()
    )


def read_cleaned_stream_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """The committed cleaned lines written by the stream, in the cleaned table's columns."""
    return spark.read.parquet(output_dir).select(*CLEANED_COLUMNS)
