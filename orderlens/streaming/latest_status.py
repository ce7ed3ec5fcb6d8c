"""Streaming upsert of line versions into a keyed table.

Each micro-batch is merged into the snapshot table by line_index: per line the
newer version replaces the older and export times are united. The merge is
idempotent, so a batch replayed after a stop (output written, commit not yet
recorded) leaves the table as it was; the checkpoint records which files were
consumed, so nothing is read twice or skipped.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from orderlens.operators.versions import merge_latest_versions, read_latest_versions
from orderlens.streaming.exports import AVAILABLE_NOW, checkpoint_location, read_export_stream


def start_latest_status_stream(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts merging every new export file into the latest-version table at `table_dir`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest_versions(batch.select("line_index", "order_id", "status", "exported_at"), table_dir)

    rows = read_export_stream(spark, landing_dir, max_files_per_trigger, as_exported=True)
    return (
        rows.writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_dir, "latest-line-status"))
        .trigger(**trigger)
        .start()
    )


def read_latest_status(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current latest-version table."""
    return read_latest_versions(spark, table_dir)
