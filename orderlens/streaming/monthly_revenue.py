"""Streaming delivered revenue per order month, each line counted once at its latest
version.

A re-export can change a line's status long after the line was first counted, so a
plain streaming sum would count it twice. A streaming aggregation keyed by
line_index keeps every version of a line in the state store (a line has only a
handful), each tagged with the time of the micro-batch that brought it. The rows it
updates in a batch go to `foreachBatch`, where the version counted before is the best
one that arrived earlier; when the best version changed, two change rows are written,
one taking the old contribution out of its month and one adding the new. Everything
runs inside the JVM with built-in expressions. A replayed batch has the same batch
time and state, so it rewrites its change folder with identical rows. Money travels
as whole micro-units (amount * 10^6 as BIGINT), so retractions cancel exactly, and
the monthly table is the sum of all change rows.

Only the per-line state is keyed, so hot SKUs or states never meet in one task.
With millions of lines per day, use the RocksDB state store provider.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from orderlens.functions.parsing import parse_decimal, parse_order_date
from orderlens.functions.text import standardize_text
from orderlens.operators.cleaning import DELIVERED, status_groups
from orderlens.streaming.exports import AVAILABLE_NOW, checkpoint_location, read_export_stream

MICROS = 1_000_000



def line_facts(rows: DataFrame, status_map) -> DataFrame:
    """Per raw row: what decides the version (export time, raw status, order id) and
    what the line contributes (order month, delivered or not, amount in micro-units,
    0 when the amount is missing or unreadable)."""
    grouped = status_groups(rows.withColumn("_status_clean", standardize_text("status")), status_map, column="_status_clean")
    micros = (parse_decimal("amount").try_cast("decimal(38,6)") * F.lit(MICROS)).try_cast("bigint")
    return grouped.select(
        "line_index",
        F.unix_micros(F.col("exported_at").cast("timestamp")).alias("exported_us"),
        F.col("status").isNotNull().alias("has_status"),
        F.coalesce(F.col("status"), F.lit("")).alias("status"),
        "order_id",
        F.date_format(parse_order_date("order_date"), "yyyy-MM").alias("period"),
        (F.col("status_group") == F.lit(DELIVERED)).alias("delivered"),
        F.coalesce(micros, F.lit(0).cast("bigint")).alias("micros"),
    )


VERSION_FIELDS = ("exported_us", "has_status", "status", "order_id", "period", "delivered", "micros")


def line_versions(rows: DataFrame, status_map) -> DataFrame:
    """Streaming aggregation: every version of each line seen so far, with its arrival."""
    facts = line_facts(rows, status_map).withColumns({"order_id": F.coalesce("order_id", F.lit("")), "arrived": F.current_timestamp()})
    version = F.struct(*VERSION_FIELDS, "arrived")
    return facts.groupBy("line_index").agg(F.collect_set(version).alias("versions"))


def _best(versions: Column) -> Column:
    # Greatest export time, then greatest status (NULL lowest), then order id.
    return F.array_max(F.transform(versions, lambda v: F.struct(*[v[f].alias(f) for f in VERSION_FIELDS])))


def version_changes(updated: DataFrame) -> DataFrame:
    """Change rows for lines whose best version moved in the latest batch."""
    versions = F.col("versions")
    latest = F.array_max(F.transform(versions, lambda v: v["arrived"]))
    earlier = F.filter(versions, lambda v: v["arrived"] < latest)
    pairs = updated.select(_best(earlier).alias("old"), _best(versions).alias("new")).where(
        F.col("old").isNull() | (F.col("old") != F.col("new"))
    )

    def contribution(v: str, sign: int) -> Column:
        delivered = F.col(f"{v}.delivered")
        return F.when(
            F.col(v).isNotNull(),
            F.struct(
                F.col(f"{v}.period").alias("period"),
                F.when(delivered, F.col(f"{v}.micros") * sign).otherwise(F.lit(0)).cast("bigint").alias("delivered_micros"),
                F.when(delivered, F.lit(sign)).otherwise(F.lit(0)).cast("bigint").alias("delivered_lines"),
                F.lit(sign).cast("bigint").alias("all_lines"),
            ),
        )

    return pairs.select(F.explode(F.array_compact(F.array(contribution("old", -1), contribution("new", 1)))).alias("c")).select("c.*")


def start_monthly_revenue_stream(
    spark: SparkSession,
    landing_dir: str,
    changes_dir: str,
    status_map: DataFrame | Mapping[str, str],
    checkpoint_dir: str | None = None,
    trigger: Mapping = AVAILABLE_NOW,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Starts the stream that writes each batch's monthly change rows to
    `changes_dir/batch=<id>`, replacing that folder if the batch is replayed."""

    def write_changes(updated: DataFrame, batch_id: int) -> None:
        version_changes(updated).write.mode("overwrite").parquet(f"{changes_dir.rstrip('/')}/batch={batch_id}")

    versions = line_versions(read_export_stream(spark, landing_dir, max_files_per_trigger), status_map)
    return (
        versions.writeStream.outputMode("update")
        .foreachBatch(write_changes)
        .option("checkpointLocation", checkpoint_location(spark, checkpoint_dir, "monthly-revenue"))
        .trigger(**trigger)
        .start()
    )


def monthly_revenue_table(changes: DataFrame) -> DataFrame:
    """Sums change rows into one row per month that has at least one line."""
    totals = changes.where(F.col("period").isNotNull()).groupBy("period").agg(
        F.sum(F.col("delivered_micros").cast("decimal(38,0)")).alias("_micros"),
        F.sum("delivered_lines").alias("delivered_lines"),
        F.sum("all_lines").alias("all_lines"),
    )
    return totals.where(F.col("all_lines") > 0).select(
        "period",
        (F.col("_micros") / F.lit(MICROS)).cast("double").alias("delivered_revenue"),
        F.col("delivered_lines").cast("bigint"),
        F.col("all_lines").cast("bigint"),
    )


def read_monthly_revenue(spark: SparkSession, changes_dir: str) -> DataFrame:
    """The monthly table from the committed change rows."""
    return monthly_revenue_table(spark.read.parquet(changes_dir))


def batch_monthly_revenue(rows: DataFrame, status_map) -> DataFrame:
    """The same table computed in one batch over all rows: the latest version per line
    by the same ordering, then grouped by month."""
    facts = line_facts(rows, status_map)
    order = F.struct("exported_us", "has_status", "status", F.coalesce("order_id", F.lit("")), "period", "delivered", "micros")
    latest = facts.groupBy("line_index").agg(F.max(order).alias("v")).select("v.*")
    contrib = latest.select(
        "period",
        F.when(F.col("delivered"), F.col("micros")).otherwise(F.lit(0)).alias("delivered_micros"),
        F.when(F.col("delivered"), 1).otherwise(0).cast("bigint").alias("delivered_lines"),
        F.lit(1).cast("bigint").alias("all_lines"),
    )
    return monthly_revenue_table(contrib)
