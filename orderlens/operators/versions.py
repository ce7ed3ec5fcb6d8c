"""Re-exported lines: choosing the latest version per line, merging new exports into
a keyed table, and profiling how late lines reach the export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.money import percent, revenue_or_zero
from orderlens.functions.parsing import parse_decimal, parse_order_date
from orderlens.functions.quantiles import grouped_quantiles
from orderlens.functions.text import standardize_text
from orderlens.operators.cleaning import DELIVERED, status_groups
from orderlens.sources.snapshots import read_latest, write_next

LATEST_COLUMNS = ("line_index", "order_id", "status", "exported_at", "versions", "first_exported_at")


def line_states(rows: DataFrame, payload: Sequence[str] = ("order_id",)) -> DataFrame:
    """Per line_index: the latest version as a struct (greatest exported_at, then greatest
    status with NULL lowest, then the payload), the first export time and the sorted
    distinct export times. Exact copies count once. Two partially aggregated passes:
    per (line, export time), then per line."""
    per_export = rows.groupBy("line_index", "exported_at").agg(
        F.max(F.struct("status", *payload)).alias("_v")
    )
    latest = F.struct(F.col("exported_at"), F.col("_v.status").alias("status"), *[F.col(f"_v.{p}").alias(p) for p in payload])
    return per_export.groupBy("line_index").agg(
        F.max(latest).alias("latest"),
        F.min("exported_at").alias("first_exported_at"),
        F.array_sort(F.collect_set("exported_at")).alias("export_times"),
    )


def combine_states(states: DataFrame) -> DataFrame:
    """Merges several state rows of one line (an old table row and new exports) into one.
    Each line has only a handful of versions, so the merged arrays stay small."""
    return states.groupBy("line_index").agg(
        F.max("latest").alias("latest"),
        F.min("first_exported_at").alias("first_exported_at"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("export_times")))).alias("export_times"),
    )


def latest_view(states: DataFrame, payload: Sequence[str] = ("order_id",)) -> DataFrame:
    """The table's public columns from line states."""
    extra = [F.col(f"latest.{p}").alias(p) for p in payload if p != "order_id"]
    return states.select(
        "line_index",
        F.col("latest.order_id").alias("order_id"),
        F.col("latest.status").alias("status"),
        F.col("latest.exported_at").alias("exported_at"),
        F.size("export_times").cast("bigint").alias("versions"),
        "first_exported_at",
        *extra,
    )


def latest_line_version(rows: DataFrame) -> DataFrame:
    """One row per line_index with its most recent version, whatever the arrival order."""
    return latest_view(line_states(rows))


def merge_latest_versions(rows: DataFrame, table_dir: str, payload: Sequence[str] = ("order_id",)) -> str:
    """Upserts export rows into the keyed table at `table_dir`: per line_index the newer
    version replaces the older and the export times are united, so merging the same
    rows again leaves the table's content unchanged. Returns the new snapshot path."""
    spark = rows.sparkSession
    new = line_states(rows, payload)
    old = read_latest(spark, table_dir)
    merged = new if old is None else combine_states(old.select(*new.columns).unionByName(new))
    return write_next(merged, table_dir)


def read_latest_versions(spark, table_dir: str, payload: Sequence[str] = ("order_id",)) -> DataFrame:
    states = read_latest(spark, table_dir)
    if states is None:
        raise FileNotFoundError(f"no committed snapshot under {table_dir}")
    return latest_view(states, payload)


def export_lag_profile(rows: DataFrame, late_days: int = 7) -> DataFrame:
    """Per order month: lines, the longest and the median and 99th-percentile lag in
    days from order day to export day, and lines later than `late_days`."""
    dated = rows.withColumn("_d", parse_order_date("order_date")).where(F.col("_d").isNotNull())
    lagged = dated.select(
        F.date_format("_d", "yyyy-MM").alias("period"),
        F.datediff(F.to_date("exported_at"), F.col("_d")).alias("lag_days"),
    )
    summary = lagged.groupBy("period").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("lag_days").cast("int").alias("max_lag_days"),
        F.count_if(F.col("lag_days") > late_days).alias("late_lines"),
    )
    quantiles = grouped_quantiles(lagged, ["period"], "lag_days", {"p50_lag_days": 0.5, "p99_lag_days": 0.99})
    return summary.join(quantiles, "period").select(
        "period", "lines", "max_lag_days", "late_lines", percent(F.col("late_lines"), F.col("lines")).alias("late_percent"), "p50_lag_days", "p99_lag_days"
    )


def graded_versions(rows: DataFrame, status_map) -> DataFrame:
    """Each exported row's line_index, exported_at, status, order_id, order month (period),
    status_group and amount, unreadable or missing amounts being 0, with no fill or cap."""
    grouped = status_groups(rows.withColumn("_cleaned", standardize_text("status")), status_map, column="_cleaned")
    period = F.date_format(parse_order_date("order_date"), "yyyy-MM").alias("period")
    amount = F.coalesce(parse_decimal("amount"), F.lit(0.0)).alias("amount")
    return grouped.select("line_index", "exported_at", "status", "order_id", period, "status_group", amount)


_VERSION = ("exported_at", "status", "order_id", "period", "status_group", "amount")


def latest_versions(versions: DataFrame) -> DataFrame:
    """The latest version of each line; of several exported at once, the one with the greatest status."""
    return versions.groupBy("line_index").agg(F.max(F.struct(*_VERSION)).alias("v")).select("line_index", "v.*")


def revenue_restatement(versions: DataFrame) -> DataFrame:
    """Delivered revenue per month as first and as last reported, and how many lines moved.

    One aggregation finds the first and the latest version of every line, whatever the order in which
    they arrive; each then counts in its own month.
    """
    version = F.struct(*_VERSION)
    ends = versions.groupBy("line_index").agg(F.min(version).alias("first"), F.max(version).alias("latest"))
    delivered = lambda v: F.coalesce(F.col(f"{v}.status_group") == DELIVERED, F.lit(False))
    stays = delivered("first") & delivered("latest") & F.col("first.period").eqNullSafe(F.col("latest.period"))

    def side(v: str) -> Column:
        counted = F.when(delivered(v), F.col(f"{v}.amount"))
        return F.struct(F.lit(v).alias("side"), F.col(f"{v}.period").alias("period"), counted.alias("amount"), (delivered(v) & ~stays).alias("moved"))

    sides = ends.select(F.explode(F.array(side("first"), side("latest"))).alias("s")).select("s.*").where("period is not null")
    is_first = F.col("side") == "first"
    totals = sides.groupBy("period").agg(
        revenue_or_zero(F.when(is_first, F.col("amount"))).alias("first_revenue"),
        revenue_or_zero(F.when(~is_first, F.col("amount"))).alias("latest_revenue"),
        F.count_if(~is_first & F.col("moved")).alias("lines_gained"),
        F.count_if(is_first & F.col("moved")).alias("lines_lost"),
    )
    change = percent(F.col("latest_revenue") - F.col("first_revenue"), F.col("first_revenue"))
    return totals.select("period", "first_revenue", "latest_revenue", change.alias("change_percent"), "lines_gained", "lines_lost")
