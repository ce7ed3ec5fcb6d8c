"""Loading the export and settings tables from a folder and cleaning them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from orderlens.operators.cleaning import CleanedLines, clean_order_lines, report_amounts, report_lines
from orderlens.sources.raw import conform, normalize_headers, read_raw_order_lines
from orderlens.sources.tables import read_table, table_path


def raw_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export `order_lines` of a folder, null tokens as NULL."""
    return read_raw_order_lines(spark, table_path(base_dir, "order_lines"))


def cleaned(spark: SparkSession, base_dir: str) -> CleanedLines:
    """The folder's export cleaned with its own status map and brackets."""
    return clean_order_lines(
        raw_lines(spark, base_dir),
        read_table(spark, base_dir, "status_map"),
        read_table(spark, base_dir, "revenue_brackets"),
    )


def cleaned_lines(spark: SparkSession, base_dir: str, amounts: bool = True) -> DataFrame:
    """The cleaned lines for one report; without `amounts` none of the columns derived from them."""
    return report_lines(
        raw_lines(spark, base_dir),
        read_table(spark, base_dir, "status_map"),
        read_table(spark, base_dir, "revenue_brackets"),
        amounts=amounts,
    )


def cleaned_amounts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Only the amounts of the cleaned lines."""
    return report_amounts(raw_lines(spark, base_dir))


def exported_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    """The raw export with declared columns, every text as exported, null tokens included."""
    return conform(normalize_headers(read_table(spark, base_dir, "order_lines")))


def to_long(section: str, df: DataFrame, key: str | None, measures: Sequence[str], rank: str | None = None) -> DataFrame:
    """A small result in long form (section, key, rank, metric, value, text): numeric
    measures in `value`, text measures in `text`, so results of any shape stack."""
    k = F.col(key).cast("string") if key else F.lit(None).cast("string")
    r = F.col(rank).cast("int") if rank else F.lit(None).cast("int")
    cells = []
    for m in measures:
        numeric = isinstance(df.schema[m].dataType, NumericType)
        value = F.col(m).cast("double") if numeric else F.lit(None).cast("double")
        text = F.lit(None).cast("string") if numeric else F.col(m).cast("string")
        cells.append(F.struct(F.lit(m).alias("metric"), value.alias("value"), text.alias("text")))
    return df.select(F.lit(section).alias("section"), k.alias("key"), r.alias("rank"), F.explode(F.array(*cells)).alias("m")).select(
        "section", "key", "rank", "m.metric", "m.value", "m.text"
    )


def stack(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
