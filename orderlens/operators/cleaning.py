"""Cleaning operators for raw order-line exports, and the cleaning pipeline.

Every step is a DataFrame-to-DataFrame function built from Spark SQL expressions.
The pipeline needs three data-dependent values (null fractions for the sparse
column rule, the amount median used as fill, and the 0.99 quantile used as cap);
they are computed by a few aggregate passes over the deduplicated, typed lines, which
are written once as Parquet under the session's checkpoint folder, and applied as
literals in one final projection over that staged table.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.functions.parsing import parse_decimal, parse_flag, parse_order_date, parse_quantity
from orderlens.functions.quantiles import exact_quantiles, interpolate, order_statistics, quantile_ranks
from orderlens.functions.text import UNKNOWN, as_column, standardize_text
from orderlens.sources.tables import bounded_tasks, collect_bounded, scratch_dir, staged

# Text columns that are upper-cased, stripped and given UNKNOWN when missing.
TEXT_DIMENSIONS = (
    "status",
    "fulfilment",
    "sales_channel",
    "ship_service_level",
    "category",
    "size",
    "ship_city",
    "ship_state",
)

# Columns of the cleaned table, in order.
CLEANED_COLUMNS = (
    "line_index",
    "order_id",
    "order_date",
    "status",
    "status_group",
    "fulfilment",
    "sales_channel",
    "ship_service_level",
    "sku",
    "category",
    "size",
    "ship_city",
    "ship_state",
    "qty",
    "amount",
    "total_value",
    "revenue_category",
    "b2b",
    "customer_id",
    "exported_at",
)

OTHER_GROUP = "OTHER"
DELIVERED = "DELIVERED"


# --- single steps -----------------------------------------------------------


def remove_duplicates(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drops rows repeating another row in every column (nulls equal), or in `subset`
    when the caller knows those columns identify a row."""
    if not subset:
        return df.dropDuplicates()
    # a plain aggregate: unlike dropDuplicates with a subset, its plan may stand on both
    # sides of a set operation, and columns nobody reads are still pruned
    others = [F.first(c).alias(c) for c in df.columns if c not in subset]
    return df.groupBy(*subset).agg(*others).select(*df.columns) if others else df.distinct()


def parse_dates(df: DataFrame, column: str = "order_date") -> DataFrame:
    """`d-m-yy` text to DATE; unparseable or impossible dates become NULL."""
    return df.withColumn(column, parse_order_date(column))


def add_date_features(df: DataFrame, column: str = "order_date") -> DataFrame:
    """Year, month, month name, day, weekday name, ISO week and quarter; all NULL
    when the date is NULL (they are never filled from other rows)."""
    d = F.col(column)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "month_name": F.date_format(d, "MMMM"),
            "day": F.dayofmonth(d),
            "day_of_week": F.date_format(d, "EEEE"),
            "week_number": F.weekofyear(d),
            "quarter": F.quarter(d),
        }
    )


def fix_quantity(df: DataFrame, column: str = "qty") -> DataFrame:
    return df.withColumn(column, parse_quantity(column))


def normalize_b2b(df: DataFrame, column: str = "b2b") -> DataFrame:
    return df.withColumn(column, parse_flag(column))


def standardize_columns(df: DataFrame, columns: Iterable[str] = TEXT_DIMENSIONS) -> DataFrame:
    """Standardizes the listed text columns that exist; absent ones are skipped."""
    present = [c for c in columns if c in df.columns]
    return df.withColumns({c: standardize_text(c) for c in present}) if present else df


def status_group_lookup(mapping: Mapping[str, str], status: str | Column = "status") -> Column:
    """Exact lookup of the (cleaned) status in a literal map; OTHER when absent."""
    if not mapping:
        return F.lit(OTHER_GROUP)
    entries = [x for k, v in sorted(mapping.items()) for x in (F.lit(k), F.lit(v))]
    return F.coalesce(F.try_element_at(F.create_map(*entries), as_column(status)), F.lit(OTHER_GROUP))


def status_groups(
    df: DataFrame,
    status_map: DataFrame | Mapping[str, str],
    column: str = "status",
    output: str = "status_group",
) -> DataFrame:
    """Adds the status group of each line. A small map becomes a literal lookup inside
    the projection; a map too large to hold as a literal is joined on its key."""
    if isinstance(status_map, Mapping):
        return df.withColumn(output, status_group_lookup(status_map, column))
    rows = collect_bounded(status_map.select("raw_status", "status_group"))
    if rows is not None:
        return df.withColumn(output, status_group_lookup({r[0]: r[1] for r in rows}, column))
    keyed = status_map.select(F.col("raw_status").alias("_status_key"), F.col("status_group").alias("_group"))
    joined = df.join(keyed, F.col(column) == F.col("_status_key"), "left")
    return joined.withColumn(output, F.coalesce("_group", F.lit(OTHER_GROUP))).drop("_status_key", "_group")


@dataclass(frozen=True)
class Bracket:
    label: str
    lower: float
    upper: float
    ordinal: int


DEFAULT_BRACKET_EDGES = (0.0, 250.0, 500.0, 1000.0, 2500.0, 5000.0, 999999.0)


def brackets_from_edges(edges: Sequence[float] = DEFAULT_BRACKET_EDGES) -> list[Bracket]:
    """Left-closed brackets with labels derived from the edges: `<250`, `250-500`, ..., `5000+`."""
    out = []
    for i, (lo, hi) in enumerate(zip(edges, edges[1:])):
        fmt = lambda x: f"{x:g}"
        if i == 0:
            label = f"<{fmt(hi)}"
        elif i == len(edges) - 2:
            label = f"{fmt(lo)}+"
        else:
            label = f"{fmt(lo)}-{fmt(hi)}"
        out.append(Bracket(label, float(lo), float(hi), i + 1))
    return out


def read_brackets(brackets: DataFrame | Sequence[Bracket]) -> list[Bracket]:
    if not isinstance(brackets, DataFrame):
        return list(brackets)
    rows = collect_bounded(brackets.select("label", "lower_bound", "upper_bound", "ordinal"))
    if rows is None:
        raise ValueError("the bracket table is a settings table and must stay small")
    return sorted((Bracket(r[0], r[1], r[2], r[3]) for r in rows), key=lambda b: (b.lower, b.ordinal))


def bracket_label(brackets: Sequence[Bracket], amount: str | Column = "amount") -> Column:
    """The label of the bracket with lower <= amount < upper, else NULL."""
    x = as_column(amount)
    expr = None
    for b in brackets:
        cond = (x >= F.lit(b.lower)) & (x < F.lit(b.upper))
        expr = F.when(cond, F.lit(b.label)) if expr is None else expr.when(cond, F.lit(b.label))
    return expr if expr is not None else F.lit(None).cast("string")


def bracket_ordinal(brackets: Sequence[Bracket], label: str | Column = "revenue_category") -> Column:
    entries = [x for b in brackets for x in (F.lit(b.label), F.lit(b.ordinal))]
    if not entries:
        return F.lit(None).cast("int")
    return F.try_element_at(F.create_map(*entries), as_column(label))


def add_revenue_bracket(df: DataFrame, brackets, column: str = "amount", output: str = "revenue_category") -> DataFrame:
    return df.withColumn(output, bracket_label(read_brackets(brackets), column))


def add_total_value(df: DataFrame, amount: str = "amount", qty: str = "qty", output: str = "total_value") -> DataFrame:
    return df.withColumn(output, F.col(amount) * F.col(qty).cast("double"))


def sku_prefix(sku: str | Column = "sku") -> Column:
    """Text before the first hyphen; the whole text without one; '' when it starts with one."""
    return F.substring_index(as_column(sku), "-", 1)


def add_category_from_sku(df: DataFrame, sku: str = "sku", output: str = "category_extracted") -> DataFrame:
    return df.withColumn(output, sku_prefix(sku))


def null_counts(df: DataFrame, columns: Sequence[str] | None = None) -> tuple[int, dict[str, int]]:
    """Row count and per-column null counts in one aggregate."""
    columns = list(columns or df.columns)
    row = df.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(columns)]).first()
    return row["_rows"], {c: row[f"_n{i}"] for i, c in enumerate(columns)}


def sparse_columns(rows: int, nulls: Mapping[str, int], threshold: float = 0.5) -> list[str]:
    """Columns whose null fraction is strictly above the threshold."""
    if rows == 0:
        return []
    return [c for c, n in nulls.items() if n / rows > threshold]


def drop_sparse_columns(df: DataFrame, threshold: float = 0.5) -> tuple[DataFrame, list[str]]:
    rows, nulls = null_counts(df)
    dropped = sparse_columns(rows, nulls, threshold)
    return df.drop(*dropped), dropped


def numeric_fills(df: DataFrame, columns: Sequence[str], strategy: str = "median") -> dict[str, float | None]:
    """What NULLs of each column become: its mean, exact median or zero (unknown strategies
    mean median); None for a column without values."""
    if not columns:
        return {}
    if strategy == "zero":
        return {c: 0.0 for c in columns}
    if strategy == "mean":
        row = df.agg(*[F.avg(c).alias(c) for c in columns]).first()
        return {c: row[c] for c in columns}
    return {c: q[0] for c, q in exact_quantiles(df, {c: [0.5] for c in columns}).items()}


def categorical_fills(df: DataFrame, columns: Sequence[str], strategy: str = "mode") -> dict[str, str]:
    """What NULLs of each text column become. `mode`: the most frequent value, the smallest on
    ties, UNKNOWN without values. Any other strategy: UNKNOWN. Modes come from one partially
    aggregated count per (column, value), so a hot value never gathers its rows in one task."""
    fills = {c: UNKNOWN for c in columns}
    if strategy == "mode" and columns:
        cells = F.explode(F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).cast("string").alias("v")) for c in columns]))
        counts = df.select(cells.alias("s")).select("s.*").where(F.col("v").isNotNull()).groupBy("c", "v").count()
        best = counts.groupBy("c").agg(F.min_by("v", F.struct(-F.col("count"), F.col("v"))).alias("v")).collect()
        fills.update({r["c"]: r["v"] for r in best})
    return fills


def impute(df: DataFrame, fills: Mapping[str, object]) -> DataFrame:
    """Replaces the NULLs of each named column by its fill, cast to the column's type."""
    filled = {c: F.coalesce(F.col(c), F.lit(v).cast(df.schema[c].dataType)) for c, v in fills.items() if v is not None}
    return df.withColumns(filled) if filled else df


def impute_numeric(df: DataFrame, columns: Sequence[str], strategy: str = "median") -> DataFrame:
    """Fills NULLs of the columns that exist as `numeric_fills` says."""
    return impute(df, numeric_fills(df, [c for c in columns if c in df.columns], strategy))


def impute_categorical(df: DataFrame, columns: Sequence[str], strategy: str = "mode") -> DataFrame:
    """Fills NULLs of the columns that exist as `categorical_fills` says."""
    return impute(df, categorical_fills(df, [c for c in columns if c in df.columns], strategy))


@dataclass
class FilledLines:
    """Lines without gaps, the columns given up as too sparse, and what filled the others."""

    lines: DataFrame
    dropped: list[str]
    fills: dict[str, object]


def fill_missing_values(
    rows: DataFrame,
    numeric: Sequence[str] = ("qty", "amount"),
    keep: Sequence[str] = ("line_index", "order_date", "customer_id", "exported_at"),
    numeric_strategy: str = "median",
    categorical_strategy: str = "mode",
    threshold: float = 0.5,
) -> FilledLines:
    """Fills the gaps of the raw export; every row stays, repeats included.

    `numeric` columns are read as numbers, unreadable text being a gap. Columns whose share of
    gaps is above `threshold` become NULL throughout. Those in `keep` pass unchanged. Only
    columns with gaps are counted or ranked, all in the same passes.
    """
    typed = rows.withColumns({c: parse_decimal(c) for c in numeric})
    judged = [c for c in typed.columns if c not in keep]
    n, nulls = null_counts(typed, judged)
    dropped = sparse_columns(n, nulls, threshold)
    gaps = [c for c in judged if nulls[c] and c not in dropped]
    fills = numeric_fills(typed, [c for c in gaps if c in numeric], numeric_strategy)
    fills |= categorical_fills(typed, [c for c in gaps if c not in numeric], categorical_strategy)
    empty = {c: F.lit(None).cast(typed.schema[c].dataType) for c in dropped}
    filled = impute(typed, fills)
    return FilledLines(filled.withColumns(empty) if empty else filled, dropped, fills)


def cap_value(df: DataFrame, column: str, percentile: float = 0.99) -> float | None:
    return exact_quantiles(df, [percentile], column)[column][0]


def cap_expression(column: str | Column, cap: float | None) -> Column:
    """Values above the cap become the cap; NULL stays NULL."""
    x = as_column(column)
    if cap is None:
        return x
    return F.when(x > F.lit(cap), F.lit(cap)).otherwise(x)


def cap_outliers(df: DataFrame, column: str, percentile: float = 0.99) -> tuple[DataFrame, float | None]:
    """Caps the upper tail at the exact interpolated quantile (upper side only)."""
    cap = cap_value(df, column, percentile)
    return df.withColumn(column, cap_expression(column, cap)), cap


def iqr_fences(df: DataFrame, column: str, multiplier: float = 1.5) -> tuple[float | None, float | None]:
    q1, q3 = exact_quantiles(df, [0.25, 0.75], column)[column]
    if q1 is None:
        return None, None
    iqr = q3 - q1
    return q1 - multiplier * iqr, q3 + multiplier * iqr


def remove_outliers_iqr(df: DataFrame, column: str = "amount", multiplier: float = 1.5) -> DataFrame:
    """Keeps rows with lower_fence <= value <= upper_fence, adding both fences;
    rows with a NULL value are dropped."""
    lo, hi = iqr_fences(df, column, multiplier)
    if lo is None:
        return df.where(F.lit(False)).withColumns({"lower_fence": F.lit(None).cast("double"), "upper_fence": F.lit(None).cast("double")})
    x = F.col(column)
    return df.where(x.between(F.lit(lo), F.lit(hi))).withColumns({"lower_fence": F.lit(lo), "upper_fence": F.lit(hi)})


def median_and_filled_quantile(
    df: DataFrame, column: str, rows: int, n: int, lo: float | None, hi: float | None, p: float
) -> tuple[float | None, float | None]:
    """The exact median of a column's values and the exact p-quantile of the column
    after its NULLs are filled with that median, from one distributed selection.

    With sorted values v, median M and m filled NULLs, the filled column's j-th value
    is v[j] when v[j] < M, else v[j - m] when v[j - m] > M, else M. So the ranks of the
    median and, for each j the p-quantile needs, ranks j and j - m are fetched together.
    """
    if not n:
        return None, None
    m = rows - n
    a, b, _ = quantile_ranks(n, 0.5)
    j0, j1, _ = quantile_ranks(rows, p)
    wanted = {a, b} | {k for j in (j0, j1) for k in (j, j - m) if 0 <= k < n}
    values = order_statistics(df, {column: sorted(wanted)}, {column: (n, lo, hi)})[column]
    median = interpolate(values, n, 0.5)

    def filled(j: int) -> float:
        if j < n and values[j] < median:
            return values[j]
        if 0 <= j - m < n and values[j - m] > median:
            return values[j - m]
        return median

    return median, interpolate({j0: filled(j0), j1: filled(j1)}, rows, p)


# --- the pipeline -------------------------------------------------------------


@dataclass
class CleanedLines:
    """The cleaned table (a lazy plan) and the values the run derived from the data."""

    lines: DataFrame
    raw: DataFrame
    brackets: list[Bracket]
    stats: dict = field(default_factory=dict)
    typed: DataFrame | None = None

    def audit(self) -> DataFrame:
        """One-row audit of the run: rows in and out, duplicates, bad values, fill and cap."""
        s = self.stats
        spark = self.lines.sparkSession
        if s.get("rows_in") is None:
            s["rows_in"] = self.raw.count()
        rows_in = s["rows_in"]
        if s["capped_rows"] is None:
            filled = F.coalesce(F.col("amount"), F.lit(s["amount_median"]))
            s["capped_rows"] = 0 if s["amount_cap"] is None else self.typed.where(filled > F.lit(s["amount_cap"])).count()
        schema = (
            "rows_in BIGINT, duplicates_removed BIGINT, rows_out BIGINT, invalid_dates BIGINT, "
            "invalid_amounts BIGINT, amount_median DOUBLE, amount_cap DOUBLE, max_amount_before_cap DOUBLE, "
            "max_amount_after_cap DOUBLE, capped_rows BIGINT, total_units BIGINT, b2b_rows BIGINT"
        )
        row = (
            rows_in,
            rows_in - s["rows_out"],
            s["rows_out"],
            s["invalid_dates"],
            s["invalid_amounts"],
            s["amount_median"],
            s["amount_cap"],
            s["max_amount_before_cap"],
            s["max_amount_after_cap"],
            s["capped_rows"],
            s["total_units"],
            s["b2b_rows"],
        )
        return spark.createDataFrame([row], schema)


def type_lines(rows: DataFrame, status_map) -> DataFrame:
    """Row-local cleaning: parsed dates, quantities, flags, standardized text and status
    groups; amounts parsed but not yet filled or capped. Needs no other row, so batch
    and streaming jobs share it."""
    typed = rows.withColumns(
        {
            "_category_missing": F.col("category").isNull() if "category" in rows.columns else F.lit(True),
            "order_date": parse_order_date("order_date"),
            "qty": parse_quantity("qty"),
            "amount": parse_decimal("amount"),
            "b2b": parse_flag("b2b"),
        }
    )
    typed = standardize_columns(typed, TEXT_DIMENSIONS)
    return status_groups(typed, status_map)


def typed_lines(raw: DataFrame, status_map, dedupe_keys: Sequence[str] | None = None) -> DataFrame:
    """Deduplicated, row-locally cleaned lines."""
    return type_lines(remove_duplicates(raw, dedupe_keys), status_map)


def finish_lines(typed: DataFrame, brackets: Sequence[Bracket], fill: float | None, cap: float | None) -> DataFrame:
    """Fills missing amounts with `fill`, caps them at `cap`, and derives the line
    value and revenue bracket; both settings are literals in one projection."""
    amount = F.coalesce(F.col("amount"), F.lit(fill)) if fill is not None else F.col("amount")
    lines = typed.withColumn("amount", cap_expression(amount, cap))
    lines = add_total_value(lines)
    return lines.withColumn("revenue_category", bracket_label(brackets, "amount"))


def clean_order_lines(
    raw: DataFrame,
    status_map: DataFrame | Mapping[str, str],
    brackets: DataFrame | Sequence[Bracket],
    *,
    dedupe_keys: Sequence[str] | None = None,
    sparse_threshold: float = 0.5,
    cap_percentile: float = 0.99,
    columns: Sequence[str] = CLEANED_COLUMNS,
    stage: bool = True,
) -> CleanedLines:
    """The cleaning job's transformation, in its fixed order: deduplicate, parse dates,
    fill amounts with the median, fix quantities, standardize text, map status groups,
    drop sparse columns, cap amounts, normalize B2B, derive value and bracket.

    `dedupe_keys` may name columns that are known to identify a row, so that only
    they are compared. With `stage` the deduplicated, typed lines are written once under
    the session's checkpoint folder and read back; otherwise they are persisted.
    """
    bracket_list = read_brackets(brackets)
    typed = typed_lines(raw, status_map, dedupe_keys)
    rows_in = None
    if stage:
        # Written once to shared storage: later passes and the returned plan read only
        # the columns they need, nothing is deduplicated twice, and a lost executor
        # costs a re-read rather than a recomputation.
        path = scratch_dir(typed.sparkSession, "typed-lines")
        rows_in = raw.count()
        with bounded_tasks(typed.sparkSession, rows_in):
            typed.write.parquet(path)
        typed = typed.sparkSession.read.parquet(path)
    else:
        typed.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        candidates = [c for c in typed.columns if c not in ("amount", "_category_missing")]
        one = typed.agg(
            F.count(F.lit(1)).alias("_rows"),
            F.count("amount").alias("_amounts"),
            F.min("amount").alias("_min"),
            F.max("amount").alias("_max"),
            F.coalesce(F.sum("qty"), F.lit(0)).alias("_units"),
            F.count_if("b2b").alias("_b2b"),
            F.count_if("_category_missing").alias("_no_category"),
            *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in candidates],
        ).first()
        rows = one["_rows"]
        n_amount, amin, amax = one["_amounts"], one["_min"], one["_max"]
        median, cap = median_and_filled_quantile(typed, "amount", rows, n_amount, amin, amax, cap_percentile)
        nulls = {c: one[f"_null_{c}"] for c in candidates}
        nulls["amount"] = 0 if median is not None else rows
        dropped = sparse_columns(rows, nulls, sparse_threshold)
    finally:
        if not stage:
            typed.unpersist()

    lines = finish_lines(typed, bracket_list, median, cap)
    if rows and (one["_no_category"] == rows or "category" in dropped) and "sku" in lines.columns:
        lines = add_category_from_sku(lines)
    keep = [c for c in columns if c in lines.columns and c not in dropped]
    if "category_extracted" in lines.columns:
        keep.append("category_extracted")
    stats = {
        "rows_in": rows_in,
        "rows_out": rows,
        "invalid_dates": nulls.get("order_date", 0),
        "invalid_amounts": rows - n_amount,
        "amount_median": median,
        "amount_cap": cap,
        "max_amount_before_cap": max(amax, median) if median is not None else None,
        "max_amount_after_cap": min(max(amax, median), cap) if cap is not None else None,
        "capped_rows": None,
        "total_units": one["_units"],
        "b2b_rows": one["_b2b"],
        "dropped_columns": dropped,
        "null_counts": nulls,
        "whole_row_dedupe": not dedupe_keys,
    }
    return CleanedLines(lines.select(*keep), raw, bracket_list, stats, typed)


# Columns that identify one exported row: a line exported again carries a newer
# exported_at, so equal (line_index, exported_at) means an exact copy.
EXPORT_ROW_KEY = ("line_index", "exported_at")


def _known_amounts(raw: DataFrame, cap_percentile: float) -> tuple[DataFrame, float | None, float | None]:
    """The amounts as exported, one for each line version, with their fill value and cap.

    Lines are deduplicated once; what is left, one number a line, is staged for the passes that
    look for the two values."""
    once = remove_duplicates(raw.select(*EXPORT_ROW_KEY, "amount")).select(parse_decimal("amount").alias("amount"))
    known = staged(once, "amounts")
    rows, n, low, high = known.agg(F.count(F.lit(1)), F.count("amount"), F.min("amount"), F.max("amount")).first()
    return known, *median_and_filled_quantile(known, "amount", rows, n, low, high, cap_percentile)


def report_amounts(raw: DataFrame, cap_percentile: float = 0.99) -> DataFrame:
    """The amounts of the cleaned lines, filled and capped, and no other column: for reports on
    prices, which search them several times."""
    known, median, cap = _known_amounts(raw, cap_percentile)
    amount = F.coalesce(F.col("amount"), F.lit(median)) if median is not None else F.col("amount")
    return known.select(cap_expression(amount, cap).alias("amount"))


def report_lines(
    raw: DataFrame,
    status_map: DataFrame | Mapping[str, str],
    brackets: DataFrame | Sequence[Bracket],
    *,
    amounts: bool = True,
    cap_percentile: float = 0.99,
) -> DataFrame:
    """Cleaned lines as a lazy plan for one report, which reads only the columns it uses.

    Copies are recognised by EXPORT_ROW_KEY, so no other column is compared. The fill value
    and cap of the amounts come from that key and the amounts alone. With `amounts` False
    they are not looked for, and the result has no column derived from an amount. No column
    is dropped for being sparse.
    """
    median = cap = None
    if amounts:
        _, median, cap = _known_amounts(raw, cap_percentile)
    lines = finish_lines(typed_lines(raw, status_map, EXPORT_ROW_KEY), read_brackets(brackets), median, cap)
    derived = () if amounts else ("amount", "total_value", "revenue_category")
    return lines.select(*(c for c in CLEANED_COLUMNS if c not in derived))


def delivered_only(df: DataFrame, column: str = "status_group") -> DataFrame:
    """Delivered lines; every line when the table has no status group."""
    if column not in df.columns:
        return df
    return df.where(F.col(column) == F.lit(DELIVERED))
