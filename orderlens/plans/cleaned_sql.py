"""Reference SQL (DuckDB dialect) for the cleaned order lines, used by tests as an
independent statement of the cleaning rules. `CLEANED_LINES_SQL` is a WITH prefix
defining `cleaned` and `delivered`; report SQL appends its SELECT to it."""

from __future__ import annotations

from orderlens.functions.text import NULL_TOKENS, UNICODE_SPACE_CLASS
from orderlens.sources.raw import RAW_COLUMNS

_TEXT = [n for n, t in RAW_COLUMNS if t.simpleString() == "string"]
_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _std(c: str) -> str:
    s = f"regexp_replace(upper({c}), '^{UNICODE_SPACE_CLASS}+|{UNICODE_SPACE_CLASS}+$', '', 'g')"
    return f"CASE WHEN {s} IS NULL OR {s} IN ('', 'NAN', 'NONE') THEN 'UNKNOWN' ELSE {s} END"


def _num(c: str) -> str:
    return f"CASE WHEN regexp_full_match({c}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') THEN try_cast({c} AS DOUBLE) END"


def _given(c: str) -> str:
    """The text is there: neither null nor one of the null tokens."""
    return f"({c} IS NOT NULL AND {c} NOT IN ({_TOKENS}))"


_DMY = "([0-9]{1,2})-([0-9]{1,2})-([0-9]{2})"


def _date(c: str) -> str:
    part = lambda i: f"CAST(regexp_extract({c}, '^{_DMY}$', {i}) AS INTEGER)"
    year = f"(CASE WHEN {part(3)} >= 69 THEN 1900 ELSE 2000 END + {part(3)})"
    return (
        f"CASE WHEN regexp_full_match({c}, '{_DMY}') THEN "
        f"try_cast(printf('%04d-%02d-%02d', {year}, {part(2)}, {part(1)}) AS DATE) END"
    )


_RAW_SELECT = ",\n    ".join(
    f"CASE WHEN {n} IN ({_TOKENS}) THEN NULL ELSE {n} END AS {n}" if n in _TEXT else n for n, _ in RAW_COLUMNS
)

RAW_LINES_SQL = f"""
raw_lines AS (
  SELECT
    {_RAW_SELECT}
  FROM order_lines
)"""

CLEANED_LINES_SQL = f"""
WITH {RAW_LINES_SQL.strip()},
dedup AS (SELECT DISTINCT * FROM raw_lines),
typed AS (
  SELECT
    line_index, order_id,
    {_date('order_date')} AS order_date,
    {_std('status')} AS status,
    {_std('fulfilment')} AS fulfilment,
    {_std('sales_channel')} AS sales_channel,
    {_std('ship_service_level')} AS ship_service_level,
    sku,
    {_std('category')} AS category,
    {_std('size')} AS size,
    {_std('ship_city')} AS ship_city,
    {_std('ship_state')} AS ship_state,
    CAST(greatest(coalesce(floor({_num('qty')}), 1), 1) AS BIGINT) AS qty,
    {_num('amount')} AS amount,
    coalesce(upper(b2b) = 'TRUE', false) AS b2b,
    customer_id, exported_at
  FROM dedup
),
fill AS (SELECT quantile_cont(amount, 0.5) AS median FROM typed),
filled AS (
  SELECT typed.* REPLACE (coalesce(typed.amount, fill.median) AS amount) FROM typed, fill
),
cap AS (SELECT quantile_cont(amount, 0.99) AS cap FROM filled),
capped AS (
  SELECT filled.* REPLACE (CASE WHEN filled.amount > cap.cap THEN cap.cap ELSE filled.amount END AS amount)
  FROM filled, cap
),
cleaned AS (
  SELECT
    c.line_index, c.order_id, c.order_date, c.status,
    coalesce(m.status_group, 'OTHER') AS status_group,
    c.fulfilment, c.sales_channel, c.ship_service_level, c.sku, c.category, c.size,
    c.ship_city, c.ship_state, c.qty, c.amount,
    c.amount * CAST(c.qty AS DOUBLE) AS total_value,
    b.label AS revenue_category,
    c.b2b, c.customer_id, c.exported_at
  FROM capped c
  LEFT JOIN status_map m ON m.raw_status = c.status
  LEFT JOIN revenue_brackets b ON c.amount >= b.lower_bound AND c.amount < b.upper_bound
),
delivered AS (SELECT * FROM cleaned WHERE status_group = 'DELIVERED')
"""

CLEANED_ORDER_LINES_SQL = CLEANED_LINES_SQL + "SELECT * FROM cleaned"

READ_RAW_ORDER_LINES_SQL = f"WITH {RAW_LINES_SQL.strip()} SELECT * FROM raw_lines"
