"""DuckDB SQL equivalents of the sales reports."""

from ovenbird.plans.common_sql import (
    to_double,
    fold_case_and_accents,
    number,
    ratio_in_cents,
    trim,
)


def _try_parse_timestamp(expr: str, regex: str, timestamp_format: str) -> str:
    return f"CASE WHEN regexp_full_match({expr}, '{regex}') THEN try_strptime({expr}, '{timestamp_format}') END"


def _parse_price(column: str) -> str:
    return number(f"replace({column}, ',', '.')", "DECIMAL(18,4)")


_ORDER_DATETIME = "order_date || ' ' || order_time"
_ISO = r"\d{4}-\d\d-\d\d"
_SLASHES = r"\d\d?/\d\d?/\d{4}"
_PADDED = r" \d\d:\d\d:\d\d"
_LOOSE = r" \d\d?:\d\d?:\d\d?"


def build_cleaned_lines_ctes(source: str = "ventas") -> str:
    """Build two CTEs over ``source``: ``cleaned`` with all lines, and ``lines`` with only the valid ones."""
    return f"""
typed AS (
    SELECT nullif(order_details_id, '') AS order_details_id, nullif(order_id, '') AS order_id,
           nullif(pizza_id, '') AS pizza_id, nullif(pizza_name, '') AS pizza_name,
           nullif(pizza_category, '') AS pizza_category, nullif(pizza_size, '') AS pizza_size,
           pizza_ingredients, archivo,
           try_cast(trunc({number("quantity")}) AS INTEGER) AS quantity_i,
           {_parse_price("unit_price")} AS unit_price_f, {_parse_price("total_price")} AS total_price_f,
           coalesce({_try_parse_timestamp(_ORDER_DATETIME, _ISO + _PADDED, "%Y-%m-%d %H:%M:%S")},
                    {_try_parse_timestamp(_ORDER_DATETIME, _SLASHES + _LOOSE, "%d/%m/%Y %H:%M:%S")},
                    {_try_parse_timestamp(_ORDER_DATETIME, _SLASHES + _LOOSE, "%m/%d/%Y %H:%M:%S")},
                    {_try_parse_timestamp("order_date", _ISO, "%Y-%m-%d")},
                    {_try_parse_timestamp("order_date", _SLASHES, "%d/%m/%Y")},
                    {_try_parse_timestamp("order_date", _SLASHES, "%m/%d/%Y")}) AS order_ts
    FROM {source}),
cleaned AS (
    SELECT *, coalesce(total_price_f, CAST(unit_price_f AS DECIMAL(28,4)) * quantity_i) AS amount,
           CAST(order_ts AS DATE) AS order_date_std, CAST(hour(order_ts) AS INTEGER) AS order_hour,
           order_ts IS NOT NULL AND amount IS NOT NULL AS valid
    FROM typed),
lines AS (SELECT *, strftime(order_date_std, '%Y-%m') AS month FROM cleaned WHERE valid)"""


_WITH_LINES = f"WITH {build_cleaned_lines_ctes()}"
_SALES = to_double("round(sum(amount), 2)")
_UNITS = "CAST(sum(quantity_i) AS BIGINT)"

CLEAN_SALES = f"""{_WITH_LINES}
SELECT order_details_id, order_id, pizza_id, pizza_name, pizza_category, pizza_size, quantity_i,
       {to_double("unit_price_f")} AS unit_price_f, {to_double("total_price_f")} AS total_price_f,
       {to_double("amount")} AS amount, order_ts, order_date_std, order_hour, valid
FROM cleaned"""

ROW_QUALITY_COUNTS = f"""{_WITH_LINES}
SELECT count(*) AS total_rows, count(*) FILTER (valid) AS valid_rows FROM cleaned"""

SALES_BY_CATEGORY = f"""{_WITH_LINES}
SELECT pizza_category, {_SALES} AS total_sales, {_UNITS} AS total_qty FROM lines GROUP BY 1"""

SALES_BY_SIZE = f"""{_WITH_LINES}
SELECT pizza_size, {_SALES} AS total_sales, {_UNITS} AS total_qty FROM lines GROUP BY 1"""

TOP_PIZZAS = f"""{_WITH_LINES}
SELECT pizza_name, {_SALES} AS total_sales, {_UNITS} AS total_qty
FROM lines GROUP BY 1 ORDER BY total_sales DESC, pizza_name NULLS FIRST LIMIT 5"""

DAILY_KPIS = f"""{_WITH_LINES}
SELECT order_date_std, {_SALES} AS daily_sales, {_UNITS} AS daily_qty, count(DISTINCT order_id) AS orders,
       {ratio_in_cents("round(sum(amount), 2)", "greatest(count(DISTINCT order_id), 1)")} AS avg_ticket
FROM lines GROUP BY 1"""

HOURLY_SALES = f"""{_WITH_LINES}
SELECT order_hour, {_SALES} AS sales, {_UNITS} AS qty FROM lines GROUP BY 1"""

_CONTENT_COLUMNS = (
    "order_id, pizza_id, quantity, order_date, order_time, unit_price, total_price, pizza_size, pizza_category, "
    "pizza_ingredients, pizza_name"
)

MERGE_SALES_CORRECTIONS = f"""
SELECT order_details_id, order_id, pizza_id, quantity, total_price, archivo, count(*) OVER line AS copies,
       count(DISTINCT ({_CONTENT_COLUMNS})) OVER line > 1 AS corrected
FROM ventas WHERE order_details_id <> ''
WINDOW line AS (PARTITION BY order_details_id)
QUALIFY row_number() OVER (
    line ORDER BY archivo DESC NULLS LAST, {_CONTENT_COLUMNS.replace(",", " DESC NULLS LAST,")} DESC NULLS LAST) = 1"""

SALES_CUBE = f"""{_WITH_LINES}
SELECT CAST(grouping(month, pizza_category, pizza_size) AS INTEGER) AS level, month, pizza_category, pizza_size,
       {_SALES} AS sales, {_UNITS} AS qty, count(DISTINCT order_id) AS orders
FROM lines GROUP BY CUBE (month, pizza_category, pizza_size) HAVING count(*) > 0"""

SALES_TREND = f"""{_WITH_LINES},
calendar AS (
    SELECT CAST(unnest(generate_series(min(order_date_std), max(order_date_std), INTERVAL 1 DAY)) AS DATE) AS day
    FROM lines),
daily AS (SELECT pizza_category, order_date_std AS day, round(sum(amount), 2) AS amount FROM lines GROUP BY ALL),
series AS (
    SELECT c.pizza_category, calendar.day, coalesce(amount, 0) AS amount
    FROM (SELECT DISTINCT pizza_category FROM lines) c CROSS JOIN calendar
    LEFT JOIN daily d ON d.day = calendar.day AND d.pizza_category IS NOT DISTINCT FROM c.pizza_category)
SELECT pizza_category, day, {to_double("amount")} AS sales,
       {to_double("sum(amount) OVER week")} / count(*) OVER week AS avg_7d,
       {to_double("sum(amount) OVER in_month")} AS month_to_date,
       {to_double("lag(amount, 364) OVER by_day")} AS year_ago
FROM series
WINDOW by_day AS (PARTITION BY pizza_category ORDER BY day),
       week AS (PARTITION BY pizza_category ORDER BY day ROWS 6 PRECEDING),
       in_month AS (PARTITION BY pizza_category, date_trunc('month', day) ORDER BY day)"""

TOPPING_DEMAND = f"""{_WITH_LINES},
counted AS (SELECT *, row_number() OVER () AS line, count(*) OVER (PARTITION BY month) AS all_lines FROM lines),
pieces AS (SELECT *, unnest(string_split(pizza_ingredients, ',')) AS piece FROM counted),
named AS (SELECT DISTINCT line, month, all_lines, quantity_i, {fold_case_and_accents(trim("piece"))} AS topping FROM pieces)
SELECT month, topping, count(*) AS lines, coalesce({_UNITS}, 0) AS qty, count(*) / min(all_lines) AS share
FROM named WHERE topping <> '' GROUP BY 1, 2"""

_BASKET_ITEMS_CTE = """
members AS (SELECT DISTINCT order_id, pizza_name FROM lines WHERE order_id IS NOT NULL AND pizza_name IS NOT NULL),
everything AS (SELECT count(DISTINCT order_id) AS all_baskets FROM members)"""

BASKET_PAIRS = f"""{_WITH_LINES}, {_BASKET_ITEMS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY pizza_name) AS held FROM members)
SELECT a.pizza_name AS pizza_a, b.pizza_name AS pizza_b, count(*) AS baskets,
       count(*) / min(a.held) AS confidence_ab, count(*) / min(b.held) AS confidence_ba,
       (count(*) / min(a.held)) / (min(b.held) / (SELECT all_baskets FROM everything)) AS lift
FROM counted a JOIN counted b ON a.order_id = b.order_id AND a.pizza_name < b.pizza_name
GROUP BY 1, 2 HAVING count(*) >= 3"""

FREQUENT_PIZZA_SETS = f"""WITH RECURSIVE {build_cleaned_lines_ctes()}, {_BASKET_ITEMS_CTE},
held AS (
    SELECT order_id, [pizza_name] AS names, all_baskets FROM members, everything
    QUALIFY count(*) OVER (PARTITION BY pizza_name) * 1000 >= greatest(10000, all_baskets)
    UNION ALL
    SELECT held.order_id, list_append(names, pizza_name), all_baskets
    FROM held JOIN members ON members.order_id = held.order_id AND pizza_name > names[-1]
    QUALIFY count(*) OVER (PARTITION BY names, pizza_name) * 1000 >= greatest(10000, all_baskets))
SELECT array_to_string(names, ' | ') AS pizzas, CAST(len(names) AS INTEGER) AS set_size, count(*) AS baskets,
       count(*) / min(all_baskets) AS support
FROM held GROUP BY names"""

# Exact baselines used to validate the two approximate reports.
EXACT_DISTINCT_ORDERS = f"""{_WITH_LINES},
periods AS (SELECT *, unnest([month, left(month, 4), 'all']) AS period FROM lines WHERE order_id IS NOT NULL)
SELECT pizza_category, period, count(*) AS lines, count(DISTINCT order_id) AS orders FROM periods GROUP BY 1, 2"""

SORTED_TICKETS = f"""{_WITH_LINES},
tickets AS (
    SELECT unnest([month, 'all']) AS period, {to_double("sum(amount)")} AS ticket
    FROM lines WHERE order_id IS NOT NULL GROUP BY month, order_date_std, order_id)
SELECT period, list(ticket ORDER BY ticket) AS tickets FROM tickets GROUP BY 1"""
