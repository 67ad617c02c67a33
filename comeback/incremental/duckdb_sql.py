"""DuckDB reference queries that compute the incremental jobs' expected results by full rebuild."""

from comeback.cleaning.duckdb_sql import NAN_AS_NULL, build_cleaning_ctes
from comeback.features.duckdb_sql import (
    FAVOURITE,
    FREQUENCY,
    MEMBERSHIP,
    SPEND,
    left_join_sql,
    over,
)
from comeback.schema import ORDER_LINE

WITH_MERGED = f"""
WITH winners AS (
    SELECT {", ".join(ORDER_LINE)}, change_id, changed_at,
           count(DISTINCT change_id) OVER (PARTITION BY order_detail_id) AS versions
    FROM order_line_changes WHERE order_detail_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY order_detail_id ORDER BY changed_at DESC, change_id DESC) = 1),
merged AS (
    SELECT * EXCLUDE (changed_at, versions) FROM winners
    UNION ALL
    SELECT *, NULL FROM order_lines ANTI JOIN winners USING (order_detail_id))"""

MERGED_ORDER_LINES = f"{WITH_MERGED} SELECT * REPLACE ({NAN_AS_NULL}) FROM merged"

REFRESHED_CUSTOMER_FEATURES = f"""{WITH_MERGED}, {build_cleaning_ctes("merged")}
SELECT customer_id, count, user_order_day, father_order_count, freq_goods, monthly_price_mean,
       previous_count
FROM {over("history", left_join_sql("customer_id", MEMBERSHIP, FREQUENCY, FAVOURITE, SPEND))}
LEFT JOIN (
    SELECT customer_id, count(*) AS previous_count FROM order_lines
    WHERE order_pay_time < '2014-01-01' GROUP BY customer_id) USING (customer_id)"""

ADVANCED_COOCCURRENCE = """
WITH purchases AS (
    SELECT customer_id, goods_id, min(order_pay_time) < '2013-07-04' AS early
    FROM order_lines WHERE goods_id IS NOT NULL AND order_pay_time < '2014-01-01'
    GROUP BY customer_id, goods_id)
SELECT a.goods_id AS item_a, b.goods_id AS item_b,
       count(*) FILTER (a.early AND b.early) AS shared_before, count(*) AS shared_buyers
FROM purchases a JOIN purchases b USING (customer_id) GROUP BY ALL"""
