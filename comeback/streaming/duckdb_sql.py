"""DuckDB batch queries that compute the expected final state of each streaming job."""

from comeback.cleaning.duckdb_sql import NAN_AS_NULL, WITH_CLEANED
from comeback.features import duckdb_sql as features
from comeback.incremental.duckdb_sql import WITH_MERGED
from comeback.sources.duckdb_sql import WITH_RECORDS

_DATED = "(SELECT * FROM cleaned WHERE order_pay_time IS NOT NULL)"
_ACTIVITY = features.left_join_sql(
    "customer_id",
    features.MEMBERSHIP,
    features.FREQUENCY,
    features.FAVOURITE,
    features.LOCATION,
    "SELECT customer_id, max(order_pay_time) AS last_paid FROM lines GROUP BY customer_id",
)

LOADED_FILES = f"""{WITH_RECORDS}
SELECT file_id, count(*) - count(reason) AS accepted, count(reason) AS rejected,
       count(*) FILTER (reason IS NULL AND customer_id IS NULL) AS anonymous,
       min(order_pay_time) FILTER (reason IS NULL) AS first_paid,
       max(order_pay_time) FILTER (reason IS NULL) AS last_paid
FROM records GROUP BY file_id"""

LATEST_LINE_VERSIONS = f"{WITH_MERGED} SELECT * REPLACE ({NAN_AS_NULL}) FROM winners"

CUSTOMER_ACTIVITY = f"""{WITH_CLEANED}
SELECT customer_id, count, user_order_day, father_order_count, last_paid, freq_goods, customer_city
FROM {features.over(_DATED, _ACTIVITY)}"""

ITEM_MONTH_COUNTS = f"""{WITH_CLEANED}
SELECT goods_id, month, count(order_detail_id) AS lines, count(DISTINCT customer_id) AS buyers
FROM {_DATED} WHERE goods_id IS NOT NULL GROUP BY goods_id, month"""

ITEM_REPEAT_BUYERS = f"""{WITH_CLEANED}
SELECT goods_id, count(*) AS buyers, count(*) FILTER (days > 1) AS repeat_buyers,
       sum(days - 1)::BIGINT AS repeat_days, repeat_buyers / buyers AS repeat_buyer_ratio
FROM {features.over(_DATED, features.EDGES)} GROUP BY goods_id"""

REPURCHASE_LABELS = """
SELECT customer_id, max(order_pay_time) FILTER (order_pay_time < '2013-07-04') AS last_before,
       min(order_pay_time) FILTER (order_pay_time >= '2013-07-04') AS first_return,
       (first_return IS NOT NULL)::INT AS label
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING last_before IS NOT NULL"""
