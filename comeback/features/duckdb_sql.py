"""DuckDB SQL reference implementations of the features, to cross-check the Spark jobs."""

from comeback.cleaning.duckdb_sql import WITH_CLEANED
from comeback.features.reports import COMPARABLE_FEATURES, HORIZONS

TRAINING_HISTORY = "(SELECT * FROM cleaned WHERE order_pay_time < '2013-07-04')"

LABELS = """
SELECT customer_id, (max(order_pay_time) >= '2013-07-04')::INT AS label
FROM order_lines WHERE customer_id IS NOT NULL
GROUP BY customer_id HAVING min(order_pay_time) < '2013-07-04'"""


def over(history: str, query: str) -> str:
    """Return a subquery that runs ``query`` with ``history`` bound to the CTE ``lines``."""
    return f"(WITH lines AS (FROM {history}) {query})"


def _scoring_query(query: str) -> str:
    return f"{WITH_CLEANED} SELECT * FROM {over('history', query)}"


def _mode_sql(column: str, alias: str) -> str:
    return f"""(
        SELECT customer_id, {column} AS {alias}, count(*) AS {alias}_lines
        FROM lines WHERE {column} IS NOT NULL GROUP BY customer_id, {column}
        QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY count(*) DESC, {column}) = 1
    )"""


def _summary_sql(
    key: str, inner_key: str, measures: dict[str, str], where: str = "true"
) -> str:
    stat_exprs = ", ".join(
        f"""avg({name}) AS {name}_mean, max({name}) AS {name}_max, median({name}) AS {name}_median,
        coalesce(stddev_samp({name}), {"NULL" if name == "monthly_goods" else 0}) AS {name}_std"""
        for name in measures
    )
    measure_exprs = ", ".join(f"{sql} AS {name}" for name, sql in measures.items())
    return f"""
    SELECT {key}, {stat_exprs}
    FROM (SELECT {key}, {measure_exprs} FROM lines WHERE {where} GROUP BY {key}, {inner_key}) GROUP BY {key}"""


def _money_sum_sql(column: str) -> str:
    return f"coalesce(sum({column}::DECIMAL(18, 2)), 0)::DOUBLE"


def _latest_value_sql(column: str) -> str:
    order_by = f"order_pay_time DESC, order_detail_id DESC NULLS LAST, {column} DESC"
    return (
        f"first({column} ORDER BY {order_by}) FILTER ({column} IS NOT NULL) AS {column}"
    )


_CUSTOMERS = "(SELECT customer_id, count(*) AS count FROM lines GROUP BY customer_id)"
_HAS_ITEM = "goods_id IS NOT NULL"
_LINES = "count(order_detail_id)"
_DAYS = "count(DISTINCT month_day)"

MEMBERSHIP = f"""
SELECT customer_id, count, coalesce(member > 0, false) AS is_member,
       (gender = 0)::INT AS gender_0, (gender = 1)::INT AS gender_1, (gender = 2)::INT AS gender_2
FROM {_CUSTOMERS}
LEFT JOIN {_mode_sql("member_id", "member")} USING (customer_id)
LEFT JOIN {_mode_sql("customer_gender", "gender")} USING (customer_id)"""

LOCATION = f"""
SELECT customer_id, {_latest_value_sql("customer_province")}, {_latest_value_sql("customer_city")}
FROM lines GROUP BY customer_id"""

_LINE_COUNTS = """
SELECT customer_id,
    (sum(1) FILTER (is_customer_rate = 1))::BIGINT AS is_customer_rate_0,
    (sum(1) FILTER (is_customer_rate = 0))::BIGINT AS is_customer_rate_1,
    (sum(1) FILTER (is_member_actived = 1 AND goods_has_discount = 1))::BIGINT
        AS is_customer_have_discount_count,
    (sum(1) FILTER (goods_has_discount = 1))::BIGINT AS goods_has_discount_counts,
    (sum(1) FILTER (goods_has_discount = 0))::BIGINT AS goods_has_not_discount_counts,
    (sum(1) FILTER (goods_status = 1))::BIGINT AS goods_status_1,
    (sum(1) FILTER (goods_status = 2))::BIGINT AS goods_status_2
FROM lines GROUP BY customer_id"""

_PRICE_QUANTITY = """
SELECT customer_id, max(goods_price) AS goods_price_max, min(goods_price) AS goods_price_min,
       avg(goods_price) AS goods_price_mean, max(order_detail_goods_num) AS user_good_amount_max,
       min(order_detail_goods_num) AS user_good_amount_min,
       avg(order_detail_goods_num) AS user_good_amount_mean
FROM lines GROUP BY customer_id"""

_DISCOUNTS = f"""
SELECT customer_id, {_money_sum_sql("order_total_discount")} AS order_total_discount_sum,
       {_money_sum_sql("order_detail_discount")} AS order_detail_discount_sum
FROM lines GROUP BY customer_id"""

_STATUS = f"""
SELECT customer_id, order_status_most, order_detail_status_most
FROM {_CUSTOMERS}
LEFT JOIN {_mode_sql("order_status", "order_status_most")} USING (customer_id)
LEFT JOIN {_mode_sql("order_detail_status", "order_detail_status_most")} USING (customer_id)"""

_RECENCY = """
SELECT customer_id, max(dayofyear(order_pay_time))::INT AS order_pay_dayofyear_max,
       min(dayofyear(order_pay_time))::INT AS order_pay_dayofyear_min,
       order_pay_dayofyear_max - order_pay_dayofyear_min + 1 AS order_pay_dayofyear_gap,
       366 - order_pay_dayofyear_max AS order_pay_date_last
FROM lines GROUP BY customer_id"""

FREQUENCY = """
SELECT customer_id, count(DISTINCT goods_id) AS user_goods_count,
       count(DISTINCT order_pay_date) AS user_order_day, user_order_day > 1 AS user_order_rebuy_day,
       count(DISTINCT order_detail_id) AS user_order_count,
       floor(100 * user_order_count / user_order_day + 0.5) / 100 AS user_order_perday,
       count(DISTINCT order_id) AS father_order_count
FROM lines GROUP BY customer_id"""

FAVOURITE = f"""
SELECT customer_id, freq_goods, coalesce(freq_goods_lines, 0) AS favourite_lines
FROM {_CUSTOMERS} LEFT JOIN {_mode_sql("goods_id", "freq_goods")} USING (customer_id)"""

_ACTIVITY = _summary_sql(
    "customer_id",
    "month",
    {
        "monthly_count": _LINES,
        "monthly_day": _DAYS,
        "monthly_goods": "count(DISTINCT goods_id)",
    },
)
SPEND = _summary_sql(
    "customer_id", "month", {"monthly_price": _money_sum_sql("order_detail_amount")}
)
_MONTHLY_DISCOUNT = _summary_sql(
    "customer_id",
    "month",
    {"monthly_discount_price": _money_sum_sql("order_total_discount")},
)
_ITEM_LOYALTY = _summary_sql(
    "customer_id",
    "goods_id",
    {"userGoods_count": _LINES, "userGoods_day": _DAYS},
    _HAS_ITEM,
)
_BUYER_LOYALTY = _summary_sql(
    "goods_id",
    "customer_id",
    {"goodsUser_count": _LINES, "goodsUser_day": _DAYS},
    _HAS_ITEM,
)
_MONTHLY_SALES = _summary_sql(
    "goods_id",
    "month",
    {
        "goods_monthly_count": _LINES,
        "goods_monthly_user": "count(DISTINCT customer_id)",
    },
    _HAS_ITEM,
)

EDGES = f"""
SELECT customer_id, goods_id, {_LINES} AS lines, {_DAYS} AS days
FROM lines WHERE {_HAS_ITEM} GROUP BY customer_id, goods_id"""

_REACH = f"""
SELECT goods_id, count(DISTINCT customer_id) AS goods_customer,
       count(DISTINCT order_pay_date) AS goods_day, count(DISTINCT order_detail_id) AS goods_count,
       ({_DAYS} > 1)::INT AS goods_order_rebuy_day, count(is_customer_rate) AS goods_comment_count,
       goods_customer AS goods_comment_user
FROM lines WHERE {_HAS_ITEM} GROUP BY goods_id"""

_REPEAT_PURCHASES = f"""
SELECT goods_id, (sum(1) FILTER (days > 1))::BIGINT AS goods_rebuy_usercount,
       goods_rebuy_usercount / count(*) AS goods_rebuy_usercount_ratio,
       sum(days - 1)::BIGINT AS goods_rebuyUser_daycount,
       sum(days - 1) / sum(days) AS goods_rebuyUser_daycount_ratio
FROM ({EDGES}) GROUP BY goods_id"""


def left_join_sql(join_key: str, *queries: str) -> str:
    """Return SQL that left-joins the queries on ``join_key``, keeping all rows of the first."""
    first, *others = queries
    return f"SELECT * FROM ({first}) " + " ".join(
        f"LEFT JOIN ({q}) USING ({join_key})" for q in others
    )


_CUSTOMER_BLOCKS = (
    MEMBERSHIP,
    LOCATION,
    _LINE_COUNTS,
    _PRICE_QUANTITY,
    _DISCOUNTS,
    _STATUS,
    _RECENCY,
    FREQUENCY,
    _ACTIVITY,
    SPEND,
    _MONTHLY_DISCOUNT,
    _ITEM_LOYALTY,
    FAVOURITE,
)
_FEATURES = f"""
SELECT * EXCLUDE (favourite_lines, goods_id)
FROM ({left_join_sql("customer_id", *_CUSTOMER_BLOCKS)})
LEFT JOIN ({left_join_sql("goods_id", _REACH, _MONTHLY_SALES, _BUYER_LOYALTY, _REPEAT_PURCHASES)})
    ON freq_goods = goods_id"""
_TRAINING = f"{over(TRAINING_HISTORY, _FEATURES)} JOIN ({LABELS}) USING (customer_id)"

CUSTOMER_MEMBERSHIP_GENDER = _scoring_query(MEMBERSHIP)
CUSTOMER_LAST_LOCATION = _scoring_query(LOCATION)
CUSTOMER_LINE_COUNTS = _scoring_query(_LINE_COUNTS)
CUSTOMER_PRICE_QUANTITY = _scoring_query(_PRICE_QUANTITY)
CUSTOMER_DISCOUNT_TOTALS = _scoring_query(_DISCOUNTS)
CUSTOMER_USUAL_STATUS = _scoring_query(_STATUS)
CUSTOMER_RECENCY = _scoring_query(_RECENCY)
CUSTOMER_FREQUENCY = _scoring_query(FREQUENCY)
CUSTOMER_FAVOURITE_ITEM = _scoring_query(FAVOURITE)
CUSTOMER_MONTHLY_ACTIVITY = _scoring_query(_ACTIVITY)
CUSTOMER_MONTHLY_SPEND = _scoring_query(SPEND)
CUSTOMER_MONTHLY_DISCOUNT = _scoring_query(_MONTHLY_DISCOUNT)
CUSTOMER_ITEM_EDGES = _scoring_query(EDGES)
CUSTOMER_ITEM_LOYALTY = _scoring_query(_ITEM_LOYALTY)
ITEM_REACH = _scoring_query(_REACH)
ITEM_MONTHLY_STATS = _scoring_query(_MONTHLY_SALES)
ITEM_BUYER_LOYALTY = _scoring_query(_BUYER_LOYALTY)
ITEM_REPEAT_PURCHASES = _scoring_query(_REPEAT_PURCHASES)

# The feature tables without their embedding columns, which cannot be expressed in SQL.
SCORING_FEATURES = _scoring_query(_FEATURES)
TRAINING_FEATURES = f"{WITH_CLEANED} SELECT * FROM {_TRAINING}"

REPURCHASE_OVERVIEW = f"""{WITH_CLEANED}
SELECT customer_id, count, user_order_day, order_pay_date_last, freq_goods, goods_customer,
       goods_rebuy_usercount, goods_rebuy_usercount_ratio, label
FROM {_TRAINING}"""

REPURCHASE_RATE_BY_SEGMENT = f"""{WITH_CLEANED}
SELECT coalesce(customer_province, 'None') AS customer_province, is_member, user_order_rebuy_day,
       count(*) AS customers, sum(label)::BIGINT AS returned, avg(label) AS repurchase_rate
FROM {_TRAINING} GROUP BY 1, 2, 3"""

REPURCHASE_RATE_BY_HORIZON = f"""
SELECT horizon_days, count(DISTINCT customer_id) AS customers,
       count(DISTINCT customer_id) FILTER (
           order_pay_time::DATE - DATE '2013-07-04' BETWEEN 0 AND horizon_days - 1) AS returned,
       returned / customers AS repurchase_rate,
       returned / nullif(count(DISTINCT customer_id) FILTER (label = 1), 0) AS share_of_returns
FROM (SELECT *, unnest({list(HORIZONS)}) AS horizon_days FROM ({LABELS}))
JOIN order_lines USING (customer_id)
GROUP BY horizon_days"""


def _moments_sql(history: str, prefix: str) -> str:
    numeric_exprs = ", ".join(
        f"coalesce({name}::DOUBLE, 0) AS {name}" for name in COMPARABLE_FEATURES
    )
    return f"""(
        SELECT feature, avg(value) AS {prefix}_mean, stddev_samp(value) AS {prefix}_std
        FROM (UNPIVOT (SELECT {numeric_exprs} FROM {over(history, _FEATURES)})
              ON COLUMNS(*) INTO NAME feature VALUE value)
        GROUP BY feature)"""


FEATURE_DRIFT = f"""{WITH_CLEANED}
SELECT * FROM (SELECT unnest({list(COMPARABLE_FEATURES)}) AS feature)
LEFT JOIN {_moments_sql(TRAINING_HISTORY, "train")} USING (feature)
LEFT JOIN {_moments_sql("history", "score")} USING (feature)"""

_CATEGORIES = f"""
SELECT customer_id, coalesce(customer_province, 'None') AS province,
       coalesce(customer_city, 'None') AS city, freq_goods AS goods,
       dense_rank() OVER (ORDER BY province) - 1 AS province_code,
       dense_rank() OVER (ORDER BY city) - 1 AS city_code,
       dense_rank() OVER (ORDER BY goods NULLS LAST) - 1 AS goods_code
FROM ({left_join_sql("customer_id", LOCATION, FAVOURITE)})"""
_WITH_CATEGORIES = f"""{WITH_CLEANED},
train AS {over(TRAINING_HISTORY, _CATEGORIES)}, score AS {over("history", _CATEGORIES)}"""

ENCODE_CATEGORIES = f"""{_WITH_CATEGORIES}
SELECT 'train' AS snapshot, customer_id, province_code, city_code, goods_code FROM train
UNION ALL
SELECT 'score', customer_id, province_code, city_code, goods_code FROM score"""

ENCODE_WITH_TRAINING_CODES = f"""{_WITH_CATEGORIES},
provinces AS (SELECT DISTINCT province, province_code AS code FROM train),
cities AS (SELECT DISTINCT city, city_code AS code FROM train),
items AS (SELECT DISTINCT goods, goods_code AS code FROM train)
SELECT customer_id,
       coalesce(provinces.code, (SELECT count(*) FROM provinces)) AS province_code,
       coalesce(cities.code, (SELECT count(*) FROM cities)) AS city_code,
       coalesce(items.code, (SELECT count(*) FROM items)) AS goods_code,
       (provinces.code IS NULL)::INT + (cities.code IS NULL)::INT + (items.code IS NULL)::INT
           AS unseen
FROM score LEFT JOIN provinces USING (province) LEFT JOIN cities USING (city)
LEFT JOIN items ON score.goods IS NOT DISTINCT FROM items.goods"""


def _training_set_sql(cutoff: str) -> str:
    history = f"(SELECT * FROM cleaned WHERE order_pay_time < '{cutoff}')"
    last_date_sql = (
        "SELECT customer_id, max(order_pay_date) AS last_date FROM lines GROUP BY ALL"
    )
    return f"""
    SELECT DATE '{cutoff}' AS cutoff, customer_id, count, user_order_day, father_order_count,
           freq_goods, (DATE '{cutoff}' - last_date)::INT AS days_since_last,
           (customer_id IN (SELECT customer_id FROM cleaned
                            WHERE order_pay_date - DATE '{cutoff}' BETWEEN 0 AND 179))::INT AS label
    FROM {over(history, left_join_sql("customer_id", MEMBERSHIP, FREQUENCY, FAVOURITE, last_date_sql))}"""


ROLLING_CUTOFF_TRAINING_SETS = WITH_CLEANED + " UNION ALL ".join(
    _training_set_sql(f"2013-{month:02d}-04") for month in (4, 5, 6, 7)
)

_NUMERIC_FEATURE_EXPRS = ", ".join(
    f"coalesce({name}::DOUBLE, 0) AS {name}" for name in COMPARABLE_FEATURES
)

FEATURE_CORRELATIONS = f"""{WITH_CLEANED},
cells AS (
    UNPIVOT (SELECT customer_id, label::DOUBLE AS label, {_NUMERIC_FEATURE_EXPRS} FROM {_TRAINING})
    ON COLUMNS(* EXCLUDE customer_id) INTO NAME feature VALUE value)
SELECT a.feature AS column_a, b.feature AS column_b,
       CASE WHEN min(a.value) = max(a.value) OR min(b.value) = max(b.value) THEN NULL
            WHEN abs(corr(a.value, b.value)) < 1e-9 THEN 0
            ELSE corr(a.value, b.value) END AS correlation
FROM cells a JOIN cells b USING (customer_id) WHERE a.feature < b.feature GROUP BY 1, 2"""

REPURCHASE_COHORTS = f"""{WITH_CLEANED},
buyers AS (
    SELECT customer_id, date_trunc('month', min(order_pay_date))::DATE AS cohort_month,
           list_sort(list(DISTINCT order_pay_date))[2] AS second_date
    FROM history GROUP BY customer_id),
followed AS (
    SELECT *,
           unnest(range(date_diff('month', cohort_month, DATE '2014-01-01')))::INT AS months_later
    FROM buyers),
spent AS (
    SELECT customer_id, date_diff('month', cohort_month, order_pay_date)::INT AS months_later,
           coalesce(sum(order_detail_amount), 0) AS spend
    FROM history JOIN buyers USING (customer_id) GROUP BY 1, 2)
SELECT cohort_month, months_later, count(*) AS customers, count(spend) AS active,
       count(*) FILTER (date_diff('month', cohort_month, second_date) <= months_later) AS returned,
       returned / customers AS repurchase_rate, coalesce(sum(spend), 0) AS amount
FROM followed LEFT JOIN spent USING (customer_id, months_later) GROUP BY 1, 2"""
