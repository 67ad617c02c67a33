"""DuckDB reference queries used to independently validate the Spark cleaning jobs."""

from comeback.cleaning.audits import ORDER_LEVEL_COLUMNS
from comeback.schema import ORDER_LINE

NAN_AS_NULL = ", ".join(
    f"if(isnan({name}), NULL, {name}) AS {name}"
    for name, dtype in ORDER_LINE.items()
    if dtype == "double"
)


def _repair_pass_sql(pass_number: int, source: str, condition: str) -> str:
    """Build the CTEs for one repair pass, computing in integer cents.

    ``shares_<pass_number>`` holds each order's shares; ``pass_<pass_number>`` holds the output lines.
    """

    def share_expr(total_column: str) -> str:
        cents = f"sum(round({total_column} * 100)::HUGEINT)"
        divisor = f"count({total_column}) * flagged_lines"
        return f"sign({cents}) * ((2 * abs({cents}) + {divisor}) // nullif(2 * {divisor}, 0)) / 100"

    return f"""
    shares_{pass_number} AS (
        SELECT order_id, count(order_detail_id) AS flagged_lines,
               {share_expr("order_amount")} AS amount_share,
               {share_expr("order_total_payment")} AS payment_share
        FROM {source} WHERE order_id IS NOT NULL AND {condition} GROUP BY order_id),
    pass_{pass_number} AS (
        SELECT line.* REPLACE (
            coalesce(amount_share, order_detail_amount) AS order_detail_amount,
            if(amount_share IS NULL, order_detail_payment, payment_share) AS order_detail_payment)
        FROM {source} line LEFT JOIN shares_{pass_number} USING (order_id))"""


def build_cleaning_ctes(source: str = "order_lines") -> str:
    """Build the CTEs that derive ``cleaned`` and the scoring ``history`` from raw lines."""
    zero_payment = "order_detail_payment = 0 AND order_total_payment IS DISTINCT FROM 0"
    return f"""
    delivered AS (
        SELECT * REPLACE ({NAN_AS_NULL},
            nullif(customer_province, '') AS customer_province,
            nullif(customer_city, '') AS customer_city)
        FROM {source}),
    {_repair_pass_sql(1, "delivered", "order_detail_amount IS NULL")},
    {_repair_pass_sql(2, "pass_1", zero_payment)},
    cleaned AS (
        SELECT * REPLACE (abs(order_detail_discount) AS order_detail_discount,
                          coalesce(customer_gender, 0) AS customer_gender),
               order_pay_time::DATE AS order_pay_date,
               month(order_pay_time)::INT AS month,
               month(order_pay_time) || '_' || day(order_pay_time) AS month_day
        FROM pass_2 WHERE customer_id IS NOT NULL),
    history AS (SELECT * FROM cleaned WHERE order_pay_time < '2014-01-01')"""


WITH_CLEANED = f"WITH {build_cleaning_ctes()}"

CLEAN_ORDER_LINES = f"{WITH_CLEANED} SELECT * FROM cleaned"

CUT_SNAPSHOTS = f"""{WITH_CLEANED}
SELECT snapshot, count(customer_id) AS lines, count(DISTINCT customer_id) AS customers,
       coalesce(sum(order_detail_amount), 0) AS amount,
       min(order_pay_time) AS first_paid, max(order_pay_time) AS last_paid
FROM (VALUES ('train_history', TIMESTAMP '-infinity', TIMESTAMP '2013-07-04'),
             ('label_window', TIMESTAMP '2013-07-04', TIMESTAMP 'infinity'),
             ('score_history', TIMESTAMP '-infinity', TIMESTAMP '2014-01-01')
     ) spans(snapshot, opens, closes)
LEFT JOIN cleaned ON order_pay_time >= opens AND order_pay_time < closes
GROUP BY snapshot"""

ORDER_LINE_DEFECT_RATES = f"""{WITH_CLEANED},
counts AS (
    SELECT count(*) AS total,
        count(*) - count(customer_id) AS missing_customer,
        count(*) - count(customer_gender) AS missing_gender,
        count(*) - count(order_pay_time) AS missing_pay_time,
        count(*) - count(order_detail_amount) AS missing_amount,
        count(*) - count(order_detail_payment) AS missing_payment,
        count(*) FILTER (order_detail_amount = 0 AND order_amount > 0) AS zero_amount,
        count(*) FILTER (order_detail_payment = 0 AND order_total_payment > 0) AS zero_payment,
        count(*) FILTER (order_detail_discount < 0) AS negative_discount
    FROM delivered)
SELECT defect, lines, lines / nullif(total, 0) AS share
FROM (UNPIVOT counts ON COLUMNS(* EXCLUDE (total)) INTO NAME defect VALUE lines)"""

FLAGGED_AMOUNT_LINES = f"""{WITH_CLEANED},
amounts AS (
    SELECT order_detail_id, order_id, order_detail_amount, order_detail_payment, order_amount,
           order_total_payment
    FROM delivered)
SELECT 'missing_amount' AS flag, * FROM amounts WHERE order_detail_amount IS NULL
UNION ALL
SELECT 'zero_payment', * FROM amounts
WHERE order_detail_payment = 0 AND order_total_payment IS DISTINCT FROM 0"""

ORDER_SHARES = f"""{WITH_CLEANED}
SELECT 1 AS repair_pass, * FROM shares_1 UNION ALL SELECT 2, * FROM shares_2"""

AMOUNT_REPAIR_LOG = f"""
WITH remembered AS (
    SELECT *, if(isnan(order_detail_amount), NULL, order_detail_amount) AS old_amount,
              if(isnan(order_detail_payment), NULL, order_detail_payment) AS old_payment
    FROM order_lines),
{build_cleaning_ctes("remembered")}
SELECT order_detail_id, order_id, old_amount, old_payment,
       order_detail_amount AS new_amount, order_detail_payment AS new_payment,
       if(amount_share IS NULL, 1, 2) AS last_pass
FROM pass_2 LEFT JOIN shares_2 USING (order_id)
WHERE round(old_amount * 100) IS DISTINCT FROM round(new_amount * 100)
   OR round(old_payment * 100) IS DISTINCT FROM round(new_payment * 100)"""

ORDER_TOTAL_RECONCILIATION = f"""{WITH_CLEANED},
raw AS (
    SELECT order_id, count(*) AS lines, max(order_amount) AS order_amount,
           coalesce(sum(order_detail_amount), 0) AS raw_sum
    FROM delivered GROUP BY order_id),
repaired AS (
    SELECT order_id, coalesce(sum(order_detail_amount), 0) AS repaired_sum
    FROM pass_2 GROUP BY order_id)
SELECT *,
    CASE WHEN order_amount IS NULL THEN 'unknown'
         WHEN abs(round(repaired_sum * 100) - round(order_amount * 100)) <= lines THEN 'balanced'
         WHEN repaired_sum > order_amount THEN 'over'
         ELSE 'under' END AS verdict
FROM raw JOIN repaired USING (order_id)"""

NEGATIVE_DISCOUNT_AUDIT = f"""{WITH_CLEANED}
SELECT order_detail_id, order_id, order_detail_discount, -order_detail_discount AS fixed_discount,
       if(order_id IS NULL, NULL, count(*) OVER (PARTITION BY order_id)) AS order_rows,
       coalesce(order_total_discount = fixed_discount, false) AS mirrors_total
FROM delivered QUALIFY order_detail_discount < 0"""

CONFLICTING_ORDERS = WITH_CLEANED + " UNION ALL ".join(
    f"""
    SELECT order_id, '{name}' AS column_name, count(DISTINCT {name}) AS distinct_values,
           count(*) AS lines
    FROM delivered WHERE order_id IS NOT NULL GROUP BY order_id HAVING distinct_values > 1"""
    for name in ORDER_LEVEL_COLUMNS
)

REPEATED_LINE_IDS = f"""{WITH_CLEANED},
copies AS (SELECT order_detail_id, count(*) AS copies FROM delivered GROUP BY ALL),
versions AS (
    SELECT order_detail_id, count(*) AS versions
    FROM (SELECT DISTINCT * FROM delivered) GROUP BY ALL)
SELECT * FROM copies JOIN versions USING (order_detail_id) WHERE copies.copies > 1"""
