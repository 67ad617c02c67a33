"""Names of the model's 140 features, in the column order of the feature tables."""

from collections.abc import Sequence

from comeback.functions.summaries import summary_names
from comeback.settings import FEATURE_OPTIONS

# Sizes of the three item embeddings.
COMPONENTS = 10
TOPICS = 40
CLUSTERS = 3


def gender_column(code: int) -> str:
    """Return the indicator column name for a gender code."""
    return f"gender_{code}".replace("-", "minus_")


def with_genders(features: Sequence[str], genders: Sequence[int]) -> tuple[str, ...]:
    """Return ``features`` with the default gender indicators replaced by those for ``genders``."""
    start = features.index(GENDERS[0])
    return (
        *features[:start],
        *map(gender_column, genders),
        *features[start + len(GENDERS) :],
    )


GENDERS = tuple(map(gender_column, FEATURE_OPTIONS.genders))
MEMBERSHIP_GENDER = ("count", "is_member", *GENDERS)
LOCATION = ("customer_province", "customer_city")
LINE_COUNTS = (
    "is_customer_rate_0",
    "is_customer_rate_1",
    "is_customer_have_discount_count",
    "goods_has_discount_counts",
    "goods_has_not_discount_counts",
    "goods_status_1",
    "goods_status_2",
)
PRICE_QUANTITY = tuple(
    f"{prefix}_{statistic}"
    for prefix in ("goods_price", "user_good_amount")
    for statistic in ("max", "min", "mean")
)
DISCOUNT_TOTALS = ("order_total_discount_sum", "order_detail_discount_sum")
MOST_FREQUENT_STATUS = ("order_status_most", "order_detail_status_most")
RECENCY = (
    "order_pay_dayofyear_max",
    "order_pay_dayofyear_min",
    "order_pay_dayofyear_gap",
    "order_pay_date_last",
)
FREQUENCY = (
    "user_goods_count",
    "user_order_day",
    "user_order_rebuy_day",
    "user_order_count",
    "user_order_perday",
    "father_order_count",
)
MONTHLY_ACTIVITY = summary_names("monthly_count", "monthly_day", "monthly_goods")
MONTHLY_SPEND = summary_names("monthly_price")
MONTHLY_DISCOUNT = summary_names("monthly_discount_price")
ITEM_LOYALTY = summary_names("userGoods_count", "userGoods_day")

# Customer features, aggregated from each customer's own order lines.
CUSTOMER = (
    *LOCATION,
    "freq_goods",
    *MEMBERSHIP_GENDER,
    *LINE_COUNTS,
    *PRICE_QUANTITY,
    *DISCOUNT_TOTALS,
    *MOST_FREQUENT_STATUS,
    *RECENCY,
    *FREQUENCY,
    *MONTHLY_ACTIVITY,
    *MONTHLY_SPEND,
    *MONTHLY_DISCOUNT,
    *ITEM_LOYALTY,
)

REACH = (
    "goods_customer",
    "goods_day",
    "goods_count",
    "goods_order_rebuy_day",
    "goods_comment_count",
    "goods_comment_user",
)
MONTHLY_SALES = summary_names("goods_monthly_count", "goods_monthly_user")
BUYER_LOYALTY = summary_names("goodsUser_count", "goodsUser_day")
REPEAT_PURCHASES = (
    "goods_rebuy_usercount",
    "goods_rebuy_usercount_ratio",
    "goods_rebuyUser_daycount",
    "goods_rebuyUser_daycount_ratio",
)

# Item features, aggregated from all order lines and joined to customers on their favourite item.
ITEM = (*REACH, *MONTHLY_SALES, *BUYER_LOYALTY, *REPEAT_PURCHASES)
EMBEDDING = (
    *(f"pca{number}" for number in range(1, COMPONENTS + 1)),
    *(f"lda{number}" for number in range(1, TOPICS + 1)),
    "cluster",
)

ALL = (*CUSTOMER, *ITEM, *EMBEDDING)
