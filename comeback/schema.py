"""Input table schemas and schema validation."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

# Denormalised order log: one row per order line, including order, customer and item attributes.
ORDER_LINE = {
    "order_detail_id": "bigint",
    "order_detail_amount": "double",
    "order_detail_payment": "double",
    "order_detail_discount": "double",
    "order_detail_status": "int",
    "order_detail_goods_num": "double",
    "order_id": "bigint",
    "order_pay_time": "timestamp_ntz",
    "order_amount": "double",
    "order_total_payment": "double",
    "order_total_discount": "double",
    "order_status": "int",
    "is_customer_rate": "int",
    "customer_id": "bigint",
    "member_id": "bigint",
    "is_member_actived": "int",
    "customer_gender": "int",
    "customer_province": "string",
    "customer_city": "string",
    "goods_id": "bigint",
    "goods_price": "double",
    "goods_has_discount": "int",
    "goods_status": "int",
}

LINE_CHANGE = {**ORDER_LINE, "change_id": "bigint", "changed_at": "timestamp_ntz"}
EXPORT_LINE = {"file_id": "bigint", "line_no": "bigint", "line_text": "string"}
OUTSIDE_SCORE = {"customer_id": "bigint", "scorer": "string", "result": "double"}
ITEM_PAIR = {"item_a": "bigint", "item_b": "bigint"}


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong data type."""


def require_columns(df: DataFrame, expected_schema: Mapping[str, str]) -> DataFrame:
    """Select the expected columns in order, or raise listing every missing or mistyped column."""
    actual_schema = dict(df.dtypes)
    errors = [
        f"{name} is {actual_schema.get(name, 'missing')}, expected {dtype}"
        for name, dtype in expected_schema.items()
        if actual_schema.get(name) != dtype
    ]
    if errors:
        raise SchemaError("; ".join(errors))
    return (
        df
        if list(actual_schema) == list(expected_schema)
        else df.selectExpr(*expected_schema)
    )
