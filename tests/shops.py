"""Small shop datasets for tests. All records, including the malformed ones, are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from comeback import schema

NAN = float("nan")
TABLE_SCHEMAS = {
    "order_lines": schema.ORDER_LINE,
    "order_line_changes": schema.LINE_CHANGE,
    "order_exports": schema.EXPORT_LINE,
    "outside_scores": schema.OUTSIDE_SCORE,
    "goods_pairs": schema.ITEM_PAIR,
}
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def make_order_line(**values):
    """Build an order line with unspecified columns set to null. Timestamps may be ISO strings."""
    for name in ("order_pay_time", "changed_at"):
        if isinstance(values.get(name), str):
            values[name] = datetime.fromisoformat(values[name])
    return dict.fromkeys(schema.ORDER_LINE) | values


def make_purchase(customer_id, item_id, paid_at="2013-03-01", **values):
    return make_order_line(
        customer_id=customer_id, goods_id=item_id, order_pay_time=paid_at, **values
    )


def make_arrow_table(rows, table_schema=schema.ORDER_LINE):
    fields = [(name, _ARROW_TYPES[dtype]) for name, dtype in table_schema.items()]
    return pa.Table.from_pylist(list(rows), pa.schema(fields))


def make_dataframe(spark, rows, table_schema=schema.ORDER_LINE):
    ddl = ", ".join(f"{name} {dtype}" for name, dtype in table_schema.items())
    return spark.createDataFrame(make_arrow_table(rows, table_schema), ddl)


def write_tables(data_dir, **tables):
    """Write all input tables to `data_dir` as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name, table_schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), table_schema),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def csv_line(fields):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="").writerow(fields)
    return buffer.getvalue()


def csv_lines(rows, columns=tuple(schema.ORDER_LINE)):
    return [
        csv_line(columns),
        *(csv_line([row.get(name) for name in columns]) for row in rows),
    ]


_CUSTOMERS = [None, 0, -7, 2**63 - 1, -(2**63), *range(9, 120)]
_ITEMS = [None, 0, -3, 2**40, *range(8, 40)]
_PLACES = [None, "", " ", "None", "Ab", "ab", "Ab ", "é", "é", 'a,"b"\\', "～", "𠀋"]
_EDGE_TIMES = [
    "2012-02-29 12:00:00",
    "2012-07-03 08:00:00",
    "2012-12-31 23:59:59",
    "2013-03-10 02:30:00",
    "2013-07-03 23:59:59",
    "2013-07-04 00:00:00",
    "2013-12-30 23:59:59",
    "2013-12-31 00:00:00",
    "2014-01-01 00:00:00",
]


def _edge_case_order(rng, order_id, num_lines):
    choice = rng.choice

    def sample_order_fields():
        typical_time = datetime(2013, 1, 1) + timedelta(
            days=rng.randrange(380), hours=choice([0, 9])
        )
        return {
            "order_id": order_id,
            "customer_id": choice(
                [9, choice(_CUSTOMERS), choice(_CUSTOMERS), choice(_CUSTOMERS)]
            ),
            "order_pay_time": choice(
                [typical_time, typical_time, typical_time, choice([None, *_EDGE_TIMES])]
            ),
            "order_amount": choice(
                [None, NAN, 0.0, -10.01, 10.01, 2.01, 5.35, 100.0, 100.0]
            ),
            "order_total_payment": choice([None, NAN, 0.0, 0.01, 8.0, 90.05]),
            "order_total_discount": choice([None, NAN, 0.1, 0.2, 0.3, -1.5]),
            "order_status": choice([None, 1, 2, 6]),
        }

    order_fields = sample_order_fields()
    return [
        make_order_line(
            **(order_fields if rng.random() < 0.85 else sample_order_fields()),
            order_detail_id=choice([None, *(rng.randrange(1500) for _ in range(9))]),
            order_detail_amount=choice([None, NAN, 0.0, 0.1, 0.2, *[5.35, 50.0] * 5]),
            order_detail_payment=choice([None, NAN, 0.0, 4.0, 4.0, 45.0, 45.0]),
            order_detail_discount=choice([None, NAN, 0.0, -0.1, 0.2]),
            order_detail_status=choice([None, -1, 1, 2]),
            order_detail_goods_num=choice([None, NAN, 0.0, 1.0, 2.5]),
            is_customer_rate=choice([None, 0, 1, 2]),
            member_id=choice([None, -1, 0, 70]),
            is_member_actived=choice([None, 0, 1]),
            customer_gender=choice([None, 0, 1, 2, 3]),
            customer_province=choice(_PLACES),
            customer_city=choice([*_PLACES, f"city {rng.randrange(50)}"]),
            goods_id=choice(
                [
                    8,
                    choice(_ITEMS),
                    choice(_ITEMS),
                    choice([None, rng.randrange(40, 90)]),
                ]
            ),
            goods_price=choice([None, NAN, 0.0, -1.0, 19.9]),
            goods_has_discount=choice([None, 0, 1]),
            goods_status=choice([None, 0, 1, 2]),
        )
        for _ in range(num_lines)
    ]


def edge_case_lines(seed=1, orders=300):
    """Generate order lines with nulls, NaNs, duplicates, ties, extreme IDs and skewed keys."""
    rng = random.Random(seed)
    lines = _edge_case_order(rng, 1, 60) + _edge_case_order(rng, None, 12)
    for order_id in range(2, orders):
        lines += _edge_case_order(rng, order_id, rng.choice([1, 1, 2, 2, 3, 4]))
    lines += rng.choices(lines, k=30) + [make_order_line(), make_order_line()]
    rng.shuffle(lines)
    return lines


def _edge_case_exports(rng):
    malformed_values = [
        "",
        "1,2",
        '"open,',
        "1e3",
        " 7",
        "12.5x",
        "2013-02-30 10:00:00",
        "99999999999",
        "NA",
    ]
    rows = [{"file_id": 40, "line_no": 1, "line_text": "customer_id"}]
    for file_id in (-1, 2, 30):
        columns = [
            *rng.sample(list(schema.ORDER_LINE), 23 if file_id > 0 else 20),
            "note",
        ]
        records = edge_case_lines(seed=file_id + 5, orders=40)
        for index in rng.sample(range(len(records)), 25):
            records[index] = records[index] | {
                rng.choice(columns): rng.choice(malformed_values)
            }
        raw_lines = csv_lines(records, columns)
        raw_lines += [raw_lines[0], *malformed_values[:3]]
        rows += [
            {"file_id": file_id, "line_no": 3 * index - 4, "line_text": text}
            for index, text in enumerate(raw_lines)
        ]
    rng.shuffle(rows)
    return rows


def edge_case_tables():
    rng = random.Random(2)
    lines = edge_case_lines()
    changes = [
        row
        | {"change_id": change_id, "changed_at": datetime(2014, 2, rng.randint(1, 3))}
        | rng.choice(
            [{}, {"order_detail_id": rng.choice(lines[:50])["order_detail_id"]}]
        )
        for change_id, row in enumerate(edge_case_lines(seed=3, orders=320)[:120])
    ]
    score_values = [None, NAN, -0.1, 1.1, 0.0, 1.0, 0.5, 0.5, 1e-7]
    scores = [
        {
            "customer_id": rng.choice([*_CUSTOMERS, 5000]),
            "scorer": rng.choice(["panel", "panel", "Panel", ""]),
            "result": rng.choice([*score_values, rng.random(), rng.random()]),
        }
        for _ in range(500)
    ]
    items = [*_ITEMS, 8, 8, 5000]
    return {
        "order_lines": lines,
        "order_line_changes": changes + changes[::7],
        "order_exports": _edge_case_exports(rng),
        "outside_scores": [
            *scores,
            {"customer_id": 9, "scorer": "lone", "result": 0.2},
        ],
        "goods_pairs": [
            {"item_a": rng.choice(items), "item_b": rng.choice(items)}
            for _ in range(200)
        ],
    }


def make_repurchase_lines(num_customers=600):
    """Generate order lines in which purchase frequency predicts repurchase.

    Customers with even IDs buy on three days and repurchase with 90% probability.
    The rest buy on one day and repurchase with 10% probability.
    """
    rng = random.Random(4)
    lines = []
    for customer_id in range(num_customers):
        is_loyal = customer_id % 2 == 0
        days = [rng.randrange(start, start + 60) for start in (0, 60, 120)]
        days = days if is_loyal else [rng.choice(days)]
        if rng.random() < (0.9 if is_loyal else 0.1):
            days += [rng.randrange(185, 270), rng.randrange(280, 360)]
        for day in days:
            lines.append(
                make_purchase(
                    customer_id,
                    customer_id % 3 * 10 + rng.randrange(10),
                    datetime(2013, 1, 1, 12) + timedelta(day),
                    order_detail_id=len(lines),
                    order_id=len(lines),
                    order_detail_amount=rng.choice([None, 9.9, 20.0]),
                    order_amount=20.0,
                    customer_city=rng.choice([None, "north", "south"]),
                )
            )
    new_customer_lines = [
        make_purchase(9001, 777, "2013-09-01"),
        make_purchase(9002, 777, "2013-09-01"),
    ]
    unscored_lines = [
        make_purchase(9003, 1, "2014-01-01"),
        make_purchase(9004, 1, None),
        make_purchase(None, 1),
    ]
    return [*lines, *new_customer_lines, *unscored_lines]
