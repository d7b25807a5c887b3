"""Retail test datasets. All rows are synthetic, including the malformed messages and CSV lines."""

from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow
from pyarrow import parquet
from pyspark.sql.pandas.types import to_arrow_schema

from cartcast.schema import INPUT_TABLE_SCHEMAS

# Aligned to both hourly and 7-second window boundaries.
BASE_TIMESTAMP = datetime.fromtimestamp(70_596 * 7 * 3_600, UTC)


def at(seconds: float) -> datetime:
    return BASE_TIMESTAMP + timedelta(seconds=seconds)


def message(message_id: int, seconds: float, payload: str | None) -> tuple:
    return message_id, at(seconds), at(seconds), payload


def lines(order_id: int, *items: tuple) -> list[tuple]:
    """Build order line rows from (product_id, reordered) pairs given in add-to-cart order."""
    return [
        (order_id, product_id, position, reordered)
        for position, (product_id, reordered) in enumerate(items, 1)
    ]


def write_dataset(
    output_dir: Path, tables: dict[str, list], on_top_of: str | None = None
) -> str:
    for name, schema in INPUT_TABLE_SCHEMAS.items():
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        if on_top_of:
            rows += parquet.read_table(f"{on_top_of}/{name}.parquet").to_pylist()
        table = pyarrow.Table.from_pylist(rows, to_arrow_schema(schema))
        parquet.write_table(table, output_dir / f"{name}.parquet")
    return str(output_dir)


FOUR_USER_DATASET = {
    "basket_orders": [
        (101, 1, "prior", 1, 0, 8, None),
        (102, 1, "prior", 2, 0, 9, 7.0),
        (103, 1, "prior", 3, 3, 8, 10.0),
        (104, 1, "train", 4, 3, 9, 7.0),
        (201, 2, "prior", 1, 5, 20, None),
        (202, 2, "prior", 2, 5, 22, 0.0),
        (203, 2, "test", 3, 0, 20, 30.0),
        (301, 3, "train", 1, 6, 12, None),
        (401, 4, "prior", 1, 1, 10, None),
        (402, 4, "prior", 2, 3, 10, 2.0),
        (403, 4, "train", 3, 0, 11, 4.0),
    ],
    "order_products_prior": [
        *lines(101, (10, 0), (11, 0)),
        *lines(102, (10, 1), (12, 0)),
        *lines(103, (12, 1), (10, 1)),
        *lines(201, (12, 0)),
        *lines(202, (12, 1), (10, 0)),
        *lines(402, (11, 0)),
    ],
    "order_products_train": [
        *lines(104, (10, 1), (13, 0)),
        *lines(301, (11, 0)),
        *lines(403, (11, 1)),
    ],
    "products": [
        (10, "Milk", 1, 1),
        (11, "Curd", 2, 1),
        (12, "Rye", 3, 2),
        (13, "Spelt", 3, 2),
    ],
    "aisles": [(1, "milk"), (2, "cheese"), (3, "bread")],
    "departments": [(1, "dairy"), (2, "bakery")],
    "order_messages": [
        message(
            1, 0, '{"order_id": 1, "user_id": 1, "products": [10, 13], "order_dow": 3}'
        ),
        message(
            2, 6.5, '{"order_id": 2, "user_id": 1, "products": [10], "timestamp": 1.5}'
        ),
        message(3, 1, '{"order_id": 3, "user_id": 2, "products": [12]}'),
        message(4, 2, '{"order_id": 4, "user_id": 99, "products": [10]}'),
        message(5, 3, '{"order_id": 5, "user_id": 3, "products": []}'),
        message(6, 3, "not json"),
        message(7, 4, '{"order_id": 6, "products": [10, 11]}'),
        message(8, 5, '{"order_id": 7, "user_id": 4, "products": [null]}'),
        message(9, 1_799, '{"order_id": 8, "user_id": 1, "products": [null, 11]}'),
        message(10, 1_800, '{"order_id": 3, "user_id": 2}'),
    ],
    "prediction_requests": [
        (1, 1, at(7)),
        (2, 2, at(3_607)),
        (3, 3, at(10)),
        (4, None, at(10)),
    ],
}

EDGE_CASE_ROWS = {
    "basket_orders": [
        (-1, -7, "prior", 1, None, None, None),
        (-2, -7, "prior", 1, 9, 99, 0.0),
        (-3, -7, "prior ", 70_000, -1, -1, 30.0),
        (-4, -7, "train", 2_000_000_000, 2, 5, 3.0),
        (-5, -7, "train", -70_000, 2, 5, 1.0),
        (-6, 2**40, "TRAIN", 1, 0, 0, None),
        (-7, -8, "prior", 1, None, None, None),
    ],
    "order_products_prior": [
        *[(-1, -5, None, None)] * 3,
        *lines(-2, (None, None), (-5, 1), (-6, 7)),
        *lines(-3, (-6, 0)),
        *lines(-4, (-6, 1)),
        *lines(-7, (None, None)),
        *lines(
            -99, *[(product_id, 1) for product_id in range(1, 8_000, 20)], (7311, 1)
        ),
    ],
    "order_products_train": [
        *[(-4, -5, None, 1)] * 2,
        *lines(-4, (None, 0), (-6, None)),
        *lines(-5, (123_456, 0)),
        *lines(-6, (None, 0)),
        *lines(-98, (-5, 1)),
    ],
    "products": [(-5, None, None, -1), (-6, " \U0001f955", -1, None)],
    "aisles": [(-1, None), (-2, "unused")],
    "departments": [(-1, "")],
    "order_messages": [
        message(-1, 0, None),
        message(-2, 0, '{"user_id": -7, "products": [-5, -5, null]} trailing'),
        message(
            -3, 0, '{"order_id": -1, "user_id": -7, "products": [-5, -5, null, -6]}'
        ),
        message(-4, 0, '{"order_id": -1, "user_id": -7, "products": [-6]}'),
        message(-5, 6.999999, '{"order_id": "1", "user_id": -7, "products": [-5]}'),
        message(
            -6,
            7,
            '{"order_id": 1.0, "user_id": -7, "products": [0], "timestamp_hour": 3}',
        ),
        message(
            -7, 8, '{"user_id": -7, "products": [1, "2"], "order_dow": 4294967296}'
        ),
        message(-8, 9, '[{"user_id": -7, "products": [-5]}]'),
        (-9, at(-86_400 * 400), at(10), '{"user_id": -8, "products": [-5]}'),
    ],
    "prediction_requests": [
        (-1, -7, at(6)),
        (-2, -7, at(7)),
        (-2, -7, at(7)),
        (-3, -7, at(3_613)),
        (-4, -7, at(3_614)),
        (-5, None, at(7)),
    ],
    "export_lines": [
        (
            -1,
            "products",
            "products-odd.csv",
            1,
            "product_id,product_name,aisle_id,department_id",
        ),
        (-2, "products", "products-odd.csv", 2, '14,"Pan 9"", Oval, Steel",3,2'),
        (-3, "products", "products-odd.csv", 3, '+015,"C:\\dir\\", 3 ,"2",surplus'),
        (-4, "products", "products-odd.csv", 4, "   "),
        (-5, "products", "products-odd.csv", 5, '#1,"",1.0,99999999999999999999'),
        (-6, "products", "products-odd.csv", 6, ","),
        (-7, "coupons", "coupons.csv", 1, 'code,"worth, net",unused'),
        (-8, "coupons", "coupons.csv", 2, "2147483648,-.5,"),
    ],
}
