"""Tests for encoding and decoding order events. All payloads are synthetic, some deliberately malformed."""

import json
import random

from cartcast.operators.events import build_events, decode_events, select_event_orders
from cartcast.plans import events
from cartcast.plans.events_sql import ORDER_EVENTS_SQL
from cartcast.schema import ORDER_EVENT_SCHEMA, STRING, make_schema
from cartcast.session import create_small_df
from cartcast.sources.shop import Shop
from tests.comparison import assert_matches_sql, assert_rows

VALUES = [
    *[
        "0",
        "-0",
        "7",
        "2147483648",
        "-9223372036854775808",
        "9223372036854775808",
        "1" + "0" * 45,
    ],
    *[
        "7.0",
        "0.1",
        "1e2",
        '"7"',
        '""',
        '"NaN"',
        "true",
        "null",
        "{}",
        '{"user_id": 1}',
    ],
    *[
        "[]",
        "[null]",
        "[1, null, 1]",
        "[1.0]",
        '[1, "2", 3]',
        "[[1]]",
        "[9223372036854775808]",
    ],
    *['[{"user_id": 5}, 1]', '{"a": 1, "a": 2}', '[{"a": 1, "a": 2}, {"user_id": 5}]'],
    *['"[7]"', r'"\\"', r'"\": 7, \"user_id\": \""', json.dumps("aé" * 5_000)],
    *["NaN", "01", "'7'", "[1,]", "[1, x]"],
]
PAYLOAD_TEMPLATES = ["%s"] * 20 + [
    " %s\n",
    "[%s]",
    "%s x",
    "%s]",
    "%s,1",
    "%s{}",
    "%s,{}",
    "%s}",
    "1,%s",
]


def reference_decode(payload: str | None) -> tuple:
    def reject_constant(constant):
        raise ValueError(constant)

    def int_or_none(value, bits):
        bound = 2 ** (bits - 1)
        return value if type(value) is int and -bound <= value < bound else None

    try:
        body = json.loads(payload or "", parse_constant=reject_constant)
    except ValueError:
        body = None
    if not isinstance(body, dict):
        return payload, False, *[None] * len(ORDER_EVENT_SCHEMA)
    products = body.get("products")
    hour = body.get("timestamp_hour")
    is_valid_product_list = isinstance(products, list) and all(
        product_id is None or int_or_none(product_id, 64) is not None
        for product_id in products
    )
    return (
        payload,
        True,
        int_or_none(body.get("order_id"), 64),
        int_or_none(body.get("user_id"), 64),
        products if is_valid_product_list else None,
        int_or_none(body.get("order_dow"), 32),
        int_or_none(body.get("order_hour_of_day"), 32),
        float(hour) if type(hour) in (int, float) else None,
    )


def test_decode_events_matches_strict_json_parser(spark):
    rng = random.Random(6)
    field_names = [
        *ORDER_EVENT_SCHEMA.names,
        "User_id",
        r"user\u005fid",
        "note",
        "syntax_error",
    ]
    payloads = {None, "", "null", "7", '"text"', "{", "{}"}
    for _ in range(4_000):
        sampled_names = rng.choices(field_names, k=rng.randint(1, 5))
        fields = [f'"{name}": {rng.choice(VALUES)}' for name in sampled_names]
        payload = rng.choice(PAYLOAD_TEMPLATES) % f"{{{', '.join(fields)}}}"
        payloads.add(payload[: rng.randint(1, 30 * len(payload))])

    messages_df = create_small_df(spark, zip(payloads), make_schema(payload=STRING))
    assert_rows(
        decode_events(messages_df), [reference_decode(payload) for payload in payloads]
    )


def test_event_timestamps_are_relative_to_user_order_history(spark, four_users_dir):
    shop = Shop.in_folder(spark, four_users_dir)
    assert_rows(
        build_events(
            select_event_orders(shop.orders, shop.target_lines), shop.target_lines
        ),
        [
            (104, 1, [10, 13], 3, 9, 585.0),
            (301, 3, [11], 6, 12, 12.0),
            (403, 4, [11], 0, 11, 155.0),
        ],
    )


def test_published_payloads_decode_to_source_events(spark, odd_dir):
    published_df = events.publish_order_events(spark, odd_dir)

    assert_matches_sql(published_df.drop("payload"), ORDER_EVENTS_SQL, odd_dir)
    for row in published_df.collect():
        event = row.asDict()
        assert json.loads(event.pop("payload")) == event
