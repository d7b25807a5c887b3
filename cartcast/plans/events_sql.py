"""DuckDB reference SQL for the order event queries."""

EVENT_CLOCK_SQL = """
SELECT order_id, user_id, order_number,
       sum(coalesce(days_since_prior_order, 0)) OVER (PARTITION BY user_id ORDER BY order_number)
           AS cumulative_days,
       cumulative_days * 24 + order_hour_of_day AS timestamp_hour
FROM basket_orders
"""

ORDER_EVENTS_SQL = f"""
SELECT order_id, user_id,
       list(product_id ORDER BY add_to_cart_order NULLS LAST, product_id) AS products,
       order_dow, order_hour_of_day, timestamp_hour
FROM basket_orders
JOIN ({EVENT_CLOCK_SQL}) USING (order_id, user_id)
JOIN order_products_train USING (order_id)
WHERE product_id IS NOT NULL AND order_dow IS NOT NULL AND order_hour_of_day IS NOT NULL
GROUP BY ALL
"""

REPLAYED_EVENTS_SQL = f"""
SELECT *, row_number() OVER (ORDER BY timestamp_hour, order_id)::INT AS replay_position
FROM ({ORDER_EVENTS_SQL}) QUALIFY replay_position <= 1000
"""


def _json_integer_sql(field: str, data_type: str) -> str:
    return f"""
    CASE WHEN json_type(body, '$.{field}') IN ('BIGINT', 'UBIGINT')
         THEN TRY_CAST(body ->> '$.{field}' AS {data_type}) END AS {field}
    """


# DuckDB uses the first value of a duplicate JSON key, so this assumes payloads have unique keys.
DECODED_MESSAGES_SQL = f"""
SELECT message_id, body IS NOT NULL AS well_formed,
       {_json_integer_sql("order_id", "BIGINT")}, {_json_integer_sql("user_id", "BIGINT")},
       CASE WHEN json_type(body, '$.products') = 'ARRAY'
             AND list_has_all(['BIGINT', 'UBIGINT', 'NULL'], json_type(body, '$.products[*]'))
            THEN TRY_CAST(body -> '$.products' AS BIGINT[]) END AS products,
       {_json_integer_sql("order_dow", "INT")}, {_json_integer_sql("order_hour_of_day", "INT")},
       CASE WHEN json_type(body, '$.timestamp_hour') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
            THEN TRY_CAST(body ->> '$.timestamp_hour' AS DOUBLE) END AS timestamp_hour
FROM (
    SELECT message_id,
           CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\\s*[{{]') THEN payload END
               AS body
    FROM order_messages
)
"""

MESSAGE_LATENESS_SQL = """
SELECT wait_seconds,
       count(*) FILTER (arrived_at > sent_at + to_seconds(wait_seconds)) AS later_messages,
       count(message_id) AS message_count, later_messages / nullif(message_count, 0) AS later_share
FROM (VALUES (1), (7), (60), (600), (3600), (14400)) w (wait_seconds)
LEFT JOIN order_messages ON true
GROUP BY wait_seconds
"""

TOPIC_GAPS_SQL = """
SELECT partition_id,
       lag(log_offset) OVER (PARTITION BY partition_id ORDER BY log_offset, arrived_at) + 1
           AS first_missing_offset,
       log_offset - first_missing_offset AS dropped_records, arrived_at AS resumed_at
FROM topic_log
QUALIFY dropped_records > 0
"""

TOPIC_BACKLOG_SQL = """
WITH slots AS (
    SELECT floor(epoch_us(arrived_at) / 7000000)::BIGINT AS slot, count(*) AS arrived
    FROM topic_log GROUP BY ALL
), totals AS (
    SELECT *, sum(arrived) OVER (ORDER BY slot) AS total FROM slots
)
SELECT to_timestamp(own.slot * 7) AS slot_start, own.arrived,
       max(own.total - since.total + since.arrived - 200 * (own.slot - since.slot))::BIGINT
           AS waiting,
       (waiting - 1) // 200 * 7 AS lag_seconds
FROM totals own JOIN totals since ON since.slot <= own.slot
GROUP BY own.slot, own.arrived
"""

MERGED_LINES_SQL = f"""
WITH lines AS (FROM order_products_prior UNION ALL FROM order_products_train),
firsts AS (
    FROM order_messages JOIN ({DECODED_MESSAGES_SQL}) USING (message_id) WHERE order_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, message_id) = 1
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY arrived_at, message_id)
              + (SELECT coalesce(max(order_number), 0) FROM basket_orders WHERE user_id = f.user_id)
              AS number
    FROM firsts f
    WHERE user_id IS NOT NULL AND list_count(products) > 0
      AND order_id NOT IN (SELECT order_id FROM basket_orders UNION SELECT order_id FROM lines)
)
SELECT order_id, product_id, user_id, 'prior' AS eval_set, number::INT AS order_number, order_dow,
       order_hour_of_day, list_position(products, product_id)::INT AS add_to_cart_order,
       (number > min(number) OVER (PARTITION BY user_id, product_id) OR EXISTS (
           FROM lines JOIN basket_orders o USING (order_id)
           WHERE o.user_id = n.user_id AND lines.product_id = n.product_id
       ))::INT AS reordered
FROM (SELECT *, unnest(list_distinct(products)) AS product_id FROM numbered) n
"""
