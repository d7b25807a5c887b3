"""DuckDB SQL for the expected output of the streaming jobs after all input is processed."""

from cartcast.plans import features_sql
from cartcast.plans.evaluation_sql import RULE_FRACTIONS_SQL
from cartcast.plans.events_sql import DECODED_MESSAGES_SQL

_EVENTS_SQL = f"FROM order_messages JOIN ({DECODED_MESSAGES_SQL}) USING (message_id)"
_PURCHASES_SQL = """
    SELECT user_id, product_id FROM order_products_prior JOIN basket_orders USING (order_id)
    WHERE product_id IS NOT NULL
"""

BASKET_ITEMS_SQL = f"""
SELECT * FROM (
    SELECT message_id, (generate_subscripts(products, 1) - 1)::INT AS basket_position, order_id,
           user_id, unnest(products) AS product_id, arrived_at
    FROM ({_EVENTS_SQL})
) WHERE user_id IS NOT NULL AND product_id IS NOT NULL
"""

REJECTED_MESSAGES_SQL = f"""
SELECT message_id, reason,
       CASE reason WHEN 'no_user' THEN coalesce(len(products), 0)
                   WHEN 'null_product' THEN len(products) - list_count(products)
                   ELSE 0 END::INT AS lost_items,
       payload
FROM (
    SELECT *, CASE WHEN NOT well_formed THEN 'malformed'
                   WHEN user_id IS NULL THEN 'no_user'
                   WHEN products IS NULL OR len(products) = 0 THEN 'no_products'
                   WHEN list_count(products) < len(products) THEN 'null_product' END AS reason
    FROM ({_EVENTS_SQL})
) WHERE reason IS NOT NULL
"""

DISTINCT_ORDERS_SQL = f"""
SELECT order_id, message_id, arrived_at, user_id, products,
       count(*) OVER (PARTITION BY order_id) AS message_count
FROM ({_EVENTS_SQL}) WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY arrived_at, message_id) = 1
"""

PRODUCT_TOTALS_SQL = f"""
SELECT product_id, count(*) FILTER (NOT is_streamed) AS history_purchases,
       count(*) FILTER (is_streamed) AS streamed_purchases, count(*) AS total_purchases
FROM (SELECT product_id, false AS is_streamed FROM ({_PURCHASES_SQL})
      UNION ALL SELECT product_id, true FROM ({BASKET_ITEMS_SQL}))
GROUP BY product_id
"""

EXACT_ACTIVE_USERS_SQL = f"""
SELECT to_timestamp(floor(epoch(sent_at) / 3600) * 3600) AS hour_start, count(*) AS message_count,
       count(DISTINCT user_id) AS users
FROM ({_EVENTS_SQL}) WHERE user_id IS NOT NULL GROUP BY 1
"""

COLD_START_RATES_SQL = f"""
WITH history AS (SELECT DISTINCT *, true AS is_known FROM ({_PURCHASES_SQL}))
SELECT to_timestamp(floor(epoch(sent_at) / 600) * 600) AS window_start, count(*) AS item_count,
       count(*) FILTER (user_id NOT IN (SELECT user_id FROM basket_orders)) AS unknown_user_items,
       count(*) FILTER (product_id NOT IN (SELECT product_id FROM history))
           AS unknown_product_items,
       count(*) - count(is_known) AS unknown_pair_items,
       unknown_pair_items / item_count AS cold_share
FROM ({BASKET_ITEMS_SQL})
JOIN order_messages USING (message_id)
LEFT JOIN history USING (user_id, product_id)
GROUP BY 1
"""

ENRICHED_ITEMS_SQL = f"""
SELECT message_id, basket_position, user_id, product_id, {features_sql.FILLED_FEATURES_SQL}
FROM ({BASKET_ITEMS_SQL})
LEFT JOIN ({features_sql.USER_FEATURES_SQL}) USING (user_id)
LEFT JOIN ({features_sql.PRODUCT_FEATURES_SQL}) USING (product_id)
LEFT JOIN ({features_sql.PAIR_FEATURES_SQL}) USING (user_id, product_id)
"""

SCORED_ITEMS_SQL = f"""
SELECT message_id, basket_position, user_id, product_id,
       coalesce(numerator / denominator, 0) AS reorder_probability
FROM ({BASKET_ITEMS_SQL}) LEFT JOIN ({RULE_FRACTIONS_SQL}) USING (user_id, product_id)
"""
