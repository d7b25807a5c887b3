"""DuckDB SQL for the feature tables and labelled datasets."""

from cartcast.schema import (
    FEATURE_DEFAULTS,
    PAIR_FEATURES,
    PRODUCT_FEATURES,
    PRODUCT_PROFILE_FEATURES,
    USER_FEATURES,
    USER_PROFILE_FEATURES,
)

ORDER_HISTORY_SQL = """
SELECT o.*, l.product_id, l.add_to_cart_order, l.reordered, p.aisle_id, p.department_id
FROM basket_orders o
LEFT JOIN order_products_prior l ON l.order_id = o.order_id
LEFT JOIN products p ON p.product_id = l.product_id
"""

TARGET_LINES_SQL = "FROM order_products_train LEFT JOIN basket_orders USING (order_id)"


def _mode_sql(table: str, column: str, name: str) -> str:
    return f"""
    SELECT user_id, {column} AS {name} FROM {table} GROUP BY user_id, {column}
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, {column} NULLS LAST) = 1
    """


USER_FEATURES_SQL = f"""
WITH history AS ({ORDER_HISTORY_SQL}),
rhythm AS (
    SELECT user_id, count(*) AS total_orders, avg(days_since_prior_order) AS avg_days_between_orders
    FROM basket_orders GROUP BY user_id
),
baskets AS (
    SELECT user_id, count(product_id) / count(DISTINCT order_id) AS avg_basket_size,
           avg(reordered) AS overall_reorder_rate
    FROM history GROUP BY user_id
)
SELECT * FROM rhythm
JOIN baskets USING (user_id)
JOIN ({_mode_sql("basket_orders", "order_hour_of_day", "favorite_hour")}) USING (user_id)
JOIN ({_mode_sql("basket_orders", "order_dow", "favorite_day")}) USING (user_id)
JOIN ({_mode_sql("history", "department_id", "favorite_department")}) USING (user_id)
JOIN ({_mode_sql("history", "aisle_id", "favorite_aisles")}) USING (user_id)
"""

PRODUCT_FEATURES_SQL = f"""
SELECT product_id, count(*) AS product_total_orders, avg(reordered) AS product_reorder_rate,
       count(DISTINCT user_id) AS product_unique_users
FROM ({ORDER_HISTORY_SQL}) GROUP BY product_id
"""

_PAIR_STATS_SQL = """
    count(*) AS up_times_bought, sum(reordered) / count(reordered) AS up_reorder_rate,
    sum(add_to_cart_order) / count(add_to_cart_order) AS up_avg_cart_pos,
    max(order_number) AS up_last_order
"""
_RECENCY_SQL = (
    "n - max(order_number) AS orders_since_last_buy, count(*) / n AS up_order_rate"
)
_ORDER_COUNTS_SQL = "SELECT user_id, count(*) AS n FROM basket_orders GROUP BY user_id"

PAIR_FEATURES_SQL = f"""
SELECT user_id, product_id, {_PAIR_STATS_SQL}, {_RECENCY_SQL}
FROM ({ORDER_HISTORY_SQL}) JOIN ({_ORDER_COUNTS_SQL}) USING (user_id)
GROUP BY user_id, product_id, n
"""

REFRESHED_PAIR_FEATURES_SQL = f"""
WITH lines AS (
    SELECT *, false AS is_new FROM order_products_prior
    UNION ALL SELECT *, true FROM order_products_train
)
SELECT user_id, product_id, {_PAIR_STATS_SQL}, {_RECENCY_SQL},
       CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated'
            ELSE 'unchanged' END AS merge_action
FROM lines JOIN basket_orders USING (order_id) JOIN ({_ORDER_COUNTS_SQL}) USING (user_id)
WHERE product_id IS NOT NULL
GROUP BY user_id, product_id, n
"""

LABELLED_CANDIDATES_SQL = f"""
WITH target AS (
    SELECT user_id, product_id FROM order_products_train JOIN basket_orders USING (order_id)
)
SELECT c.*,
       EXISTS (FROM target t WHERE t.user_id = c.user_id AND t.product_id = c.product_id)::INT
           AS label,
       EXISTS (FROM target t WHERE t.user_id = c.user_id) AS has_target
FROM (SELECT DISTINCT user_id, product_id FROM ({ORDER_HISTORY_SQL})) c
"""

FINAL_DATASET_SQL = f"""
SELECT user_id, product_id, label, {", ".join(USER_FEATURES + PRODUCT_FEATURES + PAIR_FEATURES)}
FROM ({LABELLED_CANDIDATES_SQL})
LEFT JOIN ({USER_FEATURES_SQL}) USING (user_id)
LEFT JOIN ({PRODUCT_FEATURES_SQL}) USING (product_id)
LEFT JOIN ({PAIR_FEATURES_SQL}) USING (user_id, product_id)
"""

LABELLED_USERS_DATASET_SQL = f"""
FROM ({FINAL_DATASET_SQL})
WHERE user_id IN (SELECT user_id FROM order_products_train JOIN basket_orders USING (order_id))
"""

FILLED_FEATURES_SQL = ", ".join(
    f"coalesce({name}::DOUBLE, {default}) AS {name}"
    for name, default in FEATURE_DEFAULTS.items()
)

MODEL_INPUT_SQL = f"""
SELECT user_id, product_id, label, {FILLED_FEATURES_SQL}
FROM ({FINAL_DATASET_SQL}) WHERE product_id IS NOT NULL
"""

USER_PROFILE_SQL = f"""
WITH filled AS (
    SELECT o.*, count(product_id) AS basket_size
    FROM basket_orders o JOIN order_products_prior USING (order_id)
    WHERE eval_set = 'prior' GROUP BY ALL
),
with_hour AS (FROM filled WHERE order_hour_of_day IS NOT NULL),
with_day AS (FROM filled WHERE order_dow IS NOT NULL)
SELECT * FROM (
    SELECT user_id, count(*) AS total_orders,
           avg(days_since_prior_order) AS avg_days_between_orders,
           median(days_since_prior_order) AS median_days_between_orders,
           sum(basket_size) / count(*) AS avg_basket_size
    FROM filled GROUP BY user_id
)
LEFT JOIN ({_mode_sql("with_hour", "order_hour_of_day", "favorite_hour")}) USING (user_id)
LEFT JOIN ({_mode_sql("with_day", "order_dow", "favorite_day")}) USING (user_id)
"""

_PRIOR_LINES_SQL = """
    SELECT * FROM order_products_prior JOIN basket_orders USING (order_id)
    WHERE eval_set = 'prior' AND product_id IS NOT NULL
"""
_TRAIN_LINES_SQL = """
    SELECT l.*, user_id FROM order_products_train l JOIN basket_orders USING (order_id)
    WHERE eval_set = 'train'
"""
_PRIOR_PAIRS_SQL = f"SELECT user_id, product_id, {_PAIR_STATS_SQL} FROM ({_PRIOR_LINES_SQL}) GROUP BY 1, 2"

PRODUCT_PROFILE_SQL = f"""
SELECT product_id, count(*) AS product_total_orders,
       sum(reordered) / count(reordered) AS product_reorder_rate,
       count(DISTINCT user_id) AS product_unique_users,
       sum(add_to_cart_order) / count(add_to_cart_order) AS product_avg_cart_position
FROM ({_PRIOR_LINES_SQL}) GROUP BY product_id
"""

HISTORY_ONLY_DATASET_SQL = f"""
SELECT user_id, product_id, coalesce(label, 0) AS label, up_times_bought,
       coalesce(up_reorder_rate, 0) AS up_reorder_rate,
       coalesce(up_avg_cart_pos, median(up_avg_cart_pos) OVER ()) AS up_avg_cart_pos,
       up_last_order, {", ".join(USER_PROFILE_FEATURES + PRODUCT_PROFILE_FEATURES)}
FROM ({_PRIOR_PAIRS_SQL})
LEFT JOIN (SELECT DISTINCT user_id, product_id, 1 AS label FROM ({_TRAIN_LINES_SQL}))
    USING (user_id, product_id)
LEFT JOIN ({USER_PROFILE_SQL}) USING (user_id)
LEFT JOIN ({PRODUCT_PROFILE_SQL}) USING (product_id)
"""


def _fill_median_sql(name: str) -> str:
    return f"coalesce({name}::DOUBLE, median({name}::DOUBLE) OVER ()) AS {name}"


TARGET_BASKET_FEATURES_SQL = f"""
SELECT t.*, coalesce(up_times_bought, 0) AS up_times_bought,
       coalesce(up_reorder_rate, 0) AS up_reorder_rate, {_fill_median_sql("up_avg_cart_pos")},
       coalesce(up_last_order, 0) AS up_last_order, {", ".join(USER_PROFILE_FEATURES)},
       {", ".join(map(_fill_median_sql, PRODUCT_PROFILE_FEATURES))}
FROM ({_TRAIN_LINES_SQL}) t
LEFT JOIN ({_PRIOR_PAIRS_SQL}) USING (user_id, product_id)
LEFT JOIN ({USER_PROFILE_SQL}) USING (user_id)
LEFT JOIN ({PRODUCT_PROFILE_SQL}) USING (product_id)
"""
