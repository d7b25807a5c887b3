"""DuckDB reference SQL for the exploratory data analysis queries."""

from pyspark.sql.types import StructField

from cartcast.plans.features_sql import LABELLED_CANDIDATES_SQL
from cartcast.schema import SHOP_TABLE_SCHEMAS, STRING

OVERVIEW_SQL = """
SELECT count(*) AS order_rows,
       (SELECT count(*) FROM order_products_prior) AS prior_rows,
       (SELECT count(*) FROM order_products_train) AS train_rows,
       (SELECT count(*) FROM products) AS product_rows,
       count(DISTINCT user_id) AS user_count,
       count(*) / nullif(count(DISTINCT user_id), 0) AS mean_orders_per_user,
       (SELECT avg(reordered) FROM order_products_prior) AS reorder_rate,
       (SELECT count(l.product_id) / nullif(count(DISTINCT l.order_id), 0)
        FROM order_products_prior l) AS mean_basket_size
FROM basket_orders
"""


def _describe_column_sql(table: str, column: StructField) -> str:
    is_text = column.dataType == STRING
    numeric_expr = "NULL::DOUBLE" if is_text else f"{column.name}::DOUBLE"
    text_expr = column.name if is_text else "NULL::VARCHAR"
    return f"""
    SELECT '{table}' AS table_name, '{column.name}' AS column_name,
           count({column.name}) AS value_count, avg({numeric_expr}) AS mean_value,
           stddev_samp({numeric_expr}) AS stddev_value, min({numeric_expr}) AS min_number,
           max({numeric_expr}) AS max_number, min({text_expr}) AS min_text, max({text_expr}) AS max_text
    FROM {table}
    """


DESCRIBED_TABLES_SQL = " UNION ALL ".join(
    _describe_column_sql(table, column)
    for table in ("basket_orders", "order_products_prior", "products")
    for column in SHOP_TABLE_SCHEMAS[table]
)

ORDERS_BY_WEEKDAY_SQL = """
SELECT order_dow,
       CASE WHEN order_dow BETWEEN 0 AND 6 THEN dayname(DATE '2023-01-01' + order_dow) END
           AS day_name,
       count(*) AS order_count
FROM basket_orders GROUP BY order_dow
"""

ORDERS_BY_HOUR_SQL = """
SELECT order_hour_of_day, count(*) AS order_count,
       coalesce(order_hour_of_day = (
           SELECT order_hour_of_day FROM basket_orders WHERE order_hour_of_day IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1
       ), false) AS is_peak
FROM basket_orders GROUP BY order_hour_of_day
"""

ORDERS_BY_GAP_SQL = """
SELECT days_since_prior_order, count(*) AS order_count
FROM basket_orders WHERE days_since_prior_order IS NOT NULL GROUP BY 1
"""

FREQUENT_USER_COUNT_SQL = """
SELECT count(*) FILTER (n > 20) AS frequent_users, count(*) AS user_count
FROM (SELECT count(*) AS n FROM basket_orders GROUP BY user_id)
"""

BASKET_SIZES_SQL = """
SELECT order_id, user_id, count(product_id) AS basket_size
FROM basket_orders LEFT JOIN order_products_prior USING (order_id) GROUP BY 1, 2
"""

CLASS_VALUE_COUNTS_SQL = f"""
SELECT column_name, value_text, count(*) AS row_count FROM (
    SELECT 'eval_set' AS column_name, eval_set AS value_text FROM basket_orders
    UNION ALL SELECT 'reordered', reordered::VARCHAR FROM order_products_train
    UNION ALL SELECT 'label', label::VARCHAR FROM ({LABELLED_CANDIDATES_SQL})
) GROUP BY 1, 2
"""

LINES_WITH_DEPARTMENT_SQL = """
SELECT l.*, department
FROM order_products_prior l JOIN products USING (product_id) JOIN departments USING (department_id)
"""

DEPARTMENT_REORDER_RATE_SQL = """
SELECT department, count(*) AS line_count, avg(reordered) AS reorder_rate,
       row_number() OVER (ORDER BY avg(reordered) DESC NULLS LAST, department)::INT AS rate_rank
FROM order_products_prior JOIN products USING (product_id) JOIN departments USING (department_id)
WHERE department IS NOT NULL GROUP BY department
"""

AISLE_REORDER_RATE_SQL = """
SELECT aisle_id, aisle, count(order_id) AS line_count, count(DISTINCT user_id) AS buyer_count,
       avg(reordered) AS reorder_rate
FROM aisles LEFT JOIN (
    FROM order_products_prior JOIN basket_orders USING (order_id) JOIN products USING (product_id)
) USING (aisle_id)
GROUP BY aisle_id, aisle
"""

USER_ORDER_LINES_SQL = """
SELECT * FROM order_products_prior
WHERE order_id IN (SELECT order_id FROM basket_orders WHERE user_id = 1)
"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH items AS (
    SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM (
        SELECT DISTINCT order_id, product_id FROM order_products_prior WHERE product_id IS NOT NULL
    )
)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS pair_baskets,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * (SELECT count(DISTINCT order_id) FROM items) / (a.baskets * b.baskets) AS lift
FROM items a JOIN items b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY a.product_id, b.product_id, a.baskets, b.baskets HAVING count(*) >= 10
"""
