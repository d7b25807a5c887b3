"""DuckDB SQL for the expected contents of the stored feature tables."""

from cartcast.plans import features_sql
from cartcast.schema import (
    MODEL_FEATURES,
    PAIR_KEYS,
    PAIR_FEATURES,
    PRODUCT_FEATURES,
    SHOP_TABLE_SCHEMAS,
    USER_FEATURES,
)

_TABLE_COLUMNS = {
    "user_features": ["user_id", *USER_FEATURES],
    "product_features": ["product_id", *PRODUCT_FEATURES],
    "up_features": [*PAIR_KEYS, *PAIR_FEATURES],
    "final_dataset": [*PAIR_KEYS, "label", *MODEL_FEATURES],
}
_STORED_TABLES_CTE = f"""
WITH user_features AS MATERIALIZED ({features_sql.USER_FEATURES_SQL}),
product_features AS MATERIALIZED ({features_sql.PRODUCT_FEATURES_SQL}),
up_features AS MATERIALIZED ({features_sql.PAIR_FEATURES_SQL}),
final_dataset AS MATERIALIZED ({features_sql.FINAL_DATASET_SQL}),
user_features_v2 AS (FROM user_features)
"""

FEATURE_STORE_ENTRIES_SQL = f"""
{_STORED_TABLES_CTE}
SELECT 'user_features' AS collection_name, user_id, NULL::BIGINT AS product_id,
       [{", ".join(USER_FEATURES)}]::DOUBLE[] AS feature_values
FROM user_features
UNION ALL
SELECT 'product_features', NULL, product_id, [{", ".join(PRODUCT_FEATURES)}]::DOUBLE[]
FROM product_features WHERE product_id IS NOT NULL
UNION ALL
SELECT 'up_features', user_id, product_id, [{", ".join(PAIR_FEATURES)}]::DOUBLE[]
FROM up_features WHERE product_id IS NOT NULL
"""

DOCUMENT_FIELDS_SQL = f"""
{_STORED_TABLES_CTE}
SELECT collection_name, user_id, product_id, {", ".join(MODEL_FEATURES)} FROM (
    SELECT 'user_features' AS collection_name, * FROM user_features
    UNION ALL BY NAME
    SELECT 'product_features' AS collection_name, * FROM product_features WHERE product_id NOT NULL
    UNION ALL BY NAME
    SELECT 'up_features' AS collection_name, * FROM up_features WHERE product_id NOT NULL
)
"""

MIGRATED_TOTALS_SQL = _STORED_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{dataset}' AS dataset_name, '{column}' AS column_name, count(*) AS row_count,
           count(*) - count({column}) AS null_count, sum({column})::DOUBLE AS value_sum
    FROM {dataset}
    """
    for dataset, columns in {
        **_TABLE_COLUMNS,
        "user_features_v2": _TABLE_COLUMNS["user_features"],
    }.items()
    for column in columns
)

INVENTORY_SQL = _STORED_TABLES_CTE + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, '{column}' AS column_name, {position} AS column_position,
           CASE typeof(any_value({column})) WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                ELSE lower(typeof(any_value({column}))) END AS data_type,
           count(*) AS row_count
    FROM {table}
    """
    for table, columns in (
        {name: schema.names for name, schema in SHOP_TABLE_SCHEMAS.items()}
        | _TABLE_COLUMNS
    ).items()
    for position, column in enumerate(columns, start=1)
)

RECONCILED_COUNTS_SQL = f"""
{_STORED_TABLES_CTE},
candidates AS MATERIALIZED ({features_sql.LABELLED_CANDIDATES_SQL}),
checks (check_name, stored_count, expected_count) AS (
    SELECT 'user_features', count(*), (SELECT count(DISTINCT o.user_id) FROM basket_orders o)
    FROM user_features
    UNION ALL
    SELECT 'product_features', count(*), (SELECT count(*) FROM products) FROM product_features
    UNION ALL
    SELECT 'up_features', count(*), (SELECT count(*) FROM candidates) FROM up_features
    UNION ALL
    SELECT 'final_dataset', count(*), (SELECT count(*) FROM candidates) FROM final_dataset
    UNION ALL
    SELECT 'history_lines', coalesce(sum(up_times_bought), 0)::BIGINT,
           (SELECT count(*) FROM order_products_prior)
    FROM up_features WHERE product_id IS NOT NULL
)
SELECT *, stored_count - expected_count AS difference, stored_count = expected_count AS agrees
FROM checks
"""
