"""DuckDB reference SQL for the data quality audits."""

from cartcast.jobs.trials import FEATURE_SETS
from cartcast.plans.audits import UNIQUE_KEYS, FOREIGN_KEYS
from cartcast.plans.features_sql import FINAL_DATASET_SQL, HISTORY_ONLY_DATASET_SQL
from cartcast.schema import HISTORY_FEATURES, MODEL_FEATURES, PAIR_KEYS

DUPLICATE_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{",".join(keys)}' AS key_columns,
           coalesce(sum(n), 0)::BIGINT AS row_count, count(*) AS distinct_keys,
           coalesce(sum(n), 0)::BIGINT - count(*) AS surplus_rows,
           count(*) FILTER (n > 1) AS repeated_keys
    FROM (SELECT count(*) AS n FROM {table} GROUP BY {", ".join(keys)})
    """ for table, keys in UNIQUE_KEYS)

ORPHAN_KEYS_SQL = " UNION ALL ".join(f"""
    SELECT '{table}' AS table_name, '{key}' AS key_column, count(*) AS row_count,
           count(*) - count(t.{key}) AS null_rows,
           count(t.{key}) FILTER (p.{key} IS NULL) AS dangling_rows,
           count(DISTINCT t.{key}) FILTER (p.{key} IS NULL) AS dangling_keys
    FROM {table} t LEFT JOIN {parent} p ON p.{key} = t.{key}
    """ for table, key, parent in FOREIGN_KEYS)

USERS_WITHOUT_HISTORY_SQL = """
SELECT user_id, count(DISTINCT order_id) AS total_orders
FROM basket_orders LEFT JOIN order_products_prior USING (order_id)
GROUP BY user_id HAVING count(reordered) = 0
"""

INVALID_REORDERED_FLAGS_SQL = """
SELECT order_id, user_id, order_number, product_id, reordered,
       (rank() OVER (PARTITION BY user_id, product_id ORDER BY order_number) > 1)::INT
           AS expected_flag
FROM order_products_prior JOIN basket_orders USING (order_id)
WHERE product_id IS NOT NULL
QUALIFY reordered IS DISTINCT FROM expected_flag
"""

_NULLS_PER_COLUMN_SQL = " UNION ALL ".join(f"""
    SELECT '{column}' AS column_name, count(*) FILTER ({column} IS NULL) AS raw_nulls,
           count(product_id) FILTER ({column} IS NULL) AS candidate_nulls
    FROM dataset
    """ for column in [*PAIR_KEYS, "label", *MODEL_FEATURES])

DATASET_NULL_COUNTS_SQL = f"""
WITH dataset AS MATERIALIZED ({FINAL_DATASET_SQL}), counts AS ({_NULLS_PER_COLUMN_SQL})
SELECT *, 0::BIGINT AS cleaned_nulls FROM counts
UNION ALL SELECT 'total', sum(raw_nulls)::BIGINT, sum(candidate_nulls)::BIGINT, 0 FROM counts
"""

_HISTORY_ONLY_CTE = f"WITH dataset AS MATERIALIZED ({HISTORY_ONLY_DATASET_SQL})"

DISTINCT_FEATURE_ROWS_SQL = _HISTORY_ONLY_CTE + " UNION ALL ".join(f"""
    SELECT '{name}' AS feature_set, (SELECT count(*) FROM dataset) AS total_rows,
           count(*) AS distinct_rows
    FROM (SELECT DISTINCT {", ".join(features)} FROM dataset)
    """ for name, features in FEATURE_SETS.items())

_CORRELATIONS_SQL = " UNION ALL ".join(f"""
    SELECT '{feature}' AS feature,
           nullif(abs(corr({feature}, label)), 'NaN'::DOUBLE) AS abs_correlation
    FROM dataset
    """ for feature in HISTORY_FEATURES)

LABEL_CORRELATIONS_SQL = f"""
{_HISTORY_ONLY_CTE}
SELECT *, row_number() OVER (ORDER BY abs_correlation DESC NULLS LAST, feature)::INT
              AS correlation_rank
FROM ({_CORRELATIONS_SQL})
"""
