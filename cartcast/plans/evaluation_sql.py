"""DuckDB reference SQL for the baseline and its metrics, using exact fractions where needed."""

from cartcast.plans.features_sql import LABELLED_CANDIDATES_SQL, PAIR_FEATURES_SQL

RULE_FRACTIONS_SQL = f"""
SELECT user_id, product_id, up_times_bought AS numerator,
       up_times_bought + greatest(orders_since_last_buy, 0) + 1 AS denominator
FROM ({PAIR_FEATURES_SQL}) WHERE product_id IS NOT NULL
"""

_SCORED_CTE = f"""
WITH scored AS MATERIALIZED (
    SELECT *, numerator / denominator AS score, (2 * numerator > denominator)::INT AS prediction
    FROM ({RULE_FRACTIONS_SQL}) JOIN ({LABELLED_CANDIDATES_SQL}) USING (user_id, product_id)
)
"""

_CLASS_METRICS_CTE = f"""
{_SCORED_CTE},
classes AS (
    SELECT class, support, hits, coalesce(hits / nullif(predicted, 0), 0) AS p,
           coalesce(hits / nullif(support, 0), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f,
           coalesce(support / nullif(sum(support) OVER (), 0), 0) AS weight
    FROM (
        SELECT class, (SELECT count(*) FROM scored WHERE label = class) AS support,
               (SELECT count(*) FROM scored WHERE prediction = class) AS predicted,
               (SELECT count(*) FROM scored WHERE label = class AND prediction = class) AS hits
        FROM range(2) c (class)
    )
)
"""

BASELINE_SCORES_SQL = (
    f"{_SCORED_CTE} SELECT user_id, product_id, label, score, prediction FROM scored"
)

CONFUSION_MATRIX_SQL = f"""
{_SCORED_CTE} SELECT label, prediction, count(*) AS pair_count FROM scored GROUP BY 1, 2
"""

EVALUATION_METRICS_SQL = f"""
{_CLASS_METRICS_CTE}
SELECT sum(support)::BIGINT AS pair_count,
       coalesce(sum(hits) / nullif(sum(support), 0), 0) AS accuracy,
       max(p) FILTER (class = 0) AS precision_0, max(r) FILTER (class = 0) AS recall_0,
       max(f) FILTER (class = 1) AS f1_1, sum(f * weight) AS weighted_f1,
       max(weight) FILTER (class = 1) AS always_one_accuracy
FROM classes
"""

CLASSIFICATION_REPORT_SQL = f"""
{_CLASS_METRICS_CTE}
SELECT class::VARCHAR AS report_row, p AS precision_value, r AS recall_value, f AS f1_value, support
FROM classes
UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(support)::BIGINT FROM classes
UNION ALL
SELECT 'weighted avg', sum(p * weight), sum(r * weight), sum(f * weight), sum(support)::BIGINT
FROM classes
"""


def _rank_sum_auc_sql(score_column: str) -> str:
    return f"""
    SELECT (sum(mid_rank * label) - sum(label) * (sum(label) + 1) / 2)
           / nullif(sum(label) * sum(1 - label), 0)
    FROM (SELECT label, (rank() OVER w + count(*) OVER w) / 2 AS mid_rank
          FROM scored WINDOW w AS (ORDER BY {score_column}))
    """


ROC_AUC_SQL = f"""
{_SCORED_CTE}
SELECT count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
       ({_rank_sum_auc_sql("score")}) AS score_auc, ({_rank_sum_auc_sql("prediction")}) AS prediction_auc
FROM scored
"""

THRESHOLD_SWEEP_SQL = f"""
{_SCORED_CTE},
decided AS (
    SELECT percent_point, label, 100 * numerator > percent_point * denominator AS is_above
    FROM range(1, 100) t (percent_point) LEFT JOIN scored ON true
),
outcomes AS (
    SELECT percent_point::INT AS threshold_percent,
           count(*) FILTER (label = 1 AND is_above) AS tp,
           count(*) FILTER (label = 0 AND is_above) AS fp,
           count(*) FILTER (label = 1 AND NOT is_above) AS fn,
           count(*) FILTER (label = 0 AND NOT is_above) AS tn,
           coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1
    FROM decided GROUP BY percent_point
)
SELECT *, row_number() OVER (ORDER BY f1 DESC, threshold_percent) = 1 AS is_best FROM outcomes
"""

SCORE_CALIBRATION_SQL = f"""
{_SCORED_CTE}
SELECT (10 * numerator // denominator)::INT AS score_band, count(*) AS pair_count,
       sum(label)::BIGINT AS positives, avg(score) AS mean_score, avg(label) AS observed_rate
FROM scored GROUP BY 1
"""

BASKET_ACCURACY_SQL = f"""
{_SCORED_CTE},
bought AS (
    SELECT DISTINCT user_id, product_id, true AS in_basket
    FROM order_products_train JOIN basket_orders USING (order_id) WHERE product_id IS NOT NULL
)
SELECT user_id, count(in_basket) AS basket_products, count(*) - count(score) AS first_purchases,
       count(*) FILTER (prediction = 1) AS predicted_products,
       count(in_basket) FILTER (prediction = 1) AS hits,
       2 * hits / (basket_products + predicted_products) AS f1
FROM bought FULL JOIN scored USING (user_id, product_id)
GROUP BY user_id HAVING basket_products > 0
"""

PREDICTION_PREVIEW_SQL = f"""
{_SCORED_CTE}
SELECT row_number() OVER (ORDER BY user_id, product_id)::INT AS row_position, user_id, product_id,
       label AS actual, prediction AS predicted
FROM scored QUALIFY row_position <= 20
"""
