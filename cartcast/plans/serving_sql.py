"""DuckDB SQL for prediction lists and the responses served from them."""

from cartcast.plans.streams_sql import SCORED_ITEMS_SQL

PREDICTION_LISTS_SQL = f"""
SELECT user_id, to_timestamp((epoch_us(arrived_at) // 7000000 + 1) * 7) AS written_at,
       list(struct_pack(product_id, reorder_probability)
            ORDER BY arrived_at, message_id, basket_position) AS predictions
FROM ({SCORED_ITEMS_SQL}) JOIN order_messages USING (message_id)
GROUP BY 1, 2
"""

LATEST_LISTS_SQL = f"""
SELECT user_id, written_at, written_at + INTERVAL 3600 SECOND AS expires_at, predictions
FROM ({PREDICTION_LISTS_SQL})
QUALIFY written_at = max(written_at) OVER (PARTITION BY user_id)
"""

UNEXPIRED_LISTS_SQL = f"""
SELECT user_id, expires_at,
       (epoch(expires_at) - epoch(max(written_at) OVER ()))::BIGINT AS seconds_left, predictions
FROM ({LATEST_LISTS_SQL}) QUALIFY seconds_left > 0
"""

CACHE_RESIDENCY_SQL = f"""
WITH lists AS (
    SELECT *, max(written_at) OVER () AS clock,
           written_at >= lag(written_at) OVER (PARTITION BY user_id ORDER BY written_at)
                         + INTERVAL 3600 SECOND AS after_lapse
    FROM ({PREDICTION_LISTS_SQL})
), stays AS (
    SELECT *, count(*) FILTER (after_lapse) OVER (PARTITION BY user_id ORDER BY written_at) AS stay
    FROM lists
)
SELECT user_id, min(written_at) AS stored_at, max(written_at) + INTERVAL 3600 SECOND AS expires_at,
       expires_at <= clock AS removed,
       CASE WHEN NOT removed THEN arg_max(stays.predictions, written_at) END AS predictions
FROM stays GROUP BY user_id, stay, clock
"""

ANSWERED_REQUESTS_SQL = f"""
SELECT r.*, coalesce(requested_at < written_at + INTERVAL 3600 SECOND, false) AS found,
       CASE WHEN found THEN l.predictions END AS predictions,
       CASE WHEN NOT found THEN 'No prediction found' END AS message
FROM (SELECT DISTINCT * FROM prediction_requests) r
ASOF LEFT JOIN ({PREDICTION_LISTS_SQL}) l ON l.user_id = r.user_id AND requested_at >= written_at
"""

REQUEST_HIT_RATES_SQL = f"""
SELECT to_timestamp(floor(epoch(requested_at) / 3600) * 3600) AS hour_start,
       count(*) AS request_count, count(*) FILTER (found) AS hit_count, avg(found::INT) AS hit_rate
FROM ({ANSWERED_REQUESTS_SQL}) GROUP BY 1
"""
