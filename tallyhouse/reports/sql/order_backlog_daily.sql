-- For every day of the feed, the periods of an open status that begin on it, end on it and outlast it.
WITH days AS (
    SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
    FROM (SELECT (updated_at AT TIME ZONE 'UTC')::DATE AS day FROM main.order_changes)
), order_changes AS (
    SELECT id, status, updated_at, change_id FROM main.order_changes
    UNION ALL
    SELECT copied.id, copied.status, greatest(copied.updated_at, max(fed.updated_at)), 9223372036854775807
    FROM shop_orders copied
    LEFT JOIN main.order_changes fed ON fed.id = copied.id AND fed.updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
    GROUP BY copied.id, copied.status, copied.updated_at
), periods AS (
    SELECT status, (valid_from AT TIME ZONE 'UTC')::DATE AS first_day, (valid_to AT TIME ZONE 'UTC')::DATE AS last_day
    FROM {order_status_history}
)
SELECT day, status, count(*) FILTER (first_day = day) AS entered, count(*) FILTER (last_day = day) AS exited,
       count(*) FILTER (first_day <= day AND ifnull(last_day > day, true)) AS open_orders
FROM (SELECT day, unnest(['pending', 'paid']) AS status FROM days)
LEFT JOIN periods USING (status)
GROUP BY day, status
