-- The orders as the feed had them at the end of 2024 against their copy, by the day of their last change.
WITH earlier AS (
    SELECT * FROM order_changes WHERE updated_at < TIMESTAMPTZ '2025-01-01 00:00:00+00'
), fed AS (
    SELECT * EXCLUDE (change_id, extracted_at) FROM earlier
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC, change_id DESC) = 1
), compared AS (
    SELECT id, max(updated_at) AS changed_at, count(*) AS versions FROM (FROM shop_orders UNION FROM fed) GROUP BY id
)
SELECT (changed_at AT TIME ZONE 'UTC')::DATE AS change_day, count(*) AS orders_count,
       count(*) FILTER (id NOT IN (SELECT id FROM fed)) AS missing_from_feed,
       count(*) FILTER (id NOT IN (SELECT id FROM shop_orders)) AS missing_from_copy,
       count(*) FILTER (versions > 1) AS differing, missing_from_feed + missing_from_copy + differing = 0 AS passed
FROM compared
WHERE changed_at >= (SELECT min(updated_at) FROM earlier)
GROUP BY change_day
