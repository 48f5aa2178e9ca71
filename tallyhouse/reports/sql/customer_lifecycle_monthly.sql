-- Each customer in each month that is at most three after one of their purchases, judged by what they had bought.
WITH buyers AS (
    SELECT list(DISTINCT month) AS months FROM {customer_purchases} GROUP BY customer_id
), followed AS (
    SELECT months, unnest(generate_series(
        list_min(months), (SELECT max(list_max(months)) FROM buyers), INTERVAL 1 MONTH
    ))::DATE AS month
    FROM buyers
), judged AS (
    SELECT month, [date_diff('month', bought, month) FOR bought IN months IF bought <= month] AS ago,
           list_contains(ago, 0) AS buys, list_has_any(ago, [1, 2, 3]) AS was_active
    FROM followed
)
SELECT month, count(*) FILTER (ago = [0]) AS new, count(*) FILTER (buys AND was_active) AS retained,
       count(*) FILTER (buys AND NOT was_active AND len(ago) > 1) AS won_back,
       count(*) FILTER (list_min(ago) = 3) AS lapsed, count(*) FILTER (list_min(ago) < 3) AS active
FROM judged
WHERE list_min(ago) <= 3
GROUP BY month
