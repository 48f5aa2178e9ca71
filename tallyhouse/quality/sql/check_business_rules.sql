-- Totals are not negative, match their lines, and are zero when cancelled.
SELECT *, violations = 0 AS passed
FROM (
    SELECT 'total_non_negative' AS check_name, count(*) AS rows_checked,
           count(*) FILTER (total_amount < 0) AS violations
    FROM shop_orders
    UNION ALL
    SELECT 'total_matches_items', count(*), (SELECT count(*) FROM {order_total_mismatches})
    FROM shop_orders WHERE id IN (SELECT order_id FROM shop_order_items)
    UNION ALL
    SELECT 'cancelled_total_zero', count(*), count(*) FILTER (total_amount <> 0)
    FROM shop_orders WHERE status = 'cancelled'
)
