-- The orders whose stored lines a reload of November 2024 deletes.
SELECT order_id FROM {dated_orders} WHERE month = DATE '2024-11-01'
UNION
SELECT id FROM {screened_orders} WHERE reason IS NULL
