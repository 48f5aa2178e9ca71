-- Every change once.
SELECT DISTINCT * FROM order_changes
