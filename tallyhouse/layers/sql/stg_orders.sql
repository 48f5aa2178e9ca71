-- Orders with their totals floored at zero; a missing total stays missing.
SELECT id AS order_id, customer_id, order_date, status,
       if(total_amount < 0, 0, total_amount)::DECIMAL(12, 2) AS total_amount
FROM shop_orders
