-- Customers with an email, trimmed, with unknown country and age filled in.
SELECT id AS customer_id, trim(email, ' ') AS email, ifnull(trim(country, ' '), 'Unknown') AS country,
       ifnull(age, 0) AS age, created_at, updated_at
FROM shop_customers
WHERE email IS NOT NULL
