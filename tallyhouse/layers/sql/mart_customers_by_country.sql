-- Customers per country.
SELECT country, count(*) AS total_customers FROM {stg_customers} GROUP BY ALL
