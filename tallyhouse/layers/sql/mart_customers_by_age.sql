-- Customers per age band.
SELECT age_group, count(*) AS total_customers FROM {banded_customers} GROUP BY ALL
