-- Staged customers with their age band.
SELECT *, CASE WHEN age < 25 THEN '18-24' WHEN age < 35 THEN '25-34' WHEN age < 50 THEN '35-49' ELSE '50+' END
          AS age_group
FROM {stg_customers}
