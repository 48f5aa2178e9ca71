-- The sales mart after two appending runs that overlap in the first week of December 2024.
WITH daily AS {mart_sales_daily}
SELECT * FROM daily WHERE sale_date < DATE '2024-12-08'
UNION ALL
SELECT * FROM daily WHERE sale_date >= DATE '2024-12-01'
