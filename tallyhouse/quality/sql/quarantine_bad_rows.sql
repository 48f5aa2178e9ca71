-- Every staged row that breaks a check, with all that it breaks.
SELECT table_name, row_id, string_agg(failure, ',' ORDER BY failure) AS failed_checks
FROM (
    SELECT table_name, row_id, column_name || ':' || check_name AS failure FROM {staging_verdicts} WHERE is_broken
    UNION ALL
    SELECT 'stg.product_variants', variant_id, 'size:variant_sizes' FROM {bad_variant_rows}
)
GROUP BY ALL
