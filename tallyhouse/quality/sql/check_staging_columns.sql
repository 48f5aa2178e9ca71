-- Violations of each column check. Of the rows that share a unique value, one is not a violation.
SELECT table_name, column_name, check_name,
       count(*) FILTER (is_broken) - count(DISTINCT cell) FILTER (is_broken AND check_name = 'unique') AS violations,
       violations = 0 AS passed
FROM {staging_verdicts}
GROUP BY table_name, column_name, check_name
