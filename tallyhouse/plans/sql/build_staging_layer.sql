-- The report of the staging layer, with the rows that went into each table.
WITH outcomes AS {gated_outcomes}
SELECT staged.asset, staged.status, copied.row_count AS rows_in, staged.row_count AS rows_out,
       staged.checks_run, staged.checks_failed, staged.violations
FROM outcomes staged
JOIN outcomes copied ON copied.asset = replace(staged.asset, 'stg.', 'raw.')
WHERE staged.layer = 'staging'
