-- The outcomes when an asset with a failed input is skipped.
SELECT asset, layer, if(checks_failed > 0, 'FAILED', 'PASS') AS status, row_count, checks_run, checks_failed, violations
FROM {asset_outcomes}
WHERE NOT has_failed_input
UNION ALL
SELECT asset, layer, 'UPSTREAM FAILED', NULL, 0, 0, 0 FROM {asset_outcomes} WHERE has_failed_input
