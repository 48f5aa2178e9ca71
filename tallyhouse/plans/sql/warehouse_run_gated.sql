-- The report of a gated run over all dates.
SELECT * EXCLUDE (violations) FROM {gated_outcomes}
