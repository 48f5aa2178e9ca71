-- The report of a gated run for one quarter.
SELECT * EXCLUDE (violations) FROM {quarter_outcomes}
