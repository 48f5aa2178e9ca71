-- The outcomes of a gated run with five percent of the sizes spoiled, next to the violations without that.
WITH unspoiled AS {gated_outcomes}, spoiled AS {inject_size_chaos}, shop_variants AS (
    SELECT stored.* REPLACE (spoiled.size AS size) FROM main.shop_variants stored JOIN spoiled ON variant_id = id
)
SELECT outcomes.*, unspoiled.violations AS violations_before,
       outcomes.violations - unspoiled.violations AS violations_injected
FROM {gated_outcomes} outcomes
JOIN unspoiled USING (asset)
