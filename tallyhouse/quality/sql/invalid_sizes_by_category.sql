-- Variants and invalid sizes per category.
SELECT category, count(*) AS variants, count(*) FILTER (is_invalid) AS invalid FROM {sized_variants} GROUP BY ALL
