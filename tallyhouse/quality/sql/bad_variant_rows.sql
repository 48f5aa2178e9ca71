-- The variants whose size does not suit their category.
SELECT * EXCLUDE (is_invalid) FROM {sized_variants} WHERE is_invalid
