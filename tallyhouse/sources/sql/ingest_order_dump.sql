-- Each line of the dump as a typed order, or with the name of its first bad field.
WITH fields AS (
    SELECT line_id, string_split(line, chr(9)) AS field FROM order_dump
), timed AS (
    SELECT *, [
        if(
            regexp_full_match(text, '\d{4}-\d\d-\d\d \d\d:[0-5]\d:[0-5]\d(\.\d{1,6})?[+-]\d\d')
            AND text[1:4] BETWEEN '1970' AND '2999' AND text[12:13] < '24' AND right(text, 2) <= '14',
            try_cast(text AS TIMESTAMPTZ), NULL
        ) FOR text IN field
    ] AS instant
    FROM fields
), judged AS (
    SELECT *, CASE
        WHEN len(field) <> 7 THEN 'field_count'
        WHEN NOT regexp_full_match(field[1], '\d{1,18}') THEN 'id'
        WHEN NOT regexp_full_match(field[2], '\d{1,18}') THEN 'customer_id'
        WHEN instant[3] IS NULL THEN 'order_date'
        WHEN field[4] = '\N' THEN 'status'
        WHEN NOT regexp_full_match(field[5], '\\N|-?\d{1,10}\.\d\d') THEN 'total_amount'
        WHEN instant[6] IS NULL THEN 'created_at'
        WHEN instant[7] IS NULL THEN 'updated_at'
    END AS error
    FROM timed
)
SELECT line_id, try_cast(field[1] AS BIGINT) AS id, try_cast(field[2] AS BIGINT) AS customer_id,
       instant[3] AS order_date, field[4] AS status, try_cast(field[5] AS DECIMAL(12, 2)) AS total_amount,
       instant[6] AS created_at, instant[7] AS updated_at, error
FROM judged
WHERE error IS NULL
UNION ALL BY NAME
SELECT line_id, error FROM judged WHERE error IS NOT NULL
