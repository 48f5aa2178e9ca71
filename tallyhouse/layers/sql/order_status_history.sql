-- Runs of equal status. Within a run, a change's place in its order and in its status rise in step.
WITH placed AS (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY updated_at, change_id) AS place,
           row_number() OVER (PARTITION BY id, status ORDER BY updated_at, change_id) AS place_in_status
    FROM (SELECT DISTINCT * FROM order_changes)
), runs AS (
    SELECT id, status, min(place) AS first_place, min(updated_at) AS valid_from, count(*) AS changes
    FROM placed
    GROUP BY id, status, place - place_in_status
)
SELECT id AS order_id, (row_number() OVER life)::INT AS version, status, valid_from,
       lead(valid_from) OVER life AS valid_to, changes, valid_to IS NULL AS is_current
FROM runs
WINDOW life AS (PARTITION BY id ORDER BY first_place)
