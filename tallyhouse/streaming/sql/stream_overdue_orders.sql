-- The orders that were still pending 24 hours after they first were.
SELECT *
FROM (
    SELECT id AS order_id, min(updated_at) FILTER (status = 'pending') AS pending_since,
           min(updated_at) FILTER (status <> 'pending') AS resolved_at
    FROM order_changes
    GROUP BY id
)
WHERE pending_since + INTERVAL 24 HOURS <= (SELECT max(updated_at) FROM order_changes)
  AND (resolved_at IS NULL OR resolved_at > pending_since + INTERVAL 24 HOURS)
