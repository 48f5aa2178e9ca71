-- Each category's change in profit since the month before, by cause. Amounts are worked out in cents.
WITH sold AS (
    SELECT month, category, variant_id, sum(quantity) AS units,
           (100 * sum(total_price - quantity * manufacturing_price::DECIMAL(20, 2)))::HUGEINT AS cents
    FROM {paid_lines}
    GROUP BY ALL
), paired AS (
    SELECT month, category, ifnull(cents, 0) AS now, ifnull(cents_before, 0) AS before,
           CASE WHEN units > 0 AND units_before > 0
                THEN round_even(cents_before * (units - units_before) / units_before, 0)::HUGEINT END AS volume
    FROM sold
    FULL JOIN (
        SELECT (month + INTERVAL 1 MONTH)::DATE, category, variant_id, units, cents FROM sold
    ) earlier (month, category, variant_id, units_before, cents_before) USING (month, category, variant_id)
), summed AS (
    SELECT month, category, sum(before) AS profit_before, sum(volume) AS volume_effect,
           sum(now - before - volume) AS price_effect, sum(now - before) FILTER (volume IS NULL) AS assortment_effect,
           sum(now) AS profit
    FROM paired
    WHERE month <= (SELECT max(month) FROM sold)
    GROUP BY ALL
)
SELECT month, category, (ifnull(COLUMNS('profit.*|.*effect'), 0)::DECIMAL(30, 0) * 0.01)::DECIMAL(38, 2) FROM summed
