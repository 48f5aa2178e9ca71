-- Each day against the median, and the median deviation, of its weekday in the eight weeks before.
WITH weekdays AS (
    SELECT sale_date, revenue, list_sort(list(revenue::DECIMAL(28, 2)) OVER (
        PARTITION BY dayofweek(sale_date) ORDER BY sale_date ROWS BETWEEN 8 PRECEDING AND 1 PRECEDING
    )) AS history
    FROM {calendar_revenue}
), centred AS (
    SELECT *, (history[4] + history[5]) * 0.5 AS centre FROM weekdays WHERE len(history) = 8
), spread AS (
    SELECT *, list_sort([abs(earlier - centre) FOR earlier IN history]) AS gaps FROM centred
)
SELECT sale_date, revenue, centre::DECIMAL(38, 4) AS expected, ((gaps[4] + gaps[5]) * 0.5)::DECIMAL(38, 4) AS deviation,
       abs(revenue - centre) > 5 * deviation AND 4 * abs(revenue - centre) > centre AS is_anomaly
FROM spread
