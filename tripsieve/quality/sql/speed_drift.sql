WITH speeds AS (
    SELECT vendorid, date_trunc('month', tpep_pickup_datetime) AS month_start, avg_speed_mph FROM ${timed_trips}
), pooled AS (
    SELECT *, true AS is_current FROM speeds
    UNION ALL
    SELECT vendorid, month_start + INTERVAL 1 MONTH, avg_speed_mph, false FROM speeds
), shares AS (
    SELECT *,
           count(*) FILTER (is_current) OVER so_far / count(*) FILTER (is_current) OVER whole AS current_share,
           count(*) FILTER (NOT is_current) OVER so_far / count(*) FILTER (NOT is_current) OVER whole AS previous_share
    FROM pooled
    WINDOW whole AS (PARTITION BY vendorid, month_start), so_far AS (whole ORDER BY avg_speed_mph)
)
SELECT vendorid, strftime(month_start, '%Y-%m') AS pickup_month,
       count(*) FILTER (is_current) AS trip_count, count(*) FILTER (NOT is_current) AS previous_count,
       max(abs(current_share - previous_share)) AS drift
FROM shares
GROUP BY ALL
HAVING trip_count > 0 AND previous_count > 0
