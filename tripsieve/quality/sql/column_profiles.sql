WITH cells AS (
    SELECT file_month,
           unnest(['vendorid', 'passenger_count', 'pulocationid', 'dolocationid', 'payment_type']) AS column_name,
           unnest([vendorid, passenger_count, pulocationid, dolocationid, payment_type]) AS whole,
           NULL AS fractional
    FROM ${raw_trips}
    UNION ALL
    SELECT file_month, unnest(['trip_distance', 'fare_amount', 'total_amount']),
           NULL, unnest([trip_distance, fare_amount, total_amount])
    FROM ${raw_trips}
)
SELECT file_month, column_name, count(*) AS row_count,
       count(*) FILTER (number IS NULL) AS null_count,
       count(*) FILTER (isnan(number)) AS nan_count,
       count(*) FILTER (isinf(number)) AS infinite_count,
       count(DISTINCT whole) + count(DISTINCT fractional) FILTER (isfinite(number)) AS distinct_count,
       min(number) FILTER (isfinite(number)) AS min_value,
       max(number) FILTER (isfinite(number)) AS max_value,
       avg(number) FILTER (isfinite(number)) AS mean_value
FROM (SELECT *, coalesce(fractional, whole::DOUBLE) AS number FROM cells)
GROUP BY ALL
