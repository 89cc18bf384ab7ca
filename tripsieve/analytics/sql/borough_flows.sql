SELECT CASE
           WHEN pickup_borough IS NULL AND dropoff_borough IS NULL THEN 'all'
           WHEN pickup_borough IS NULL THEN 'dropoff'
           WHEN dropoff_borough IS NULL THEN 'pickup'
           ELSE 'pair'
       END AS grain,
       pickup_borough, dropoff_borough, count(*) AS trip_count, sum(trip_distance) AS total_miles,
       ${exact_mean_speed} AS mean_speed_mph
FROM ${cleaned_trips}
GROUP BY CUBE (pickup_borough, dropoff_borough)
HAVING count(*) > 0
