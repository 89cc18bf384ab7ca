-- Cleans the tables "raw" and "lookup" of the enclosing statement; first_month is a trip's earliest file.
SELECT t.*,
       strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date,
       hour(tpep_pickup_datetime) AS pickup_hour,
       dayofweek(tpep_pickup_datetime) + 1 AS pickup_dow,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone,
       ${rounded_speed} AS avg_speed_mph
FROM (
    SELECT * EXCLUDE (file_month), ${duration} AS duration_sec, min(file_month) AS first_month
    FROM raw
    WHERE ${is_complete}
    GROUP BY ALL
) t
JOIN lookup origin ON origin.locationid = t.pulocationid
JOIN lookup destination ON destination.locationid = t.dolocationid
WHERE ${is_in_range} AND ${unrounded_speed} <= 100
