WITH limits AS (
    SELECT *, unnest([70, 100, 150])::BIGINT AS max_speed_mph
    FROM (
        SELECT *, unnest([10800, 21600, 86400])::BIGINT AS max_duration_sec
        FROM (SELECT unnest([100, 200, 400])::BIGINT AS max_distance)
    )
), candidates AS (
    SELECT trip_distance, duration_sec, ${unrounded_speed} AS speed, ${rounded_speed} AS avg_speed_mph
    FROM (SELECT *, ${duration} AS duration_sec FROM ${unique_trips})
    JOIN zones origin ON origin.locationid = pulocationid
    JOIN zones destination ON destination.locationid = dolocationid
    WHERE trip_distance > 0 AND duration_sec > 0 AND fare_amount >= 0 AND total_amount >= 0
)
SELECT limits.*, count(speed) AS trip_count, ${exact_mean_speed} AS mean_speed_mph
FROM limits
LEFT JOIN candidates ON trip_distance < max_distance AND duration_sec <= max_duration_sec AND speed <= max_speed_mph
GROUP BY ALL
