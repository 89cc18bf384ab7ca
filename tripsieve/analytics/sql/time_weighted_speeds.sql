WITH spans AS (
    SELECT trip_distance, duration_sec, date_trunc('second', tpep_pickup_datetime) AS began,
           date_trunc('second', tpep_dropoff_datetime) AS ended
    FROM ${timed_trips}
), parts AS (
    SELECT *, epoch(least(ended, hour_start + INTERVAL 1 HOUR) - greatest(began, hour_start))::BIGINT AS covered
    FROM (SELECT *, unnest(range(date_trunc('hour', began), ended, INTERVAL 1 HOUR)) AS hour_start FROM spans)
)
SELECT hour(hour_start) AS hour_of_day, count(*) AS trip_count, sum(covered)::BIGINT AS driven_sec,
       sum(trip_distance * covered / duration_sec) AS driven_miles, driven_miles / (driven_sec / 3600) AS speed_mph
FROM parts
GROUP BY hour_of_day
