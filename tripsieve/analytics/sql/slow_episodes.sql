WITH hours AS (
    SELECT pickup_borough, pickup_hour, date_trunc('hour', tpep_pickup_datetime) AS hour_start,
           count(*) AS n, sum(round(avg_speed_mph * 10000)::BIGINT) AS units
    FROM ${timed_trips} GROUP BY ALL
), slow AS (
    SELECT * FROM hours
    WINDOW usual AS (PARTITION BY pickup_borough, pickup_hour)
    QUALIFY 4 * units * sum(n) OVER usual < 3 * sum(units) OVER usual * n
), runs AS (
    SELECT *, hour_start - to_hours(row_number() OVER (PARTITION BY pickup_borough ORDER BY hour_start)) AS run
    FROM slow
)
SELECT pickup_borough, min(hour_start) AS first_hour, count(*) AS hour_count, sum(n)::BIGINT AS trip_count,
       sum(units)::DOUBLE / sum(n) / 10000 AS mean_speed_mph
FROM runs
GROUP BY pickup_borough, run
HAVING count(*) >= 2
