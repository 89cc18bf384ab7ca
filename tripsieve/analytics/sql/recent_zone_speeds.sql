WITH timed AS MATERIALIZED (SELECT *, row_number() OVER () AS id FROM ${timed_trips}),
recent AS (
    SELECT id, count(*) AS recent_count, ${exact_mean_speed} AS recent_speed_mph
    FROM (
        SELECT own.id, other.avg_speed_mph
        FROM timed own JOIN timed other ON other.dolocationid = own.pulocationid
        WHERE other.tpep_dropoff_datetime >= own.tpep_pickup_datetime - INTERVAL 30 MINUTE
          AND other.tpep_dropoff_datetime < own.tpep_pickup_datetime
    )
    GROUP BY id
)
SELECT pulocationid, tpep_pickup_datetime, avg_speed_mph, coalesce(recent_count, 0) AS recent_count, recent_speed_mph
FROM timed LEFT JOIN recent USING (id)
