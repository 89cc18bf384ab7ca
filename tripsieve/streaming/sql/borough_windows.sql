WITH raw AS (
    SELECT * FROM ${current_layout_trips}
    WHERE tpep_pickup_datetime >= file_month - INTERVAL 7 DAY AND tpep_pickup_datetime < file_month + INTERVAL 32 DAY
), lookup AS (SELECT * FROM zones)
SELECT time_bucket(INTERVAL 15 MINUTE, tpep_pickup_datetime) - to_minutes(minutes_back) AS window_start,
       pickup_borough, count(*) AS trip_count, ${exact_mean_speed} AS mean_speed_mph
FROM (SELECT *, unnest([0, 15, 30, 45]) AS minutes_back FROM ${cleaning_of_raw})
GROUP BY ALL
