WITH judged AS (
    SELECT *, ${is_complete} AS complete, ${first_failure} IS NULL AS sound,
           pulocationid IN (SELECT locationid FROM zones) AND dolocationid IN (SELECT locationid FROM zones) AS listed
    FROM (SELECT *, ${duration} AS duration_sec FROM ${raw_trips})
)
SELECT file_month, vendorid, count(*) AS row_count,
       count(*) FILTER (NOT complete) AS missing_rows,
       count(*) FILTER (complete AND NOT (trip_distance > 0 AND trip_distance < 200)) AS bad_distance,
       count(*) FILTER (complete AND duration_sec NOT BETWEEN 1 AND 21600) AS bad_duration,
       count(*) FILTER (complete AND (fare_amount < 0 OR total_amount < 0)) AS bad_amount,
       count(*) FILTER (complete AND NOT listed) AS unknown_zone,
       count(*) FILTER (complete AND duration_sec > 0 AND ${unrounded_speed} > 100) AS too_fast,
       count(*) FILTER (sound) AS sound_rows
FROM judged
GROUP BY ALL
