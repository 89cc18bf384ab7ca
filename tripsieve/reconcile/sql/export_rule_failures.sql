WITH complete AS (
    SELECT * FROM export_trips
    WHERE COLUMNS(*) IS NOT NULL
      AND NOT (isnan(trip_distance) OR isnan(fare_amount) OR isnan(total_amount) OR isnan(avg_speed_mph))
), judged AS (
    SELECT export_id,
           ${is_in_range} AS in_range,
           coalesce(strftime(TRY_CAST(pickup_date AS DATE), '%Y-%m-%d') = pickup_date
                    AND dayofweek(TRY_CAST(pickup_date AS DATE)) + 1 = pickup_dow
                    AND pickup_hour BETWEEN 0 AND 23, false) AS good_calendar,
           EXISTS (FROM zones WHERE locationid = pulocationid AND borough = pickup_borough AND zone = pickup_zone)
           AND EXISTS (FROM zones WHERE locationid = dolocationid AND borough = dropoff_borough AND zone = dropoff_zone)
               AS good_zone,
           coalesce(${guarded_speed} = avg_speed_mph, false) AS good_speed
    FROM complete
)
SELECT export_id, row_count, row_count - count(in_range) AS missing_rows,
       count(*) FILTER (NOT in_range) AS out_of_range,
       count(*) FILTER (NOT good_calendar) AS bad_calendar,
       count(*) FILTER (NOT good_zone) AS bad_zone,
       count(*) FILTER (NOT good_speed) AS bad_speed,
       count(*) FILTER (in_range AND good_calendar AND good_zone AND good_speed) AS sound_rows
FROM (SELECT export_id, count(*) AS row_count FROM export_trips GROUP BY ALL)
LEFT JOIN judged USING (export_id)
GROUP BY export_id, row_count
