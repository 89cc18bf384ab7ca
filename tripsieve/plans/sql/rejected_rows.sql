WITH numbered AS (
    SELECT *, ${duration} AS duration_sec,
           row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
                            pulocationid, dolocationid, payment_type, fare_amount, total_amount
               ORDER BY file_month
           ) AS copy_no
    FROM ${raw_trips}
), judged AS (
    SELECT * EXCLUDE (duration_sec, copy_no),
           CASE WHEN ${is_complete} AND copy_no > 1 THEN 'duplicate' ELSE ${first_failure} END AS reason
    FROM numbered
)
SELECT * FROM judged WHERE reason IS NOT NULL
