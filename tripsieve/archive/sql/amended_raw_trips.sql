SELECT * FROM ${raw_trips} WHERE file_month NOT IN (SELECT file_month FROM trips_reissued)
UNION ALL
SELECT file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance,
       pulocationid, dolocationid, payment_type, fare_amount, total_amount
FROM trips_reissued
