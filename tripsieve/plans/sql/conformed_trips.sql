SELECT 'trips' AS source_table, file_month, vendorid, tpep_pickup_datetime, tpep_dropoff_datetime,
       passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount, total_amount
FROM trips
UNION ALL
SELECT 'trips_legacy', file_month, vendorid::BIGINT, tpep_pickup_datetime, tpep_dropoff_datetime,
       CASE WHEN isnan(passenger_count) THEN 0 ELSE TRY_CAST(trunc(passenger_count) AS BIGINT) END,
       trip_distance, pulocationid::BIGINT, dolocationid::BIGINT, payment_type::BIGINT, fare_amount, total_amount
FROM trips_legacy
