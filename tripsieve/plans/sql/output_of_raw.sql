-- The 17 output columns for the tables "raw" and "lookup" of the enclosing statement.
SELECT vendorid, passenger_count, trip_distance, pulocationid, dolocationid, payment_type, fare_amount,
       total_amount, pickup_date, pickup_hour, pickup_dow, duration_sec, pickup_borough, pickup_zone,
       dropoff_borough, dropoff_zone, avg_speed_mph
FROM ${cleaning_of_raw}
