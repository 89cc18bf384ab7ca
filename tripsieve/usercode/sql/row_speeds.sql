SELECT *, ${guarded_speed} AS avg_speed_mph
FROM (SELECT tpep_pickup_datetime, trip_distance, ${duration} AS duration_sec FROM trips)
