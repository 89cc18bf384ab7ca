SELECT *, ${guarded_speed} AS avg_speed_mph
FROM (SELECT trip_distance, ${duration} AS duration_sec FROM ${raw_trips})
