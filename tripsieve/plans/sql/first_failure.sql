-- An expression on the core columns and duration_sec.
CASE
    WHEN NOT ${is_complete} THEN 'missing_value'
    WHEN NOT (trip_distance > 0 AND trip_distance < 200) THEN 'distance'
    WHEN duration_sec NOT BETWEEN 1 AND 21600 THEN 'duration'
    WHEN fare_amount < 0 THEN 'fare'
    WHEN total_amount < 0 THEN 'total'
    WHEN pulocationid NOT IN (SELECT locationid FROM zones) THEN 'pickup_zone'
    WHEN dolocationid NOT IN (SELECT locationid FROM zones) THEN 'dropoff_zone'
    WHEN ${unrounded_speed} > 100 THEN 'speed'
END
