SELECT *, ${rounded_speed} AS exact_mph, ${half_up_speed} AS half_up_mph, ${scaled_speed} AS scaled_mph
FROM (SELECT trip_distance, duration_sec, count(*) AS trip_count FROM ${cleaned_trips} GROUP BY ALL)
WHERE exact_mph <> half_up_mph OR exact_mph <> scaled_mph
