SELECT pickup_hour, count(*) AS trip_count, ${exact_mean_speed} AS avg_speed_mph
FROM ${cleaned_trips}
GROUP BY pickup_hour
