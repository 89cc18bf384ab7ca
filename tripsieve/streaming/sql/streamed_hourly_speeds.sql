SELECT pickup_hour, count(*) AS trip_count, ${exact_mean_speed} AS avg_speed_mph FROM ${streamed_trips} GROUP BY ALL
