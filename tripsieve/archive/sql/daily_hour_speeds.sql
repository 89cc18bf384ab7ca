SELECT pickup_date, pickup_hour, count(*) AS trip_count, ${exact_mean_speed} AS avg_speed_mph,
       min(first_month) AS inserted_month, max(first_month) AS updated_month
FROM ${timed_trips}
GROUP BY ALL
