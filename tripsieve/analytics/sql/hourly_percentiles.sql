SELECT pickup_hour, n AS trip_count,
       speeds[(n * 10 + 99) // 100] AS p10_mph, speeds[(n * 50 + 99) // 100] AS p50_mph,
       speeds[(n * 90 + 99) // 100] AS p90_mph, speeds[(n * 99 + 99) // 100] AS p99_mph
FROM (SELECT pickup_hour, count(*) AS n, list_sort(list(avg_speed_mph)) AS speeds FROM ${cleaned_trips} GROUP BY ALL)
