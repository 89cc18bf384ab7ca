SELECT pulocationid, dolocationid,
       CASE
           WHEN pickup_dow BETWEEN 2 AND 6 AND (pickup_hour BETWEEN 7 AND 9 OR pickup_hour BETWEEN 16 AND 18)
           THEN 'rush'
           ELSE 'other'
       END AS period,
       count(*) AS trip_count, avg(trip_distance) AS mean_miles,
       list_sort(list(duration_sec))[(count(*) * 50 + 99) // 100] AS median_sec,
       list_sort(list(duration_sec))[(count(*) * 95 + 99) // 100] AS p95_sec
FROM ${cleaned_trips}
GROUP BY ALL
