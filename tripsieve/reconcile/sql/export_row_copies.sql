SELECT * EXCLUDE (in_baseline),
       count(*) FILTER (in_baseline) AS baseline_copies,
       count(*) FILTER (NOT in_baseline) AS export_copies
FROM ${trips_beside_baseline}
GROUP BY ALL
