SELECT file_month, vendorid, outcome, count(*) AS row_count
FROM (
    SELECT *, coalesce(${first_failure}, 'sound') AS outcome FROM (SELECT *, ${duration} AS duration_sec FROM trips)
)
GROUP BY ALL
