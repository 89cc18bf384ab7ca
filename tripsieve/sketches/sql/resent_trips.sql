SELECT DISTINCT * EXCLUDE (first_month)
FROM ${complete_trips}
NATURAL JOIN (SELECT * EXCLUDE (file_month), min(file_month) AS first_month FROM ${complete_trips} GROUP BY ALL)
WHERE file_month > first_month
