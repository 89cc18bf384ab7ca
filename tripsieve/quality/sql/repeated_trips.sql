SELECT * EXCLUDE (file_month), count(*) AS copies, count(DISTINCT file_month) AS month_count,
       min(file_month) AS first_month, max(file_month) AS last_month
FROM ${complete_trips}
GROUP BY ALL
HAVING count(*) > 1
