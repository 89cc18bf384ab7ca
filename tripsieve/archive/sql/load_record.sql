WITH alone AS (
    SELECT file_month, count(*) AS n
    FROM (SELECT DISTINCT *, ${duration} AS duration_sec FROM ${complete_trips})
    JOIN zones origin ON origin.locationid = pulocationid
    JOIN zones destination ON destination.locationid = dolocationid
    WHERE ${is_in_range} AND ${unrounded_speed} <= 100
    GROUP BY ALL
), added AS (
    SELECT first_month AS file_month, count(*) AS n FROM ${timed_trips} GROUP BY ALL
)
SELECT file_month, rows_read, coalesce(added.n, 0) AS rows_added, coalesce(alone.n, 0) - rows_added AS rows_known,
       sum(rows_added) OVER (ORDER BY file_month)::BIGINT AS rows_stored
FROM (SELECT file_month, count(*) AS rows_read FROM ${raw_trips} GROUP BY ALL)
LEFT JOIN alone USING (file_month)
LEFT JOIN added USING (file_month)
