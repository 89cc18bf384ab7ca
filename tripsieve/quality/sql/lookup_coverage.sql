WITH counts AS (
    SELECT locationid, coalesce(listed.n, 0) AS listings, coalesce(starts.n, 0) AS pickup_rows,
           coalesce(ends.n, 0) AS dropoff_rows
    FROM (SELECT locationid, count(*) AS n FROM zones GROUP BY ALL) listed
    FULL JOIN (SELECT pulocationid AS locationid, count(*) AS n FROM ${raw_trips} GROUP BY 1) starts USING (locationid)
    FULL JOIN (SELECT dolocationid AS locationid, count(*) AS n FROM ${raw_trips} GROUP BY ALL) ends USING (locationid)
)
SELECT *,
       CASE
           WHEN listings = 0 THEN 'unknown'
           WHEN listings > 1 THEN 'repeated'
           WHEN pickup_rows + dropoff_rows = 0 THEN 'unused'
           ELSE 'ok'
       END AS status
FROM counts
WHERE locationid IS NOT NULL
