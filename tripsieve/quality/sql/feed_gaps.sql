WITH pauses AS (
    SELECT vendorid, tpep_pickup_datetime AS gap_start,
           lead(tpep_pickup_datetime) OVER (PARTITION BY vendorid ORDER BY tpep_pickup_datetime) AS gap_end
    FROM ${raw_trips}
    WHERE vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL
)
SELECT *, (epoch_us(gap_end) - epoch_us(gap_start)) // 1000000 AS gap_sec
FROM pauses
WHERE gap_end > gap_start + INTERVAL 2 HOUR
