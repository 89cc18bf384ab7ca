WITH timed AS ${timed_trips},
medians AS (
    SELECT pulocationid, dolocationid, list(duration_sec ORDER BY duration_sec)[(count(*) + 1) // 2] AS median_sec
    FROM timed GROUP BY ALL HAVING count(*) >= 10
), spreads AS (
    SELECT pulocationid, dolocationid, median_sec,
           list_sort(list(abs(duration_sec - median_sec)))[(count(*) + 1) // 2] AS spread_sec
    FROM timed JOIN medians USING (pulocationid, dolocationid) GROUP BY ALL
)
SELECT pulocationid, dolocationid, tpep_pickup_datetime, duration_sec, median_sec, spread_sec
FROM timed JOIN spreads USING (pulocationid, dolocationid)
WHERE spread_sec > 0 AND abs(duration_sec - median_sec) > 5 * spread_sec
