WITH timed AS ${timed_trips},
ends AS (
    SELECT pulocationid AS locationid, date_trunc('hour', tpep_pickup_datetime) AS hour_start, -1 AS change FROM timed
    UNION ALL
    SELECT dolocationid, date_trunc('hour', tpep_dropoff_datetime), 1 FROM timed
), hours AS (
    SELECT locationid, hour_start, count(*) FILTER (change < 0) AS departures, count(*) FILTER (change > 0) AS arrivals,
           sum(change)::BIGINT AS net_flow
    FROM ends GROUP BY ALL
)
SELECT *, sum(net_flow) OVER (PARTITION BY locationid, hour_start::DATE ORDER BY hour_start)::BIGINT AS day_balance
FROM hours
