-- The level changes only when a trip starts or ends; the midnights that trips reach are looked at too.
WITH timed AS ${timed_trips},
changes AS (
    SELECT date_trunc('second', tpep_pickup_datetime) AS moment, 1 AS change FROM timed
    UNION ALL SELECT date_trunc('second', tpep_dropoff_datetime), -1 FROM timed
    UNION ALL SELECT tpep_dropoff_datetime::DATE::TIMESTAMP, 0 FROM timed
), levels AS (
    SELECT moment, sum(sum(change)) OVER (ORDER BY moment)::BIGINT AS under_way,
           epoch(lead(moment) OVER (ORDER BY moment))::BIGINT - epoch(moment)::BIGINT AS lasts
    FROM changes GROUP BY moment
)
SELECT moment::DATE AS service_date, max(under_way) AS peak_trips,
       first(moment ORDER BY under_way DESC, moment) AS peak_time, sum(under_way * lasts)::BIGINT AS occupied_sec
FROM levels
WHERE under_way > 0
GROUP BY ALL
