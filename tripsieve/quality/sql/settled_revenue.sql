WITH accepted AS (
    SELECT *, CASE WHEN isinf(total_amount) THEN 0 ELSE total_amount END AS amount,
           row_number() OVER (
               PARTITION BY vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid,
                            dolocationid, fare_amount, total_amount
           ) AS charge_no
    FROM (SELECT *, ${duration} AS duration_sec FROM ${unique_trips})
    WHERE ${first_failure} IS NULL
)
SELECT strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date, count(*) AS trip_count,
       count(*) FILTER (charge_no <= reversal_count) AS cancelled_count,
       sum(amount) AS charged_amount,
       sum(CASE WHEN charge_no <= reversal_count THEN 0 ELSE amount END) AS settled_amount
FROM accepted NATURAL LEFT JOIN ${matched_reversals}
GROUP BY ALL
