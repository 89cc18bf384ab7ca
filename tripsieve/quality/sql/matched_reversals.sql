SELECT vendorid, tpep_pickup_datetime, tpep_dropoff_datetime, trip_distance, pulocationid, dolocationid,
       fare AS fare_amount, total AS total_amount,
       count(*) FILTER (is_charge) AS charge_count, count(*) FILTER (NOT is_charge) AS reversal_count,
       least(charge_count, reversal_count) AS cancelled_count
FROM (
    SELECT * EXCLUDE (fare_amount, total_amount), total_amount > 0 AS is_charge,
           fare_amount * sign(total_amount) AS fare, abs(total_amount) AS total
    FROM ${unique_trips}
    WHERE total_amount <> 0
)
GROUP BY 1, 2, 3, 4, 5, 6, 7, 8
HAVING reversal_count > 0
