WITH days AS (
    SELECT pickup_borough, pickup_date, count(*) AS trip_count,
           sum(CASE WHEN isinf(total_amount) THEN 0 ELSE total_amount END) AS revenue
    FROM ${cleaned_trips} GROUP BY ALL
)
SELECT today.*, sum(earlier.revenue) FILTER (today.pickup_date::DATE - earlier.pickup_date::DATE BETWEEN 0 AND 6)
           AS revenue_7d,
       sum(earlier.revenue) FILTER (today.pickup_date::DATE - earlier.pickup_date::DATE = 7) AS revenue_week_before
FROM days today JOIN days earlier USING (pickup_borough)
GROUP BY ALL
