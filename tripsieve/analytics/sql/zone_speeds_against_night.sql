WITH cleaned AS ${cleaned_trips},
nights AS (
    SELECT pulocationid, ${exact_mean_speed} AS night_speed_mph FROM cleaned WHERE pickup_hour <= 5 GROUP BY ALL
), cells AS (
    SELECT pulocationid, pickup_dow, pickup_hour, count(*) AS trip_count, ${exact_mean_speed} AS mean_speed_mph
    FROM cleaned GROUP BY ALL
)
SELECT *, mean_speed_mph / nullif(night_speed_mph, 0) AS speed_ratio FROM cells LEFT JOIN nights USING (pulocationid)
