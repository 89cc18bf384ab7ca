WITH recomputed AS (
    SELECT export_id, pickup_hour, count(*) AS trip_rows,
           sum(CASE WHEN isfinite(avg_speed_mph) THEN round(avg_speed_mph * 10000)::HUGEINT ELSE 0 END)::DOUBLE
               / count(*) / 10000 AS mean
    FROM export_trips GROUP BY ALL
), stated AS (
    SELECT export_id, pickup_hour, count(*) AS hourly_rows, min(trip_count) AS trip_count, min(avg_speed_mph) AS mean
    FROM export_hourly GROUP BY ALL
), judged AS (
    SELECT coalesce(r.export_id, s.export_id) AS export_id, coalesce(r.pickup_hour, s.pickup_hour) AS pickup_hour,
           coalesce(r.trip_rows, 0) AS trip_rows, coalesce(s.hourly_rows, 0) AS hourly_rows,
           CASE
               WHEN s.hourly_rows IS NULL THEN 'no_hourly_row'
               WHEN s.hourly_rows > 1 THEN 'repeated_hour'
               WHEN r.trip_rows IS NULL THEN 'no_trips'
               WHEN s.trip_count IS DISTINCT FROM r.trip_rows THEN 'wrong_count'
               WHEN s.mean IS DISTINCT FROM r.mean THEN 'wrong_mean'
           END AS problem
    FROM recomputed r
    FULL JOIN stated s ON r.export_id = s.export_id AND r.pickup_hour IS NOT DISTINCT FROM s.pickup_hour
)
SELECT * FROM judged WHERE problem IS NOT NULL
