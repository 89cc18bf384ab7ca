-- Adding 0 turns -0.0 into 0.0 before the values become text.
WITH plain AS (
    SELECT * REPLACE (trip_distance + 0 AS trip_distance, fare_amount + 0 AS fare_amount,
                      total_amount + 0 AS total_amount, avg_speed_mph + 0 AS avg_speed_mph)
    FROM ${trips_beside_baseline}
), texts AS (
    SELECT export_id, in_baseline, COLUMNS(* EXCLUDE (export_id, in_baseline))::VARCHAR FROM plain
), counted AS (
    SELECT export_id, column_name, cell, sum(CASE WHEN in_baseline THEN -1 ELSE 1 END) AS surplus
    FROM texts UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (export_id, in_baseline))))
    GROUP BY ALL
)
SELECT export_id, column_name,
       sum(greatest(-surplus, 0))::BIGINT AS missing_values, sum(greatest(surplus, 0))::BIGINT AS extra_values
FROM counted
GROUP BY ALL
