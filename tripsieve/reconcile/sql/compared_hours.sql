WITH baseline AS (SELECT min(export_id) AS id FROM export_hourly),
others AS (SELECT list(DISTINCT export_id) AS ids FROM export_hourly WHERE export_id > (SELECT id FROM baseline)),
sides AS (
    SELECT *, false AS in_baseline FROM export_hourly WHERE export_id > (SELECT id FROM baseline)
    UNION ALL
    SELECT unnest((SELECT ids FROM others)), * EXCLUDE (export_id), true
    FROM export_hourly WHERE export_id = (SELECT id FROM baseline)
), counted AS (
    SELECT * EXCLUDE (in_baseline), count(*) FILTER (in_baseline) AS theirs, count(*) FILTER (NOT in_baseline) AS ours
    FROM sides GROUP BY ALL
)
SELECT export_id, pickup_hour,
       row_number() OVER (PARTITION BY export_id ORDER BY pickup_hour NULLS LAST) AS hour_position,
       sum(theirs)::BIGINT AS baseline_rows, sum(ours)::BIGINT AS export_rows, bool_and(theirs = ours) AS is_equal
FROM counted
GROUP BY export_id, pickup_hour
