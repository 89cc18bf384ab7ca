-- For the table "chosen" of the enclosing statement.
SELECT 'whole_column' AS reducer, count(*) AS speed_count,
       coalesce(sum(round(${scaled_speed} * 10000)::BIGINT), 0)::DOUBLE / 10000 AS speed_total
FROM chosen
UNION ALL
SELECT 'row_loop', count(${guarded_speed}), coalesce(sum(round(${guarded_speed} * 10000)::BIGINT), 0)::DOUBLE / 10000
FROM chosen
