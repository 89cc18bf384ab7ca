-- For the table "chosen" of the enclosing statement.
SELECT count(*) AS trip_count,
       sum(round(${half_up_speed} * 10000)::BIGINT)::DOUBLE / 10000 AS plain_total,
       sum(round(${guarded_speed} * 10000)::BIGINT)::DOUBLE / 10000 AS row_function_total
FROM chosen
