WITH files AS (
    SELECT 'trips' AS source_table, file_month, count(*) AS row_count, 0 AS altered_passengers
    FROM trips GROUP BY file_month
    UNION ALL
    SELECT 'trips_legacy', file_month, count(*),
           count(*) FILTER (passenger_count IS DISTINCT FROM TRY_CAST(trunc(passenger_count) AS BIGINT))
    FROM trips_legacy GROUP BY file_month
), found AS (
    SELECT 'trips' AS source_table, column_name, column_type FROM (DESCRIBE trips)
    UNION ALL
    SELECT 'trips_legacy', column_name, column_type FROM (DESCRIBE trips_legacy)
), spellings (column_type, spelling) AS (
    VALUES ('INTEGER', 'int'), ('BIGINT', 'bigint'), ('DOUBLE', 'double'), ('TIMESTAMP', 'timestamp_ntz')
), wanted AS (
    SELECT column_name, spelling AS wanted_type
    FROM (DESCRIBE SELECT * FROM ${pooled_trips}) JOIN spellings USING (column_type)
)
SELECT source_table, file_month, column_name, spelling AS found_type, wanted_type, row_count,
       CASE WHEN column_name = 'passenger_count' THEN altered_passengers ELSE 0 END AS altered_count
FROM files JOIN found USING (source_table) JOIN spellings USING (column_type) JOIN wanted USING (column_name)
