WITH stages (stage_no, stage, row_count) AS (
    SELECT 1::BIGINT, 'raw', count(*) FROM ${raw_trips}
    UNION ALL SELECT 2, 'complete', count(*) FROM ${complete_trips}
    UNION ALL SELECT 3, 'distinct', count(*) FROM ${unique_trips}
    UNION ALL SELECT 4, 'valid', count(*) FROM ${trips_in_range}
    UNION ALL SELECT 5, 'pickup_zone', count(*) FROM ${trips_with_pickup_zone}
    UNION ALL SELECT 6, 'dropoff_zone', count(*) FROM ${trips_with_both_zones}
    UNION ALL SELECT 7, 'speed', count(*) FROM ${cleaned_trips}
)
SELECT *, row_count - lag(row_count) OVER (ORDER BY stage_no) AS row_change FROM stages
