SELECT export_id, pickup_date,
       sum(baseline_copies)::BIGINT AS baseline_rows, sum(export_copies)::BIGINT AS export_rows,
       CASE WHEN bool_and(baseline_copies = export_copies) THEN 'IDENTICAL' ELSE 'DIFFERENT' END AS verdict
FROM ${export_row_copies}
GROUP BY ALL
