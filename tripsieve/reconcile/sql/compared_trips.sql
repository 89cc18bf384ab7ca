SELECT export_id, sum(baseline_copies)::BIGINT AS baseline_rows, sum(export_copies)::BIGINT AS export_rows,
       bool_and(baseline_copies = export_copies) AS is_equal
FROM ${export_row_copies}
GROUP BY ALL
