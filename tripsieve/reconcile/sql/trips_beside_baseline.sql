-- Each other export's rows, and the baseline's rows once more under that export's id.
WITH baseline AS (SELECT min(export_id) AS id FROM export_trips),
others AS (SELECT list(DISTINCT export_id) AS ids FROM export_trips WHERE export_id > (SELECT id FROM baseline))
SELECT *, false AS in_baseline FROM export_trips WHERE export_id > (SELECT id FROM baseline)
UNION ALL
SELECT unnest((SELECT ids FROM others)), * EXCLUDE (export_id), true
FROM export_trips WHERE export_id = (SELECT id FROM baseline)
