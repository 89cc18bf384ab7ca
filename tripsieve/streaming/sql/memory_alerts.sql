WITH shares AS (
    SELECT log_file, node, line_no, mem_mib / limit_mib AS used
    FROM ${resource_samples}
    WHERE mem_mib IS NOT NULL AND limit_mib > 0
), stretches AS (
    SELECT *, min(line_no) FILTER (used < 0.8) OVER (PARTITION BY log_file, node ORDER BY line_no DESC) AS closed_line
    FROM shares
), opened AS (
    SELECT *, min(line_no) FILTER (used >= 0.9) OVER (PARTITION BY log_file, node, closed_line) AS opened_line
    FROM stretches
)
SELECT log_file, node, opened_line, closed_line, count(*) AS sample_count, max(used) AS peak_share
FROM opened
WHERE line_no >= opened_line AND used >= 0.8
GROUP BY ALL
