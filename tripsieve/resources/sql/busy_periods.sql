WITH numbered AS (
    SELECT *, count(*) FILTER (cpu_pct < 50) OVER (PARTITION BY log_file, node ORDER BY line_no) AS idle_so_far
    FROM ${resource_samples}
)
SELECT log_file, node, min(line_no) AS first_line, max(line_no) AS last_line, count(*) AS sample_count,
       avg(cpu_pct) AS mean_cpu_pct, max(mem_mib) AS peak_mem_mib
FROM numbered
WHERE cpu_pct >= 50
GROUP BY log_file, node, idle_so_far
