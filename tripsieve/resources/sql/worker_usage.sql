SELECT log_file, node, count(*) AS sample_count,
       avg(cpu_pct) AS mean_cpu_pct,
       list(cpu_pct ORDER BY cpu_pct NULLS LAST)[(count(cpu_pct) * 95 + 99) // 100] AS p95_cpu_pct,
       avg(mem_mib) AS mean_mem_mib,
       list(mem_mib ORDER BY mem_mib NULLS LAST)[(count(mem_mib) * 95 + 99) // 100] AS p95_mem_mib,
       max(mem_mib / limit_mib) FILTER (limit_mib > 0) AS peak_mem_share
FROM ${resource_samples}
GROUP BY ALL
