SELECT log_file, node, count(*) AS sample_count, max(cpu_pct) AS peak_cpu_pct, max(mem_mib) / 1024 AS peak_mem_gib
FROM ${resource_samples}
GROUP BY ALL
