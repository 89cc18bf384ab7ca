WITH loads AS (
    SELECT log_file, node, avg(cpu_pct) AS node_load FROM ${resource_samples} WHERE cpu_pct IS NOT NULL GROUP BY ALL
), logs AS (
    SELECT log_file, count(*) AS node_count,
           first(node ORDER BY round(node_load, 9) DESC, node) AS busiest_node,
           first(node_load ORDER BY round(node_load, 9) DESC, node) AS busiest_load,
           avg(node_load) AS mean_load
    FROM loads GROUP BY ALL
)
SELECT *, busiest_load / nullif(mean_load, 0) AS imbalance FROM logs
