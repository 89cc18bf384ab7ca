WITH fields AS (
    SELECT log_file, line_no, string_split(line_text, ',') AS field FROM resource_logs
), amounts AS (
    SELECT log_file, line_no, field[1] AS node,
           TRY_CAST(regexp_extract(field[2], '^[ \t\r]*([0-9]+(\.[0-9]+)?)%[ \t\r]*$', 1) AS DOUBLE) AS cpu_pct,
           [
               TRY_CAST(regexp_extract(part, '^[ \t\r]*([0-9]+(\.[0-9]+)?)([KMGT]i)?B[ \t\r]*$', 1) AS DOUBLE)
                   * pow(1024, list_position(['', 'K', 'M', 'G', 'T'], regexp_extract(part, '[KMGT]')) - 3)
               FOR part IN string_split(field[3], '/')
           ] AS mib
    FROM fields
)
SELECT log_file, line_no, node, cpu_pct, mib[1] AS mem_mib, mib[2] AS limit_mib
FROM amounts
WHERE node <> '' AND (cpu_pct IS NOT NULL OR mib[1] IS NOT NULL)
