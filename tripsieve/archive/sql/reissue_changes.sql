WITH earlier AS (SELECT * EXCLUDE (first_month) FROM ${timed_trips}),
later AS (
    WITH raw AS ${amended_raw_trips}, lookup AS (SELECT * FROM zones)
    SELECT * EXCLUDE (first_month) FROM ${cleaning_of_raw}
), labelled AS (
    SELECT pickup_date, 'before' AS kind FROM earlier
    UNION ALL SELECT pickup_date, 'removed' FROM (FROM earlier EXCEPT ALL FROM later)
    UNION ALL SELECT pickup_date, 'added' FROM (FROM later EXCEPT ALL FROM earlier)
    UNION ALL SELECT pickup_date, 'after' FROM later
)
SELECT pickup_date,
       count(*) FILTER (kind = 'before') AS rows_before, count(*) FILTER (kind = 'removed') AS rows_removed,
       count(*) FILTER (kind = 'added') AS rows_added, count(*) FILTER (kind = 'after') AS rows_after
FROM labelled
GROUP BY ALL
HAVING rows_removed + rows_added > 0
