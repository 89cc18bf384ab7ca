WITH sightings AS (
    SELECT *, count(*) AS copies FROM ${complete_trips} GROUP BY ALL
), firsts AS (
    SELECT * EXCLUDE (file_month), min(file_month) AS first_month FROM ${complete_trips} GROUP BY ALL
)
SELECT file_month,
       (year(file_month) - year(tpep_pickup_datetime)) * 12 + month(file_month) - month(tpep_pickup_datetime)
           AS months_late,
       sum(copies)::BIGINT AS row_count,
       count(*) FILTER (file_month = first_month) AS new_trips
FROM sightings NATURAL JOIN firsts
GROUP BY ALL
