SELECT pickup_hour,
       row_number() OVER (PARTITION BY pickup_hour ORDER BY count(*) DESC, pulocationid, dolocationid) AS route_rank,
       pulocationid, dolocationid, count(*) AS trip_count,
       count(*) / sum(count(*)) OVER (PARTITION BY pickup_hour) AS hour_share,
       ${exact_mean_speed} AS mean_speed_mph
FROM ${cleaned_trips}
GROUP BY pickup_hour, pulocationid, dolocationid
QUALIFY route_rank <= 10
