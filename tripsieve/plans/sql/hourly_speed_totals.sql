SELECT pickup_hour, count(*) AS trip_count, sum(speed_units)::BIGINT AS speed_units
FROM ${speeds_in_units}
GROUP BY pickup_hour
