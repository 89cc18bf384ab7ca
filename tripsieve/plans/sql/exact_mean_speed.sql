-- An aggregate over cleaned trips.
sum(round(avg_speed_mph * 10000)::BIGINT)::DOUBLE / count(avg_speed_mph) / 10000
