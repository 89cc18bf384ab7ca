SELECT * FROM (SELECT *, ${duration} AS duration_sec FROM ${unique_trips}) WHERE ${is_in_range}
