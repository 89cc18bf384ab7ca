-- An expression on trip_distance and duration_sec.
round_even(${unrounded_speed} * 10000, 0) / 10000
