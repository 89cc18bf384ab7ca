-- An expression on trip_distance and duration_sec.
trip_distance / (duration_sec / 3600::DOUBLE)
