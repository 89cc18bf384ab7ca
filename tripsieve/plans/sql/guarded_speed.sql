-- An expression on trip_distance and duration_sec.
CASE WHEN trip_distance > 0 AND duration_sec > 0 AND ${unrounded_speed} <= 100 THEN ${rounded_speed} END
