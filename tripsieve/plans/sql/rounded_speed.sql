-- An expression on trip_distance and duration_sec; printf rounds the exact binary value.
printf('%.4f', ${unrounded_speed})::DOUBLE
