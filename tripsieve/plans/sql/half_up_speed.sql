-- An expression on trip_distance and duration_sec; the text of a double is its shortest decimal.
round(TRY_CAST(${unrounded_speed}::VARCHAR AS DECIMAL(38, 22)), 4)::DOUBLE
