SELECT trip_distance, duration_sec, ${scaled_speed} AS speed_mph FROM ${cleaned_trips}
