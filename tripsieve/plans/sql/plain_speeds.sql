SELECT trip_distance, duration_sec, ${half_up_speed} AS speed_mph FROM ${cleaned_trips}
