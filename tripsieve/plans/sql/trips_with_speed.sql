SELECT *, ${rounded_speed} AS avg_speed_mph FROM ${trips_with_both_zones} WHERE ${unrounded_speed} <= 100
