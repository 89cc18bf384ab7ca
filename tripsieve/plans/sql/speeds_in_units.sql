SELECT pickup_hour, round(avg_speed_mph * 10000)::BIGINT AS speed_units FROM ${cleaned_trips}
