SELECT export_id, pickup_hour, avg_speed_mph FROM export_trips
