-- An expression on distance, duration and amounts.
trip_distance > 0 AND trip_distance < 200 AND duration_sec BETWEEN 1 AND 21600
AND fare_amount >= 0 AND total_amount >= 0
