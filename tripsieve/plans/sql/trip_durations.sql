SELECT tpep_pickup_datetime, tpep_dropoff_datetime, ${duration} AS duration_sec FROM ${raw_trips}
