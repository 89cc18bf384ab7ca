SELECT tpep_pickup_datetime, hour(tpep_pickup_datetime) AS pickup_hour FROM ${raw_trips}
