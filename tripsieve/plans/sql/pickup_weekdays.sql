SELECT tpep_pickup_datetime, dayofweek(tpep_pickup_datetime) + 1 AS pickup_dow FROM ${raw_trips}
