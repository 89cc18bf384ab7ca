SELECT tpep_pickup_datetime, strftime(tpep_pickup_datetime, '%Y-%m-%d') AS pickup_date FROM ${raw_trips}
