-- An expression on the two timestamps.
epoch(date_trunc('second', tpep_dropoff_datetime))::BIGINT - epoch(date_trunc('second', tpep_pickup_datetime))::BIGINT
