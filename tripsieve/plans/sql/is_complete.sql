-- An expression on the core columns. NaN is found by its text, because DuckDB may answer isnan from
-- Parquet statistics, which leave NaN out.
vendorid IS NOT NULL AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
AND passenger_count IS NOT NULL AND pulocationid IS NOT NULL AND dolocationid IS NOT NULL
AND payment_type IS NOT NULL
AND NOT coalesce(contains(trip_distance::VARCHAR || fare_amount::VARCHAR || total_amount::VARCHAR, 'nan'), true)
