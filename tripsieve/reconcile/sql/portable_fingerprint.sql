WITH listed AS (
    SELECT *, [avg_speed_mph, fare_amount, total_amount, trip_distance] AS x,
           [greatest(abs(v), pow(2, -1022)) FOR v IN x] AS size,
           [least(round(log2(s)), 1023)::INTEGER FOR s IN size] AS nearest,
           [nearest[i] - (size[i] < pow(2, nearest[i]))::INTEGER FOR i IN range(1, 5)] AS exponent
    FROM ${cleaned_trips}
), printed AS (
    SELECT *,
           [
               CASE
                   WHEN isfinite(x[i]) THEN (x[i] / pow(2, exponent[i]) * pow(2, 52))::BIGINT || 'p' || exponent[i]
                   WHEN isnan(x[i]) THEN 'nan'
                   WHEN x[i] > 0 THEN 'inf'
                   ELSE '-inf'
               END
               FOR i IN range(1, 5)
           ] AS doubles
    FROM listed
), hashed AS (
    SELECT md5(array_to_string([
        coalesce(strlen(field) || ':' || field, '-')
        FOR field IN [
            doubles[1], dolocationid::VARCHAR, dropoff_borough, dropoff_zone, duration_sec::VARCHAR, doubles[2],
            passenger_count::VARCHAR, payment_type::VARCHAR, pickup_borough, pickup_date, pickup_dow::VARCHAR,
            pickup_hour::VARCHAR, pickup_zone, pulocationid::VARCHAR, doubles[3], doubles[4], vendorid::VARCHAR
        ]
    ], '')) AS digest
    FROM printed
)
SELECT count(*) AS row_count,
       lower(hex((coalesce(sum(('0x' || left(digest, 16))::UBIGINT), 0) % 18446744073709551616)::UBIGINT))
           AS fingerprint
FROM hashed
