WITH RECURSIVE records AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY tpep_pickup_datetime, tpep_dropoff_datetime) AS id FROM ${unique_trips}
), links AS MATERIALIZED (
    SELECT a.id, b.id AS partner
    FROM records a
    JOIN records b USING (vendorid, passenger_count, trip_distance, pulocationid, dolocationid, payment_type,
                          fare_amount, total_amount)
    WHERE a.id <> b.id
      AND abs(epoch_us(a.tpep_pickup_datetime) - epoch_us(b.tpep_pickup_datetime)) <= 5000000
      AND abs(epoch_us(a.tpep_dropoff_datetime) - epoch_us(b.tpep_dropoff_datetime)) <= 5000000
), reached (origin, id) AS (
    SELECT id, id FROM links
    UNION
    SELECT origin, partner FROM reached JOIN links USING (id)
), components AS (
    SELECT origin AS id, count(*) AS member_count, max(tpep_pickup_datetime) AS last_pickup
    FROM reached JOIN records USING (id)
    GROUP BY origin
    HAVING min(reached.id) = origin
)
SELECT * EXCLUDE (id) FROM records JOIN components USING (id)
