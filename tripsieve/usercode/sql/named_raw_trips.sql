SELECT vendorid, tpep_pickup_datetime, passenger_count, pulocationid, dolocationid,
       origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM trips
JOIN zones origin ON origin.locationid = pulocationid
JOIN zones destination ON destination.locationid = dolocationid
