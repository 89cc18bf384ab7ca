SELECT dolocationid, t.* EXCLUDE (dolocationid), borough AS dropoff_borough, zone AS dropoff_zone
FROM ${trips_with_pickup_zone} t JOIN zones ON locationid = dolocationid
