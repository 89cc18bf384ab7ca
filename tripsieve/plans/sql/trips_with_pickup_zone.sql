SELECT pulocationid, t.* EXCLUDE (pulocationid), borough AS pickup_borough, zone AS pickup_zone
FROM ${trips_in_range} t JOIN zones ON locationid = pulocationid
