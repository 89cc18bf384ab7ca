SELECT dolocationid, pulocationid, origin.borough AS pickup_borough, origin.zone AS pickup_zone,
       destination.borough AS dropoff_borough, destination.zone AS dropoff_zone
FROM (SELECT DISTINCT pulocationid, dolocationid FROM ${raw_trips})
JOIN zones origin ON origin.locationid = pulocationid
JOIN zones destination ON destination.locationid = dolocationid
