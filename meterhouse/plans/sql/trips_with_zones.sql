-- uses: labelled_zones
SELECT tpep_pickup_datetime, tpep_dropoff_datetime, total_amount,
       origin.label AS pickup_loc, destination.label AS dropoff_loc
FROM yellow_tripdata
JOIN labelled_zones AS origin ON origin.locationid = pulocationid
JOIN labelled_zones AS destination ON destination.locationid = dolocationid
