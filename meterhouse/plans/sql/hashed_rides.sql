-- The raw rows with the hash that each load profile gives them.
-- uses: rides
SELECT *,
       md5(concat(vendorid, pickup_datetime::TEXT || '+00', dropoff_datetime::TEXT || '+00',
                  pulocationid, dolocationid)) AS key5_hash,
       md5(concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
                  fare_amount, trip_distance)) AS key7_hash
FROM rides
