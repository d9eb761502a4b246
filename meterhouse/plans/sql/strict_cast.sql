-- uses: delivered
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       COLUMNS('^(fare|extra|mta|tip|tolls|ehail|improvement|congestion)')::TEXT::DECIMAL(18, 3),
       total_amount::TEXT::DECIMAL(18, 3) AS total_amount
FROM delivered
