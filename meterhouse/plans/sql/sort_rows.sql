-- uses: delivered
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid, file_month,
       count(*) AS row_count
FROM delivered
GROUP BY ALL
ORDER BY pickup_datetime, service, vendorid, dropoff_datetime, pulocationid, dolocationid,
    file_month
