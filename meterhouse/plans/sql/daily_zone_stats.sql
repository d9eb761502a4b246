SELECT tpep_dropoff_datetime::DATE::TIMESTAMP AS day, dolocationid, count(*) AS count,
       max(total_amount) AS max_total_amount, max(passenger_count) AS max_passenger_count
FROM yellow_tripdata
GROUP BY ALL
ORDER BY day, dolocationid
