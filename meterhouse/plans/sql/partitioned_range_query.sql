SELECT tpep_pickup_datetime::DATE AS pickup_date,
       count(*) AS row_count,
       count(*) FILTER (file_month > DATE '2019-01-01') AS late_rows,
       sum(total_amount::TEXT::DECIMAL(18, 3))::DECIMAL(28, 3) AS total_amount
FROM yellow_tripdata
WHERE date_trunc('month', tpep_pickup_datetime) = DATE '2019-01-01'
GROUP BY ALL
