-- uses: delivered
SELECT * FROM delivered WHERE date_trunc('month', pickup_datetime) = DATE '2019-01-01'
