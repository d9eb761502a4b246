-- uses: fact_trips
SELECT * FROM fact_trips WHERE date_trunc('month', pickup_datetime) = DATE '2019-01-01'
