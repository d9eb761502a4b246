-- uses: delivered
SELECT *, pickup_datetime::DATE AS pickup_date FROM delivered
