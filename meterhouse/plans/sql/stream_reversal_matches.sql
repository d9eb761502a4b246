-- uses: delivered
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       abs(total_amount) AS amount,
       count(*) FILTER (total_amount < 0) AS reversal_rows,
       count(*) FILTER (total_amount > 0) AS charge_rows,
       greatest(-sum(sign(total_amount)), 0)::BIGINT AS unmatched_rows
FROM delivered
GROUP BY ALL
HAVING reversal_rows > 0
