-- uses: delivered
SELECT service, pickup_datetime::DATE::TIMESTAMP AS day, count(*) AS row_count
FROM delivered
GROUP BY ALL
