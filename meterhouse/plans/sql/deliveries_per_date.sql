-- How many rows each service has of each pickup date, and in how many deliveries they came.
-- uses: delivered
SELECT service, pickup_datetime::DATE AS pickup_date, count(*) AS row_count,
       count(DISTINCT file_month) AS deliveries
FROM delivered
GROUP BY ALL
