-- uses: delivered
SELECT service, file_month, count(*) AS row_count,
       service || '_tripdata_' || strftime(file_month, '%Y-%m') || '.csv' AS filename
FROM delivered
GROUP BY service, file_month
