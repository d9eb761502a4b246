-- uses: delivered
SELECT service, file_month, count(delivered.service) AS row_count
FROM (
    SELECT service,
           unnest(generate_series(min(file_month), max(file_month), INTERVAL 1 MONTH))::DATE
    FROM delivered
    GROUP BY service
) AS calendar (service, file_month)
LEFT JOIN delivered USING (service, file_month)
GROUP BY ALL
