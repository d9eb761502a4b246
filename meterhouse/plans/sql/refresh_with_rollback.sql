-- uses: scan_csv_by_name
WITH refreshes AS (
    SELECT service, refresh_number,
           if(refresh_number = 2
                  AND service IN (SELECT service FROM lines_by_name WHERE reason IS NOT NULL),
              'failed', 'replaced') AS status
    FROM unnest(['green', 'yellow']) AS services (service),
         unnest([1, 2, 3]) AS numbers (refresh_number)
)
SELECT refreshes.*, count(filename) AS row_count, count(DISTINCT filename) AS file_count,
       sum(total_amount) AS total_amount
FROM refreshes
LEFT JOIN scan_csv_by_name AS stored
    ON stored.service = refreshes.service
    AND (filename[-11:] < '2020' OR refresh_number > 1 AND status = 'replaced')
GROUP BY ALL
