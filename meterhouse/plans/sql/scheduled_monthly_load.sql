-- uses: scheduled_months, load_month_partitioned
SELECT service,
       file_month + if(service = 'green', TIME '09:00', TIME '10:00') AS logical_date,
       filename,
       coalesce(outcome, 'missing') AS status,
       coalesce(line_count, 0) AS rows_read,
       coalesce(inserted, 0) AS rows_inserted,
       coalesce(dates, 0) AS dates_touched
FROM scheduled_months
LEFT JOIN files_by_position USING (service, file_month, filename)
LEFT JOIN (SELECT filename, count(*) AS line_count FROM external_csv_table GROUP BY ALL)
    USING (filename)
LEFT JOIN (
    SELECT filename, count(*) AS inserted, count(DISTINCT [pickup_date]) AS dates
    FROM load_month_partitioned
    GROUP BY ALL
) USING (filename)
WHERE year(file_month) <= 2020
