-- uses: scheduled_months, load_month
SELECT service, file_month, status, rows_staged,
       rows_after - rows_inserted AS rows_before, rows_inserted, rows_after
FROM (
    SELECT service, file_month,
           CASE is_sound WHEN true THEN 'loaded' WHEN false THEN 'failed' ELSE 'missing' END
               AS status,
           coalesce(staged, 0) AS rows_staged,
           coalesce(inserted, 0) AS rows_inserted,
           sum(rows_inserted) OVER (PARTITION BY service ORDER BY file_month)::BIGINT AS rows_after
    FROM scheduled_months
    LEFT JOIN files_by_name USING (service, file_month, filename)
    LEFT JOIN (SELECT filename, count(*) AS staged FROM hashed_rows_by_name GROUP BY ALL)
        USING (filename)
    LEFT JOIN (SELECT filename, count(*) AS inserted FROM load_month GROUP BY ALL) USING (filename)
)
