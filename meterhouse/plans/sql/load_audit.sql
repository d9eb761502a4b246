-- uses: insert_new_rows
SELECT service,
       unnest([1, 2]) AS batch,
       unnest([0, early]) AS rows_before,
       unnest([early, total - early]) AS rows_inserted,
       unnest([early, total]) AS rows_after
FROM (
    SELECT service, count(*) FILTER (year(file_month) < 2020) AS early, count(*) AS total
    FROM insert_new_rows
    GROUP BY service
)
