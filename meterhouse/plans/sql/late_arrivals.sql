-- uses: rides
SELECT service, file_month, months_late,
       count(*) AS row_count,
       row_count / sum(row_count) OVER (PARTITION BY service, file_month) AS share,
       count(*) FILTER (is_first) AS first_time_rows
FROM (
    SELECT service, file_month,
           date_diff('month', date_trunc('month', pickup_datetime), file_month)::INT AS months_late,
           file_month = min(file_month) OVER (PARTITION BY service, ride) AS is_first
    FROM rides
)
GROUP BY service, file_month, months_late
