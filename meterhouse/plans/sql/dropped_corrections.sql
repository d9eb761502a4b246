-- uses: rides
WITH dated AS (
    SELECT *, min(file_month) OVER (PARTITION BY service, ride) AS first_file_month FROM rides
), kept AS (
    SELECT service, ride, list([total_amount]) AS totals, max(total_amount) AS kept_total
    FROM dated
    WHERE file_month = first_file_month
    GROUP BY ALL
)
SELECT service, vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
       file_month, total_amount, first_file_month, kept_total, count(*) AS row_count
FROM dated
JOIN kept USING (service, ride)
WHERE NOT list_contains(totals, [total_amount])
GROUP BY ALL
