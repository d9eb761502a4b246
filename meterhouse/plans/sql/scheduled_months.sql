-- Both services' months from January 2019 to July 2021, with the name of each month's file.
SELECT *, service || '_tripdata_' || strftime(file_month, '%Y-%m') || '.csv' AS filename
FROM (
    SELECT service,
           unnest(generate_series(DATE '2019-01-01', DATE '2021-07-01', INTERVAL 1 MONTH))::DATE
               AS file_month
    FROM unnest(['green', 'yellow']) AS services (service)
)
