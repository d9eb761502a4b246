-- uses: rides
SELECT service, ride.*,
       row_number() OVER by_month::INT AS version,
       total_amount,
       file_month AS valid_from,
       lead(file_month) OVER by_month AS valid_to
FROM (
    SELECT *
    FROM (SELECT service, ride, file_month, max(total_amount) AS total_amount
        FROM rides GROUP BY ALL)
    QUALIFY [total_amount] IS DISTINCT FROM
            lag([total_amount]) OVER (PARTITION BY service, ride ORDER BY file_month)
)
WINDOW by_month AS (PARTITION BY service, ride ORDER BY file_month)
