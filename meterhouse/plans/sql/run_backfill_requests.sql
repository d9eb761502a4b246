-- uses: requested_months, hashed_rows_by_position
WITH runs AS (
    SELECT * FROM requested_months LEFT JOIN files_by_position USING (service, file_month)
), inserted AS (
    SELECT request_id, file_month, unique_row_id
    FROM runs
    JOIN hashed_rows_by_position USING (service, filename)
    QUALIFY 1 = rank() OVER (
        PARTITION BY service, unique_row_id ORDER BY requested_at, request_id, file_month
    )
)
SELECT request_id, file_month, service,
       coalesce(refusal, outcome, 'missing') AS status,
       count(unique_row_id) AS rows_inserted
FROM runs
LEFT JOIN inserted USING (request_id, file_month)
GROUP BY ALL
