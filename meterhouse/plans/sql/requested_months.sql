-- Each backfill request with each month of its range, or once without a month if it has none.
SELECT request_id, requested_at, service, file_month::DATE AS file_month,
       CASE WHEN bounds[1] IS NULL OR bounds[2] IS NULL THEN 'invalid'
            WHEN bounds[1] > bounds[2] THEN 'empty' END AS refusal
FROM (
    SELECT *, [
        if(text SIMILAR TO '\d{4}-(0?[1-9]|1[0-2])' AND text >= '0001', text || '-01', NULL)::DATE
        FOR text IN [start_month, end_month]
    ] AS bounds
    FROM backfill_requests
)
LEFT JOIN generate_series(bounds[1], bounds[2], INTERVAL 1 MONTH) AS months (file_month) ON true
