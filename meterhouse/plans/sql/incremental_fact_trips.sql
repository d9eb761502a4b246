-- uses: staged_trips
WITH monthly AS (
    SELECT trip_id, service_type, file_month, count(*) AS copies,
           min(COLUMNS(* EXCLUDE (trip_id, service_type, file_month)))
    FROM staged_trips
    GROUP BY trip_id, service_type, file_month
), merged AS (
    SELECT trip_id, service_type, file_month, copies,
           min(COLUMNS(* EXCLUDE (trip_id, service_type, file_month, copies)))
               OVER (PARTITION BY trip_id ORDER BY file_month)
    FROM monthly
), compared AS (
    SELECT service_type, file_month, copies,
           row(rate_code_id, store_and_fwd_flag, trip_type, extra, mta_tax, tip_amount,
               tolls_amount, ehail_fee, improvement_surcharge, payment_type)::TEXT AS state,
           lag(state) OVER (PARTITION BY trip_id ORDER BY file_month) AS state_before
    FROM merged
)
SELECT service_type, file_month,
       sum(copies)::BIGINT AS staged_rows,
       count(*) FILTER (state_before IS NULL) AS inserted,
       count(*) FILTER (state_before != state) AS updated,
       count(*) FILTER (state_before = state) AS unchanged,
       sum(inserted) OVER (PARTITION BY service_type ORDER BY file_month)::BIGINT AS fact_rows
FROM compared
GROUP BY service_type, file_month
