-- uses: fact_trips
SELECT column_name, value, count(*) AS n_records
FROM (
    SELECT 'service_type', service_type FROM fact_trips
        WHERE service_type NOT IN ('green', 'yellow')
    UNION ALL SELECT 'payment_type', payment_type FROM fact_trips WHERE payment_type NOT BETWEEN 1
        AND 5
    UNION ALL SELECT 'vendor_id', vendor_id FROM fact_trips WHERE vendor_id NOT IN (1, 2, 4)
    UNION ALL SELECT 'rate_code_id', rate_code_id FROM fact_trips WHERE rate_code_id NOT BETWEEN 1
        AND 6
    UNION ALL SELECT 'trip_type', trip_type FROM fact_trips WHERE trip_type NOT IN (1, 2)
    UNION ALL SELECT 'store_and_fwd_flag', store_and_fwd_flag FROM fact_trips
              WHERE store_and_fwd_flag NOT IN ('Y', 'N')
) AS outside (column_name, value)
GROUP BY ALL
