-- uses: delivered
SELECT service, file_month, count(*) AS row_count,
       count(nullif(COLUMNS(* EXCLUDE (service, file_month)), false))
FROM (
    SELECT service, file_month,
           vendorid IS NULL AS null_vendor,
           pickup_datetime IS NULL AS null_pickup,
           total_amount IS NULL AS null_total,
           payment_type NOT BETWEEN 1 AND 5 AS bad_payment,
           pulocationid NOT IN (SELECT locationid FROM taxi_zone_lookup) AS unknown_pickup_zone,
           dolocationid NOT IN (SELECT locationid FROM taxi_zone_lookup) AS unknown_dropoff_zone
    FROM delivered
), LATERAL (
    SELECT null_vendor OR null_pickup OR null_total OR bad_payment OR unknown_pickup_zone
           OR unknown_dropoff_zone AS failing_rows
)
GROUP BY service, file_month
