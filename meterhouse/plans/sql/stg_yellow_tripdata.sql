-- uses: staged_trips
SELECT * EXCLUDE (trip_id, service_type, file_month, ehail_fee, total_amount, payment_type),
       ehail_fee, total_amount, payment_type
FROM staged_trips
WHERE service_type = 'yellow'
