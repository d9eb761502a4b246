-- uses: staged_trips
SELECT * EXCLUDE (trip_id, service_type, file_month)
FROM staged_trips
WHERE service_type = 'green'
