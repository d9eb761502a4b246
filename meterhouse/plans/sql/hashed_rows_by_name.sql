-- The rows of the sound files with their seven-column hash, and when their file was due and came.
-- uses: scan_csv_by_name, files_by_name
SELECT service,
       md5(concat(vendorid, pickup_datetime, dropoff_datetime, pulocationid, dolocationid,
                  fare_amount, trip_distance)) AS unique_row_id,
       scan_csv_by_name.* EXCLUDE (service), file_month, arrived_at
FROM scan_csv_by_name
JOIN files_by_name USING (service, filename)
WHERE is_sound
