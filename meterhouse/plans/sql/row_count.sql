SELECT 'green_tripdata' AS table_name, count(*) AS row_count FROM green_tripdata
UNION ALL SELECT 'yellow_tripdata', count(*) FROM yellow_tripdata
UNION ALL SELECT 'taxi_zone_lookup', count(*) FROM taxi_zone_lookup
UNION ALL SELECT 'trip_files', count(*) FROM trip_files
UNION ALL SELECT 'trip_file_lines', count(*) FROM trip_file_lines
UNION ALL SELECT 'backfill_requests', count(*) FROM backfill_requests
UNION ALL SELECT 'product_responses', count(*) FROM product_responses
