SELECT 'green_taxi' AS table_name, count(*) AS row_count FROM green_tripdata
UNION ALL
SELECT 'zones', count(*) FROM taxi_zone_lookup
