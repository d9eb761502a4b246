-- uses: fact_trips, dim_zones
SELECT model, column_name, value, count(value) AS n_records
FROM (
    SELECT 'dim_zones', 'location_id', location_id::TEXT FROM dim_zones
    UNION ALL SELECT 'dim_zones', 'zone', zone FROM dim_zones
    UNION ALL SELECT 'fact_trips', 'trip_id', trip_id FROM fact_trips
    UNION ALL SELECT 'staged_trips', 'trip_id', trip_id FROM staged_trips
) AS checked (model, column_name, value)
GROUP BY ALL
HAVING n_records > 1
