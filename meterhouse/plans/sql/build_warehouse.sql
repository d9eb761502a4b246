-- uses: int_trips_unioned, monthly_revenue_per_location, quality_report
SELECT relation, kind, row_count,
       count(passed)::INT AS checks_run,
       count(*) FILTER (NOT passed)::INT AS checks_failed
FROM (
    SELECT 'taxi_zone_lookup', 'table', count(*) FROM taxi_zone_lookup
    UNION ALL SELECT 'stg_green_tripdata', 'view', count(*) FROM stg_green_tripdata
    UNION ALL SELECT 'stg_yellow_tripdata', 'view', count(*) FROM stg_yellow_tripdata
    UNION ALL SELECT 'int_trips_unioned', 'view', count(*) FROM int_trips_unioned
    UNION ALL SELECT 'dim_vendors', 'view', count(*) FROM dim_vendors
    UNION ALL SELECT 'dim_zones', 'view', count(*) FROM dim_zones
    UNION ALL SELECT 'fact_trips', 'table', count(*) FROM fact_trips
    UNION ALL
    SELECT 'monthly_revenue_per_location', 'view', count(*) FROM monthly_revenue_per_location
) AS relations (relation, kind, row_count)
LEFT JOIN quality_report ON model = relation
GROUP BY ALL
