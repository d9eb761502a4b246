-- uses: dim_vendors, check_unique, check_not_null, check_accepted_values, check_relationships
WITH declared AS (
    SELECT model, unnest(column_names) AS column_name, check_name
    FROM (VALUES
        ('dim_zones', 'unique', ['location_id']),
        ('dim_zones', 'not_null', ['location_id']),
        ('dim_vendors', 'unique', ['vendor_id']),
        ('dim_vendors', 'not_null', ['vendor_id']),
        ('fact_trips', 'unique', ['trip_id']),
        ('fact_trips', 'not_null',
            ['trip_id', 'service_type', 'vendor_id', 'pickup_datetime', 'total_amount']),
        ('fact_trips', 'accepted_values', ['service_type', 'payment_type']),
        ('fact_trips', 'relationships', ['pickup_location_id', 'dropoff_location_id'])
    ) AS checks (model, check_name, column_names)
), found (model, column_name, check_name) AS (
    SELECT model, column_name, 'unique' FROM check_unique
    UNION ALL SELECT 'fact_trips', column_name, 'not_null' FROM check_not_null
    UNION ALL SELECT 'fact_trips', column_name, 'accepted_values' FROM check_accepted_values
    UNION ALL SELECT 'fact_trips', column_name, 'relationships' FROM check_relationships
    UNION ALL SELECT 'dim_zones', 'location_id', 'not_null' FROM dim_zones WHERE location_id IS NULL
    UNION ALL SELECT 'dim_vendors', 'vendor_id', 'not_null' FROM dim_vendors WHERE vendor_id IS NULL
    UNION ALL SELECT 'dim_vendors', 'vendor_id', 'unique' FROM dim_vendors
              GROUP BY vendor_id HAVING count(vendor_id) > 1
)
SELECT model, column_name, check_name, count(found.model) AS failures, failures = 0 AS passed
FROM declared
LEFT JOIN found USING (model, column_name, check_name)
GROUP BY model, column_name, check_name
