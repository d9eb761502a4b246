-- Each service's standard columns, with their places and what kind of value they hold.
SELECT service, place, column_name,
       regexp_replace(column_name, '^.pep_', '') AS name,
       CASE WHEN name LIKE '%datetime' THEN 'time'
            WHEN name LIKE '%id' THEN 'id'
            WHEN name = 'store_and_fwd_flag' THEN 'text'
            WHEN name IN ('passenger_count', 'payment_type', 'trip_type') THEN 'whole'
            ELSE 'number' END AS kind
FROM (
    SELECT service, generate_subscripts(names, 1) AS place, unnest(names) AS column_name
    FROM (VALUES
        ('green', [
            'vendorid', 'lpep_pickup_datetime', 'lpep_dropoff_datetime', 'store_and_fwd_flag',
            'ratecodeid', 'pulocationid', 'dolocationid', 'passenger_count', 'trip_distance',
            'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount', 'ehail_fee',
            'improvement_surcharge', 'total_amount', 'payment_type', 'trip_type',
            'congestion_surcharge'
        ]),
        ('yellow', [
            'vendorid', 'tpep_pickup_datetime', 'tpep_dropoff_datetime', 'passenger_count',
            'trip_distance', 'ratecodeid', 'store_and_fwd_flag', 'pulocationid', 'dolocationid',
            'payment_type', 'fare_amount', 'extra', 'mta_tax', 'tip_amount', 'tolls_amount',
            'improvement_surcharge', 'total_amount', 'congestion_surcharge'
        ])
    ) AS layouts (service, names)
)
