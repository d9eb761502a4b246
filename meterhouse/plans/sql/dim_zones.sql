SELECT * RENAME (locationid AS location_id) FROM taxi_zone_lookup
