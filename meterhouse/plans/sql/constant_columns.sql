-- uses: staged_trips
SELECT service_type, trip_type, ehail_fee, count(*) AS row_count FROM staged_trips GROUP BY ALL
