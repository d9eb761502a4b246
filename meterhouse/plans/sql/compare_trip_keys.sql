-- uses: rides
SELECT service,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS raw_rows,
       count(DISTINCT ride) AS key5_trips,
       count(DISTINCT (ride, fare_amount, trip_distance)) AS key7_trips,
       count(DISTINCT (ride, fare_amount, trip_distance, passenger_count, total_amount))
           AS key10_trips,
       count(DISTINCT whole_row) AS distinct_rows
FROM (SELECT * EXCLUDE (file_month) FROM rides) AS whole_row
GROUP BY ALL
