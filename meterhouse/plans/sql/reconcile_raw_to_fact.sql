-- uses: rides
SELECT service,
       date_trunc('month', pickup_datetime)::DATE AS pickup_month,
       count(*) AS raw_rows,
       count(*) FILTER (copy IS NULL) AS no_vendor_rows,
       count(*) FILTER (copy > 1) AS duplicate_rows,
       count(*) FILTER (copy = 1) AS fact_rows,
       sum(total)::DECIMAL(28, 3) AS raw_total,
       sum(if(copy IS NULL, total, 0))::DECIMAL(28, 3) AS no_vendor_total,
       sum(if(copy > 1, total, 0))::DECIMAL(28, 3) AS duplicate_total,
       sum(if(copy = 1, total, 0))::DECIMAL(28, 3) AS fact_total
FROM (
    SELECT service, pickup_datetime,
           coalesce(total_amount::TEXT::DECIMAL(18, 3), 0) AS total,
           CASE WHEN vendorid IS NOT NULL THEN row_number() OVER (
               PARTITION BY service, ride, passenger_count, trip_distance::TEXT::DECIMAL(18, 3),
                            fare_amount::TEXT::DECIMAL(18, 3), total_amount::TEXT::DECIMAL(18, 3)
           ) END AS copy
    FROM rides
)
GROUP BY ALL
