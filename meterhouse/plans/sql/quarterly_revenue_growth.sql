-- uses: fact_trips
WITH quarters AS (
    SELECT service_type,
           year(pickup_datetime)::INT AS pickup_year,
           quarter(pickup_datetime)::INT AS pickup_quarter,
           count(*) AS trip_count,
           sum(total_amount)::DECIMAL(28, 3) AS revenue
    FROM fact_trips
    WHERE pickup_datetime IS NOT NULL
    GROUP BY ALL
)
SELECT *, (revenue - previous_revenue) / nullif(previous_revenue, 0) AS growth
FROM quarters
LEFT JOIN (
    SELECT service_type, pickup_year + 1 AS pickup_year, pickup_quarter, revenue AS previous_revenue
    FROM quarters
) USING (service_type, pickup_year, pickup_quarter)
