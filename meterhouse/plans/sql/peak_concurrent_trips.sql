-- Each trip is cut into one piece per day, and the pieces of a day are swept in time order.
-- uses: fact_trips
WITH pieces AS (
    SELECT service_type, pickup_datetime, dropoff_datetime,
           unnest(range(pickup_datetime::DATE::TIMESTAMP, dropoff_datetime, INTERVAL 1 DAY))
               AS midnight
    FROM fact_trips
    WHERE dropoff_datetime > pickup_datetime
), changes (service_type, midnight, moment, change) AS (
    SELECT service_type, midnight, greatest(pickup_datetime, midnight), 1 FROM pieces
    UNION ALL
    SELECT service_type, midnight, dropoff_datetime, -1 FROM pieces
), levels AS (
    SELECT service_type, midnight::DATE AS day,
           sum(change) OVER (PARTITION BY service_type, midnight ORDER BY moment)::BIGINT
               AS peak_trips,
           moment AS peak_at
    FROM changes
)
SELECT * FROM levels
QUALIFY row_number() OVER (PARTITION BY service_type, day ORDER BY peak_trips DESC, peak_at) = 1
