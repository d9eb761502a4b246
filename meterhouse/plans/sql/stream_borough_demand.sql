-- uses: delivered
SELECT window_start, borough, count(*) AS pickups,
       sum(total_amount::TEXT::DECIMAL(18, 3))::DECIMAL(28, 3) AS total_amount
FROM (
    SELECT *,
           time_bucket(INTERVAL 30 MINUTE, pickup_datetime) - to_minutes(unnest([0, 30]))
               AS window_start
    FROM delivered
    WHERE pickup_datetime IS NOT NULL
)
JOIN taxi_zone_lookup ON locationid = pulocationid
GROUP BY ALL
