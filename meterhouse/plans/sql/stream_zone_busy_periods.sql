WITH moments AS (
    SELECT pulocationid, tpep_pickup_datetime AS moment, count(*) AS pickups,
           moment - lag(moment) OVER (PARTITION BY pulocationid ORDER BY moment) AS pause
    FROM yellow_tripdata
    WHERE pulocationid IS NOT NULL AND moment IS NOT NULL
    GROUP BY pulocationid, moment
)
SELECT pulocationid, min(moment) AS first_pickup, max(moment) AS last_pickup,
       sum(pickups)::BIGINT AS pickups
FROM (
    SELECT *,
           count(*) FILTER (pause > INTERVAL 30 MINUTE)
               OVER (PARTITION BY pulocationid ORDER BY moment) AS period
    FROM moments
)
GROUP BY pulocationid, period
