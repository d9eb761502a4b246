-- uses: daily_zone_demand
SELECT *,
       sum(trip_count) OVER (PARTITION BY location_id ORDER BY day ROWS 6 PRECEDING)::BIGINT
           AS trips_7d,
       CASE WHEN count(*) OVER earlier = 28 THEN avg(trip_count) OVER earlier END AS baseline,
       CASE WHEN min(trip_count) OVER earlier < max(trip_count) OVER earlier
            THEN (trip_count - baseline) / stddev_samp(trip_count) OVER earlier END AS z_score
FROM daily_zone_demand
WINDOW earlier AS (PARTITION BY location_id ORDER BY day ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING)
