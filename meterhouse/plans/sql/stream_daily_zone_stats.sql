-- uses: daily_zone_stats
SELECT * FROM daily_zone_stats
