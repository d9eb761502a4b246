-- uses: timed_trips
SELECT trip_id, service_type,
       concat_ws(',',
           if(seconds > 0 AND seconds <= 6 * 3600, NULL, 'duration'),
           if(trip_distance > 0 AND trip_distance <= 100, NULL, 'distance'),
           if(fare_amount > 0 AND fare_amount <= 500, NULL, 'fare'),
           if(in_known_zones, NULL, 'zone')
       ) AS reasons
FROM timed_trips
WHERE reasons != ''
