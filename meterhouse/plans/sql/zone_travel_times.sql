-- Paths are extended by one route at a time for as long as that improves any of them.
-- uses: timed_trips
WITH RECURSIVE routes (origin, destination, direct_seconds) AS (
    SELECT pickup_location_id, dropoff_location_id, list_sort(list(seconds))[(count(*) + 1) // 2]
    FROM timed_trips
    WHERE in_known_zones AND seconds > 0 AND pickup_location_id != dropoff_location_id
    GROUP BY ALL
), paths (origin, destination, cost) USING KEY (origin, destination) AS (
    SELECT origin, destination, [direct_seconds, 1] FROM routes
    UNION ALL
    SELECT origin, destination, longer.cost
    FROM (
        SELECT paths.origin, routes.destination, min([cost[1] + direct_seconds, cost[2] + 1])
            AS cost
        FROM paths
        JOIN routes ON routes.origin = paths.destination AND routes.destination != paths.origin
        GROUP BY ALL
    ) AS longer
    LEFT JOIN recurring.paths AS known USING (origin, destination)
    WHERE known.cost IS NULL OR longer.cost < known.cost
)
SELECT origin AS from_location_id, destination AS to_location_id,
       cost[1] AS seconds, cost[2]::INT AS legs, direct_seconds
FROM paths
LEFT JOIN routes USING (origin, destination)
